"""Test that estimates stay within their stated error bounds and frequent-item searches match brute force."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from ingot.models.queries import frequent_product_sets
from ingot.quality.queries import approx_frequent_ids, quarantine_review_sample
from ingot.reports.estimates import PERCENTILES
from ingot.reports.queries import approx_active_customers, approx_quantity_percentiles
from tests import brute_force
from tests.comparison import to_multiset, query


@pytest.fixture(params=["medium", "awkward", "empty"])
def data(request, folders) -> str:
    return folders[request.param]


def test_active_customer_estimates_are_within_five_percent(spark, data):
    exact = query(
        data,
        """SELECT division, period, date_trunc(period, date)::DATE, count(*), count(DISTINCT customer_code)
           FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period FROM fact_orders)
           LEFT JOIN dim_products USING (product_code)
           WHERE date IS NOT NULL AND customer_code IS NOT NULL
           GROUP BY ALL""",
    )
    estimates = {
        tuple(row[:4]): row.customers
        for row in approx_active_customers(spark, data).collect()
    }
    assert estimates == {row[:4]: pytest.approx(row[4], rel=0.05) for row in exact}


def test_percentiles_are_observed_values_within_half_percent_rank_error(spark, data):
    sql = "SELECT category, list(order_qty ORDER BY order_qty) FROM kept_lines JOIN products_silver USING (product_id)"
    quantities = dict(
        query(data, f"{sql} GROUP BY ALL", "kept_lines", "products_silver")
    )
    estimates = approx_quantity_percentiles(spark, data).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(
        (category, len(values)) for category, values in quantities.items()
    )
    for row in estimates:
        for name, quantile in PERCENTILES.items():
            values = quantities[row.category]
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert (
                lower_rank < upper_rank
                and lower_rank / len(values) - 0.005
                <= quantile
                <= upper_rank / len(values) + 0.005
            )


def test_frequent_ids_match_exact_heavy_hitters(spark, data):
    exact = query(
        data,
        """SELECT name, trim(value, ' '), count(*)
           FROM (UNPIVOT (SELECT customer_id, product_id FROM raw_orders) ON customer_id, product_id)
           GROUP BY ALL
           HAVING count(*) * 200 >= (SELECT count(*) FROM raw_orders)""",
    )
    assert to_multiset(approx_frequent_ids(spark, data)) == to_multiset(exact)


def test_review_sample_is_uniform_within_each_rejection_reason(spark, data):
    populations = defaultdict(list)
    samples = defaultdict(list)
    for *line, reasons in query(data, "FROM orders_quarantine", "orders_quarantine"):
        for reason in reasons:
            populations[reason].append(line)
    for reason, population_size, *line in quarantine_review_sample(
        spark, data
    ).collect():
        assert population_size == len(populations[reason])
        samples[reason].append(line)

    for reason, population in populations.items():
        sample = samples[reason]
        assert len(sample) == min(200, len(population)) and to_multiset(
            sample
        ) <= to_multiset(population)
        sample_values, population_values = (
            sorted(line[-1] for line in lines) for lines in (sample, population)
        )
        for value in set(population_values):
            assert (
                abs(
                    bisect_right(sample_values, value) / len(sample_values)
                    - bisect_right(population_values, value) / len(population_values)
                )
                <= 0.2
            )


def test_frequent_product_sets_match_brute_force(spark, folders, data):
    min_orders = 50 if data == folders["medium"] else 5
    lines = query(data, "SELECT order_id, product_id FROM kept_lines", "kept_lines")
    order_count = len({order_id for order_id, _ in lines})
    expected = [
        (",".join(items), len(items), count, count / order_count)
        for items, count in brute_force.frequent_itemsets(lines, min_orders).items()
    ]
    assert bool(expected) == bool(lines)
    assert to_multiset(frequent_product_sets(spark, data, min_orders)) == to_multiset(
        expected
    )
