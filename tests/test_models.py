"""Test that the models outperform their baselines on held-out data, without data leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from ingot.models.categories import predict_categories
from ingot.models.cross_sell import recommend_products
from ingot.models.forecast import forecast_demand
from ingot.models.queries import (
    HOLDOUT_START,
    cross_sell_recommendations,
    customer_segments,
    demand_forecast,
    product_category_predict,
)
from ingot.plans.layers import Layers
from ingot.plans.star import StarSchema
from ingot.schemas import DATASETS
from tests.comparison import to_multiset, query

IS_PURCHASE = "COLUMNS(*) IS NOT NULL AND sold_quantity > 0"

on_all_data = pytest.mark.parametrize("data", ["medium", "awkward", "empty"])


@on_all_data
def test_forecasts_cover_all_sold_products_and_beat_three_month_average(
    spark, folders, data
):
    expected = query(
        folders[data],
        """SELECT product_code, month, coalesce(sum(sold_quantity) FILTER (date_trunc('month', date) = month), 0),
                  coalesce(sum(sold_quantity) FILTER (date >= '2025-06-01' AND date < '2025-09-01'), 0) / 3
           FROM (SELECT *, unnest(['2025-09-01', '2025-10-01', '2025-11-01']::DATE[]) AS month FROM fact_orders)
           WHERE product_code IS NOT NULL
           GROUP BY ALL
           HAVING min(date) < '2025-09-01'""",
    )
    rows = demand_forecast(spark, folders[data]).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert all(
        math.isfinite(row.forecast_units) and row.forecast_units >= 0 for row in rows
    )
    if data == "medium":
        errors = {
            name: sum(abs(row[name] - row.actual_units) for row in rows)
            for name in rows[0].__fields__[3:]
        }
        assert errors["forecast_units"] < errors["baseline_units"]


@on_all_data
def test_recommends_unpurchased_products_per_customer_and_beats_popularity_baseline(
    spark, folders, data
):
    purchase_history = defaultdict(set)
    holdout_purchases = set()
    for order_date, product, customer, _ in query(
        folders[data], f"FROM fact_orders WHERE {IS_PURCHASE}"
    ):
        if order_date < HOLDOUT_START:
            purchase_history[customer].add(product)
        else:
            holdout_purchases.add((customer, product))
    buyer_counts = Counter(
        product for products in purchase_history.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = [
        (customer, rank, product)
        for customer, products in purchase_history.items()
        for rank, product in enumerate(
            [candidate for candidate in bestsellers if candidate not in products][:10],
            1,
        )
    ]

    recommendations = cross_sell_recommendations(spark, folders[data]).collect()
    assert to_multiset(row[:2] for row in recommendations) == to_multiset(
        row[:2] for row in baseline
    )
    assert len(
        {(row.customer_code, row.product_code) for row in recommendations}
    ) == len(recommendations)
    for customer, _, product, bought_later in recommendations:
        assert product in buyer_counts and product not in purchase_history[customer]
        assert bought_later == ((customer, product) in holdout_purchases)
    if data == "medium":
        assert sum(row.bought_later for row in recommendations) > sum(
            (row[0], row[2]) in holdout_purchases for row in baseline
        )


def test_holdout_data_does_not_leak_into_forecasts_or_recommendations(spark, folders):
    layers = Layers(spark, folders["small"])
    facts_df = layers["fact_orders"]
    train_df = facts_df.filter(col("date") < HOLDOUT_START).repartition(3)

    def collect_predictions(orders_df):
        star = StarSchema(
            lambda name: orders_df if name == "fact_orders" else layers[name]
        )
        forecasts_df = forecast_demand(star, HOLDOUT_START).drop("actual_units")
        return to_multiset(forecasts_df), to_multiset(
            recommend_products(orders_df, HOLDOUT_START).drop("bought_later")
        )

    assert collect_predictions(train_df) == collect_predictions(facts_df)


@on_all_data
def test_segments_are_compact_and_report_distance_to_centroid(spark, folders, data):
    units_by_customer = defaultdict(Counter)
    sql = "SELECT customer_code, division, sold_quantity FROM fact_orders JOIN dim_products USING (product_code)"
    for customer, division, quantity in query(
        folders[data], f"FROM ({sql}) WHERE {IS_PURCHASE}"
    ):
        units_by_customer[customer][division] += quantity
    rows = customer_segments(spark, folders[data]).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (customer, division_units.total())
        for customer, division_units in units_by_customer.items()
    )

    divisions = sorted(
        {
            division
            for division_units in units_by_customer.values()
            for division in division_units
        }
    )
    profiles = np.array(
        [
            [
                units_by_customer[row.customer_code][division] / row.units
                for division in divisions
            ]
            for row in rows
        ]
    )
    segments = np.array([row.segment for row in rows])
    for row, profile in zip(rows, profiles):
        assert 0 <= row.segment < 6
        centroid = profiles[segments == row.segment].mean(axis=0)
        assert row.distance == pytest.approx(
            np.linalg.norm(profile - centroid), abs=1e-9
        )
    if data == "medium":
        assert (
            sum(row.distance**2 for row in rows)
            <= 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )


@on_all_data
def test_most_labelled_products_are_classified_correctly(spark, folders, data):
    sql = "SELECT product_id, category, division FROM products_silver WHERE product_name <> ''"
    products = query(folders[data], sql, "products_silver")
    labels = [(category, division) for _, category, division in products if division]
    rows = product_category_predict(spark, folders[data]).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*product[:2], product[2] is not None) for product in products
    )
    assert {row[3:] for row in rows} <= (
        set(labels) if len(labels) >= 10 else {(None, None)}
    )
    if data == "medium":
        assert sum(row.predicted_category == row.category for row in rows) >= 0.7 * len(
            labels
        )


def test_product_label_does_not_leak_into_its_prediction(spark):
    def predict_category(num_other_products: int, category: str, division: str | None):
        templates = [("Oat Bar", "Bars", "Food"), ("Lime Drink", "Drinks", "Fluids")]
        rows = [(str(i), *templates[i % 2]) for i in range(num_other_products)]
        schema = (
            "product_id string, product_name string, category string, division string"
        )
        products_df = spark.createDataFrame(
            [*rows, ("own", "Rare Unheard Novel Bar", category, division)], schema
        )
        return (
            predict_categories(products_df)
            .filter("product_id = 'own'")
            .first()
            .predicted_category
        )

    labels = [("Drinks", "Fluids"), ("Gels", "Food"), ("Gifts", None)]
    assert [predict_category(12, *label) for label in labels] == ["Bars"] * 3
    assert predict_category(8, "Bars", "Food") is None


def test_recommends_remaining_products_when_customer_has_bought_nearly_all(spark):
    purchase_history = {1: range(250), 2: range(247), 3: range(5)}
    rows = [
        (date(2025, 1, 1), f"P{n:03d}", customer, 1)
        for customer, products in purchase_history.items()
        for n in products
    ]
    recommendations_df = recommend_products(
        spark.createDataFrame(rows, DATASETS["fact_orders"]), HOLDOUT_START
    )
    expected = [(2, n - 246, f"P{n:03d}") for n in range(247, 250)] + [
        (3, n - 4, f"P{n:03d}") for n in range(5, 15)
    ]
    assert to_multiset(recommendations_df.drop("bought_later")) == to_multiset(expected)
