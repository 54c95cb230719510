"""Tests for the DataFrame operators, using hand-written rows and brute-force reference implementations."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from ingot.functions.dates import WEEKDAY_PREFIX, parse_date
from ingot.operators.changes import snapshot_diff, version_changes
from ingot.operators.clusters import connected_components, find_single_edit_edges
from ingot.operators.date_lookup import with_parsed_dates
from ingot.operators.dedup import max_row_per_key, min_row_per_key
from ingot.operators.itemsets import find_frequent_itemsets
from ingot.operators.joins import asof_lookup, fill_missing, lookup, translate
from ingot.operators.profile import frequent_values, infer_types, profile_columns
from ingot.operators.ranking import lower_median, running_sums, sample_per_group
from ingot.operators.validate import passes_all_rules, get_rejected_rows
from ingot.settings import DEFAULTS
from tests import brute_force
from tests.comparison import to_multiset


def test_validation_accepts_or_rejects_each_row_with_all_reasons(spark):
    df = spark.createDataFrame([(2,), (3,), (-1,), (None,)], "n int")
    rules = {"positive": col("n") > 0, "even": col("n") % 2 == 0}
    assert to_multiset(df.filter(passes_all_rules(rules))) == to_multiset([(2,)])
    all_reasons = ["positive", "even"]
    assert to_multiset(get_rejected_rows(df, rules)) == to_multiset(
        [(3, ["even"]), (-1, all_reasons), (None, all_reasons)]
    )


def test_dedup_keeps_one_row_per_key_and_ranks_nulls_last(spark):
    rows = [
        ("a", None, "x"),
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 1, "y"),
        (None, None, "w"),
    ]
    df = spark.createDataFrame(rows, "key string, n int, s string")
    assert to_multiset(min_row_per_key(df, ["key"], by=["n"])) == to_multiset(
        [("a", 1, "y"), (None, None, "w")]
    )
    max_df = max_row_per_key(df, ["key"], by=["n"], rows_seen=F.count("*"))
    assert to_multiset(max_df) == to_multiset([("a", 2, None, 4), (None, None, "w", 1)])


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    dim_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, label string"
    )
    assert to_multiset(lookup(df, dim_df, ["key"])) == to_multiset(
        [(1, "one"), (2, None), (None, None)]
    )
    assert to_multiset(lookup(df, dim_df, ["key"], "anti")) == to_multiset(
        [(2,), (None,)]
    )
    assert to_multiset(
        lookup(df, dim_df, ["key"], "inner", null_matches=True)
    ) == to_multiset([(1, "one"), (None, "none")])


def test_unmapped_values_become_null_and_corrections_fill_only_nulls(spark):
    df = spark.createDataFrame(
        [(1, "Poona"), (2, "poona"), (3, None)], "id int, city string"
    )
    mapping_df = spark.createDataFrame(
        [("Poona", "Pune")], "raw_value string, mapped_value string"
    )
    corrections_df = spark.createDataFrame(
        [(1, "Agra"), (2, "Puri"), (2, "Goa")], "id int, city string"
    )
    filled_df = fill_missing(
        translate(df, "city", mapping_df, into="city"), "city", corrections_df, ["id"]
    )
    assert to_multiset(filled_df) == to_multiset([(1, "Pune"), (2, "Goa"), (3, None)])


def test_asof_lookup_matches_latest_entry_at_or_before_each_row(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 4), ("a", 9), ("b", 5)], "key string, day int"
    )
    prices_df = spark.createDataFrame(
        [("a", 2, 20), ("a", 5, 50), ("c", 1, 10)], "key string, day int, price int"
    )
    expected = [
        ("a", 1, None),
        ("a", 2, 20),
        ("a", 4, 20),
        ("a", 9, 50),
        ("b", 5, None),
    ]
    assert to_multiset(
        asof_lookup(df, prices_df, ["key"], on="day", value="price")
    ) == to_multiset(expected)


def test_date_lookup_matches_direct_parsing(spark):
    raw_dates = [
        "03/04/2024",
        "04/13/2024",
        "Monday, March 04, 2024",
        "Friday, March 04, 2024",
        "1999-01-01",
        "x",
        None,
    ]
    df = spark.createDataFrame(list(enumerate(raw_dates)), "id int, day string")
    parsed_date = parse_date(col("day"), DEFAULTS.order_date_formats, WEEKDAY_PREFIX)
    date_formats = ["MM/dd/yyyy", "dd/MM/yyyy", "EEEE, MMMM dd, yyyy"]
    result_df = with_parsed_dates(
        df, "day", parsed_date, date_formats, date.min, date(2024, 12, 31)
    )
    assert to_multiset(result_df) == to_multiset(df.withColumn("day", parsed_date))


def test_snapshot_diff_emits_inserts_updates_and_deletes(spark):
    old_df = spark.createDataFrame(
        [(1, "same"), (2, None), (3, "gone"), (4, None)], "id int, name string"
    )
    new_df = spark.createDataFrame(
        [(1, "same"), (2, "named"), (4, None), (5, None)], "id int, name string"
    )
    changes_df = snapshot_diff(old_df, new_df, ["id"])
    assert to_multiset(changes_df) == to_multiset(
        [
            ("update_preimage", 2, None),
            ("update_postimage", 2, "named"),
            ("delete", 3, "gone"),
            ("insert", 5, None),
        ]
    )


def test_version_changes_skips_unchanged_versions(spark):
    history_df = spark.createDataFrame(
        [(1, "a", None), (2, "a", None), (5, "a", 7)], "version int, key string, n int"
    )
    expected = [
        ("insert", 1, "a", None),
        ("update_preimage", 5, "a", None),
        ("update_postimage", 5, "a", 7),
    ]
    assert to_multiset(version_changes(history_df, ["key"], ["n"])) == to_multiset(
        expected
    )


def test_running_sums_accumulate_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), position, rng.randint(-5, 9))
        for position in range(300)
    ]
    running_totals = Counter()
    group_totals = Counter()
    expected = []
    for group, _, amount in rows:
        group_totals[group] += amount
    for group, position, amount in reversed(rows):
        running_totals[group] += amount
        expected.append(
            (group, position, amount, running_totals[group], group_totals[group])
        )
    df = spark.createDataFrame(rows, "group string, place int, amount int")
    assert to_multiset(
        running_sums(df, ["group"], [desc("place")], so_far=col("amount"))
    ) == to_multiset(expected)


def test_lower_median_is_exact(spark):
    rng = random.Random(2)
    groups = {"one": [4], "even": [1, 2, 3, 4], "ties": [1, 1, 1, 9], None: [-3, 5]}
    groups["wide"] = [rng.randint(-(10**9), 10**9) for _ in range(1000)]
    groups["dense"] = [rng.randint(10**6, 10**6 + 300) for _ in range(1001)]
    groups |= {
        f"edge {median}": [0, median - 1, median, median + 1, 10**9]
        for median in (32767, 32768, 65535, 65536)
    }
    df = spark.createDataFrame(
        [(key, n) for key, values in groups.items() for n in values],
        "key string, n bigint",
    )
    expected = {key: statistics.median_low(values) for key, values in groups.items()}
    assert dict(lower_median(df, ["key"], "n", "median").collect()) == expected


def test_sample_per_group_is_unbiased_and_independent_of_row_order(spark):
    df = spark.range(5003).select((col("id") >= 5000).alias("rare"), "id")
    sample = sample_per_group(df, ["rare"], 400).collect()
    assert Counter(row.rare for row in sample) == {False: 400, True: 3}
    assert statistics.mean(row.id for row in sample if not row.rare) == pytest.approx(
        2500, abs=250
    )
    assert to_multiset(
        sample_per_group(df.orderBy(desc("id")).repartition(3), ["rare"], 400)
    ) == to_multiset(sample)


def test_stddev_is_numerically_stable_for_large_ids_with_low_variance(spark):
    ids = [10**14 + offset for offset in (1, 2, 2, 7)]
    df = spark.createDataFrame(
        [(value,) for value in [*map(str, ids), "word", None]], "id string"
    )
    profile = profile_columns(df, ["id"]).first()
    assert (
        profile.filled,
        profile.null_count,
        profile.distinct_values,
        profile.numeric_values,
    ) == (5, 1, 4, 4)
    assert profile.stddev == pytest.approx(statistics.stdev(ids))


def test_infers_narrowest_type_per_file_and_overall(spark):
    rows = [
        ("ints", " -1 "),
        ("ints", None),
        ("mixed", "1"),
        ("mixed", "1.5"),
        ("days", "2024-02-29"),
        ("no", None),
    ]
    types_df = infer_types(
        spark.createDataFrame(rows, "file string, cell string"), ["cell"], by="file"
    )
    expected = {"ints": "bigint", "mixed": "double", "days": "date", "no": "string"}
    assert (
        dict(
            types_df.filter("overall_type = 'string'")
            .select("file", "inferred_type")
            .collect()
        )
        == expected
    )


def test_finds_frequent_values_in_long_tailed_data(spark):
    id_col = col("id")
    value_col = (
        when(id_col % 100 == 0, "edge")
        .when(id_col % 3 == 0, "hot")
        .when(id_col % 7 > 0, id_col.cast("string"))
    )
    result_df = frequent_values(spark.range(30_000).select(value_col.alias("id")), 0.01)
    assert to_multiset(result_df) == to_multiset(
        [("id", "edge", 300), ("id", "hot", 9900)]
    )


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_connected_components_match_brute_force(spark, shape):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 150)
    edges = {
        "chain": list(zip(nodes, nodes[1:])),
        "star": [(max(nodes), node) for node in nodes],
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(110)],
    }[shape]
    components = brute_force.components(nodes, edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "node bigint, neighbour bigint")
    )
    assert to_multiset(result_df) == to_multiset(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_finds_single_edit_edges_in_very_long_names(spark):
    name = "".join(random.Random(6).choices("ab😀", k=100_000))
    names = [name, name[:-1], f"{name[:70_000]}x{name[70_001:]}", f"xy{name}", "", "a"]
    edges_df = find_single_edit_edges(
        spark.createDataFrame(list(enumerate(names)), "id bigint, name string"),
        "id",
        "name",
        [],
    )
    assert to_multiset(edges_df.distinct()) == to_multiset([(1, 0), (2, 0), (5, 4)])


@pytest.mark.parametrize("min_baskets", [10, 40])
def test_frequent_itemsets_match_brute_force_with_large_baskets(spark, min_baskets):
    rng = random.Random(4)
    rows = [
        (f"b{rng.randrange(150)}", f"i{min(rng.randrange(12), rng.randrange(12))}")
        for _ in range(900)
    ]
    for basket_index in range(30):
        items = [*rng.sample(range(12), 5), *rng.sample(range(12, 30_000), 1000)]
        rows += [(f"giant {basket_index}", f"i{item}") for item in items]
    df = spark.createDataFrame(
        [*rows, (None, "i1"), ("b1", None)], "basket string, item string"
    )
    actual = find_frequent_itemsets(df, "basket", "item", min_baskets).collect()
    expected = brute_force.frequent_itemsets(rows, min_baskets)
    basket_count = len({basket for basket, _ in rows})
    assert max(map(len, expected)) >= (4 if min_baskets == 10 else 2)
    assert to_multiset(actual) == to_multiset(
        (items, count, count / basket_count) for items, count in expected.items()
    )
