"""Tests that order loads minimize shuffle volume and file size. All orders, shops and products are synthetic."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, pmod, sha2, xxhash64

from ingot.operators import itemsets, merge
from ingot.operators.bitmaps import split_by_possible_match
from ingot.operators.dedup import distinct_rows, except_all_rows
from ingot.operators.profile import profile_columns
from ingot.plans import queries
from ingot.plans.history import (
    clean_history,
    refresh_gold_from_silver,
    refresh_monthly_orders,
)
from ingot.plans.layers import Layers
from ingot.plans.orders import validate_orders, with_line_subtotals
from ingot.plans.retraction import retract_files
from ingot.quality.audits import preview_merge_outcomes
from ingot.reports.queries import approx_quantity_percentiles
from ingot.runtime import repartition_by_range
from ingot.schemas import DATASETS, FACT_GRAIN, LANDING
from ingot.settings import DEFAULTS
from ingot.sources.datasets import stream_dataset
from ingot.sources.tables import Cursor
from ingot.streaming.orders import drop_resent_lines, deduplicate_stream
from ingot.streaming.queries import stream_silver_upsert
from tests.comparison import to_multiset, get_query_plan
from tests.exports import BAR
from tests.samples import write_datasets, write_parquet

MARCH = date(2024, 3, 1)
SHOPS = range(200)
FACTS = [
    (MARCH, BAR, 71, 1),
    (MARCH, "NET", 72, 2),
    (MARCH, "NET", 72, 2),
    (None, None, None, None),
]


@pytest.fixture
def data(tmp_path, configure) -> str:
    """Write a valid line, its duplicate, an overlong order ID and a null quantity, planned as a large input."""
    configure({"spark.ingot.rangeBytes": "400"})
    orders = [
        ("A00000000001", "5"),
        ("A00000000001", "5"),
        ("AX00000000002", "3"),
        ("A00000000003", None),
    ]
    file_metadata = ("depot.csv", 9, datetime(2024, 3, 5))
    lines = [
        (order_id, "2024-03-04", "71", "10000001", quantity, *file_metadata)
        for order_id, quantity in orders
    ]
    tables = {
        "raw_orders": lines,
        "raw_products": [("Bar", "10000001", None)],
        "fact_orders": FACTS,
    }
    return write_datasets(tmp_path / "data", tables)


@pytest.fixture
def plans_into(monkeypatch):
    """Capture the query plans of Parquet writes and return a function that looks them up by path substring."""
    original_parquet = DataFrameWriter.parquet
    writes = []
    plan_lock = Lock()

    def spy_parquet(writer, path):
        with plan_lock:
            writes.append((path, get_query_plan(writer._df)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return lambda path_fragment: "".join(
        plan for path, plan in writes if path_fragment in path
    )


@pytest.fixture
def many_shops(tmp_path, configure) -> str:
    """Write one line for each of 200 shops plus one with an overlong order ID, planned as too large to broadcast."""
    configure(
        {"spark.ingot.rangeBytes": "400", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    orders = [*((f"A{shop:011d}", shop) for shop in SHOPS), ("AX00000000001", 0)]
    file_metadata = ("depot.csv", 9, datetime(2024, 3, 5))
    lines = [
        (order_id, "2024-03-04", str(shop), "10000001", "5", *file_metadata)
        for order_id, shop in orders
    ]
    facts = [(MARCH, "NET", shop, 1) for shop in SHOPS]
    tables = {
        "raw_orders": lines,
        "raw_products": [("Bar", "10000001", None)],
        "fact_orders": facts,
    }
    return write_datasets(tmp_path / "shops", tables)


@pytest.fixture
def ranged(spark, monkeypatch) -> list:
    """Record the columns and row count of each DataFrame that is repartitioned by range."""
    dataframe_cls, calls = type(spark.range(0)), []
    original_repartition = dataframe_cls.repartitionByRange

    def spy_repartition(df, *args):
        calls.append((df.columns, df.count()))
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartitionByRange", spy_repartition)
    return calls


def append_duplicate_orders(warehouse, customer_id: int) -> None:
    """Append duplicates of a customer's silver order lines, marked as newly landed."""
    silver = warehouse.table("silver.orders")
    silver.append(
        silver.read()
        .filter(col("customer_id") == customer_id)
        .withColumn("origin", lit(LANDING))
    )


def get_shuffle_types(plan: str, key: str = "") -> list[str]:
    """Return 'hash' or 'range' for each shuffle in the plan, optionally only those whose partition keys match `key`."""
    return re.findall(rf"Arguments: (hash|range)partitioning\(.*{key}", plan)


def test_high_cardinality_product_codes_are_dictionary_encoded(spark, warehouse):
    product_code = sha2(pmod(xxhash64("id"), 20_000).cast("string"), 256).alias(
        "product_code"
    )
    df = spark.range(200_000, numPartitions=1).select(
        product_code, lit(1).cast("bigint").alias("price_inr")
    )
    warehouse.store("gold.acquired_prices", df.withColumn("year", lit(2024)))
    assert (
        sum(path.stat().st_size for path in Path(warehouse.location).rglob("*.parquet"))
        < 20_000 * 64
    )


def test_range_partition_count_scales_with_input_size(spark, tmp_path, configure):
    configure({"spark.ingot.rangeBytes": "8000"})

    def count_partitions(num_rows: int) -> int:
        path = str(tmp_path / f"100% of {num_rows}")
        spark.range(num_rows, numPartitions=1).select(
            xxhash64("id").alias("key")
        ).write.parquet(path)
        return repartition_by_range(
            spark.read.parquet(path), "key"
        ).rdd.getNumPartitions()

    assert (count_partitions(5000), count_partitions(20_000)) == (5, 20)


def test_except_all_rows_removes_one_occurrence_per_match(spark):
    df = spark.createDataFrame(
        [*[(1, None)] * 20_002, (None, None), (2, "b"), (2, "b")],
        "key int, value string",
    )
    to_remove_df = spark.createDataFrame(
        [(1, None), (None, None), (None, None), (3, "c")], df.schema
    )
    assert to_multiset(except_all_rows(df, to_remove_df, ["value"])) == {
        (1, None): 20_001,
        (2, "b"): 2,
    }


def test_frequent_itemsets_keep_no_basket_lists_for_typical_baskets(spark, monkeypatch):
    original_top_per_group = itemsets.top_per_group
    results = []

    def spy_top_per_group(*args):
        results.append(original_top_per_group(*args))
        return results[-1]

    monkeypatch.setattr(itemsets, "top_per_group", spy_top_per_group)
    lines_df = spark.createDataFrame(
        [(str(order), item) for order in range(10) for item in "ab"], ["basket", "item"]
    )
    assert to_multiset(
        itemsets.find_frequent_itemsets(lines_df, "basket", "item", 10)
    ) == to_multiset([(["a", "b"], 10, 1.0)])
    assert [df.count() for df in results] == [0]


def test_repaired_lines_are_removed_from_review_table_in_one_shuffle(
    spark, data, plans_into
):
    assert to_multiset(queries.orders_repair_load(spark, data)) == to_multiset(
        [(MARCH, BAR, 71, 10, 1, 5)]
    )
    assert get_shuffle_types(plans_into("review/orders")) == ["range"]


def test_totals_load_into_facts_without_hash_partitioning_by_product_code(
    spark, warehouse, data, plans_into
):
    queries.orders_silver(spark, data, warehouse.adopt(data).location)
    refresh_gold_from_silver(warehouse)
    assert to_multiset(warehouse.read("gold.fact_orders")) == to_multiset(
        [*FACTS, (MARCH, BAR, 71, 5)]
    )
    assert get_shuffle_types(plans_into("control/fact_bookings"), "product_code") == [
        "range"
    ]
    assert get_shuffle_types(plans_into("gold/fact_orders")) == []


def test_validated_lines_are_staged_without_product_code(
    spark, warehouse, data, plans_into
):
    layers = Layers(spark, data)
    clean_history(warehouse, layers["raw_orders"], layers.product_codes(), DEFAULTS)
    assert to_multiset(
        warehouse.read("silver.orders").select("product_code", "order_qty")
    ) == to_multiset([(BAR, 5)])
    assert "reject_reasons" in plans_into("/staged-") and "sha2" not in plans_into(
        "/staged-"
    )


def test_replayed_lines_are_written_to_silver_without_shuffle(spark, data, plans_into):
    assert to_multiset(queries.quarantine_replay(spark, data)) == to_multiset(
        [(MARCH, BAR, 71, 1, 3, 5, 8)]
    )
    assert get_shuffle_types(plans_into("silver/orders"), "origin") == []


def test_line_subtotals_are_attached_to_totals_without_join(spark):
    totals_df = spark.createDataFrame(
        [(None, BAR, 71, 9), (MARCH, BAR, 71, 4)], DATASETS["fact_orders"]
    )
    schema = "order_placement_date date, product_id string, customer_id bigint, order_qty bigint"
    lines_df = spark.createDataFrame(
        [(None, "10000001", 71, 2), (MARCH, "10000001", 72, 3)], schema
    )
    result_df = with_line_subtotals(totals_df, lines_df, "withdrawn")
    assert "Join" not in get_query_plan(result_df)
    assert to_multiset(result_df) == to_multiset(
        [(None, BAR, 71, 9, 1, 2), (MARCH, BAR, 71, 4, 0, 0)]
    )


def test_merge_deltas_uses_one_shuffle(spark, warehouse, data, plans_into):
    fact_table = warehouse.adopt(data).table("gold.fact_orders")
    merge.merge_deltas(
        fact_table,
        spark.createDataFrame(FACTS[:1], fact_table.schema),
        FACT_GRAIN,
        Cursor("feed", 1),
    )
    assert to_multiset(fact_table.read()) == to_multiset(
        [(MARCH, BAR, 71, 2), (MARCH, "NET", 72, 4), FACTS[-1]]
    )
    assert get_shuffle_types(plans_into("gold/fact_orders")) == ["range"]


def test_micro_batch_upsert_uses_one_shuffle_per_table(spark, data, plans_into):
    assert to_multiset(
        stream_silver_upsert(spark, data).select("order_id", "order_qty")
    ) == to_multiset([("A00000000001", 5)])
    assert get_shuffle_types(plans_into("/latest_orders"), "bucket") == [
        "range",
        "range",
    ]


def test_stream_deduplication_avoids_in_memory_aggregation(spark, data):
    assert "Aggregate" not in get_query_plan(
        deduplicate_stream(stream_dataset(spark, data, "raw_orders"))
    )


def test_large_history_is_cleaned_with_range_partitioning(spark, data, plans_into):
    assert to_multiset(
        queries.orders_silver(spark, data).select("order_id", "order_qty")
    ) == to_multiset([("A00000000001", 5)])
    assert get_shuffle_types(plans_into("silver/orders"), "order_id") == ["range"]


def test_column_profiling_avoids_sorts_and_joins(spark, data):
    profile_df = profile_columns(
        Layers(spark, data)["raw_orders"].distinct(), ["order_qty"]
    )
    assert not re.search(r"\bSort\b|Join", get_query_plan(profile_df))
    assert tuple(profile_df.first()) == (
        "order_qty",
        2,
        1,
        2,
        "3",
        "5",
        2,
        4.0,
        pytest.approx(2**0.5),
    )


def test_change_feed_shuffles_lines_by_key_once(spark, data, plans_into):
    assert to_multiset(queries.gold_from_change_feed(spark, data)) == to_multiset(
        [(MARCH, BAR, 71, 5, 1)]
    )
    assert get_shuffle_types(plans_into("silver/order_changes"), "order_id") == [
        "range"
    ]


def test_monthly_totals_are_written_without_extra_shuffle(spark, data, plans_into):
    assert to_multiset(queries.orders_monthly_gold(spark, data)) == to_multiset(
        [(MARCH, BAR, 71, 5)]
    )
    assert get_shuffle_types(plans_into("gold/monthly_orders"), r"\bdate#") == ["range"]


def test_merge_preview_shuffles_by_product_once(spark, data):
    source_rows = [
        (MARCH, BAR, 71, 1),
        (MARCH, "NET", 72, 3),
        (MARCH, BAR, 72, 6),
        (None, None, None, None),
    ]
    facts_df = Layers(spark, data)["fact_orders"]
    outcomes_df = preview_merge_outcomes(
        spark.createDataFrame(source_rows, facts_df.schema), facts_df
    )
    assert get_shuffle_types(get_query_plan(outcomes_df), "product_code") == ["range"]
    expected_march = [
        (MARCH, "present", 1, 1, 1),
        (MARCH, "rival", 1, 3, 4),
        (MARCH, "new", 1, 6, 0),
    ]
    assert to_multiset(outcomes_df) == to_multiset(
        [*expected_march, (None, "rival", 1, None, 0)]
    )


def test_percentiles_deduplicate_large_history_with_range_partitioning(spark, data):
    percentiles_df = approx_quantity_percentiles(spark, data)
    assert get_shuffle_types(get_query_plan(percentiles_df), "order_id") == ["range"]
    assert to_multiset(percentiles_df) == to_multiset([(None, 1, 5, 5, 5)])


def test_split_preserves_rows_and_matches_null_keys_and_narrower_integer_types(
    spark, data, configure
):
    configure({"spark.ingot.rangeBytes": "100"})
    keys_df = spark.createDataFrame(
        [(None, None), (BAR, 71), (BAR, 71)], "product_code string, customer_code int"
    )
    candidates_df, unmatched_df = split_by_possible_match(
        Layers(spark, data)["fact_orders"], keys_df, keys_df.columns
    )
    assert (to_multiset(candidates_df), to_multiset(unmatched_df)) == (
        to_multiset([FACTS[0], FACTS[3]]),
        to_multiset(FACTS[1:3]),
    )


def test_clean_history_shuffles_full_rows_only_for_duplicates(
    spark, warehouse, data, ranged
):
    layers = Layers(spark, data)
    clean_history(warehouse, layers["raw_orders"], layers.product_codes(), DEFAULTS)
    assert [count for columns, count in ranged if "order_id" in columns] == [2]
    assert to_multiset(
        warehouse.read("silver.orders").select("order_id")
    ) == to_multiset([("A00000000001",)])
    assert to_multiset(
        warehouse.read("review.orders").select("order_id")
    ) == to_multiset([("AX00000000002",), ("A00000000003",)])


def test_clean_history_keeps_distinct_lines_on_hash_collision(
    spark, tmp_path, warehouse, configure
):
    configure({"spark.ingot.rangeBytes": "400"})
    file_metadata = ("depot.csv", 9, datetime(2024, 3, 5))
    lines = [
        ("7", None, None, None, None, *file_metadata),
        (None, "7", None, None, None, *file_metadata),
    ]
    layers = Layers(spark, write_datasets(tmp_path / "data", {"raw_orders": lines}))
    assert layers["raw_orders"].select(xxhash64("*")).distinct().count() == 1
    clean_history(warehouse, layers["raw_orders"], layers.product_codes(), DEFAULTS)
    assert to_multiset(
        warehouse.read("review.orders").drop("origin", "reject_reasons")
    ) == to_multiset(lines)


def test_loading_late_line_into_facts_shuffles_only_candidate_matches(
    spark, warehouse, many_shops, ranged
):
    queries.orders_silver(spark, many_shops, warehouse.adopt(many_shops).location)
    refresh_gold_from_silver(warehouse)
    facts_before = to_multiset(warehouse.read("gold.fact_orders"))
    append_duplicate_orders(warehouse, 7)
    ranged.clear()
    refresh_gold_from_silver(warehouse)
    assert [count for columns, count in ranged if "stored" in columns] == [3]
    assert (
        to_multiset(warehouse.read("gold.fact_orders")) == facts_before
        and len(facts_before) == 400
    )


def test_history_is_aggregated_once_for_gold_and_facts(spark, warehouse, data, ranged):
    queries.orders_silver(spark, data, warehouse.adopt(data).location)
    ranged.clear()
    refresh_gold_from_silver(warehouse)
    assert sum("order_qty" in columns for columns, _ in ranged) == 1
    assert to_multiset(warehouse.read("gold.fact_orders")) == to_multiset(
        [*FACTS, (MARCH, BAR, 71, 5)]
    )


def test_large_input_is_validated_exactly_without_shuffle_by_product(
    spark, tmp_path, configure
):
    configure(
        {"spark.ingot.rangeBytes": "400", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    known_ids = ["00000000", "00000063", " 10000001 ", "99999999"]
    reasons = {
        **dict.fromkeys(known_ids, ()),
        **dict.fromkeys(
            ["00000031", "00000064", "10000033", "99999998"], ("unknown_product",)
        ),
        **dict.fromkeys(
            ["63", "+0000063", "-0000001", "9" * 30, "bar", None], ("product_id",)
        ),
    }
    lines = [
        ("A00000000001", None, "71", product, "5", "depot.csv", 9, datetime(2024, 3, 5))
        for product in reasons
    ]
    tables = {
        "raw_orders": lines,
        "raw_products": [("Bar", product, None) for product in known_ids],
    }
    layers = Layers(spark, write_datasets(tmp_path / "data", tables))
    validated_df = validate_orders(layers["raw_orders"], layers.product_codes())
    assert "SortMergeJoin" not in get_query_plan(validated_df)
    assert to_multiset(
        validated_df.select("product_id", "reject_reasons")
    ) == to_multiset(reasons.items())


def test_unmatched_totals_load_into_facts_without_shuffle(
    spark, warehouse, many_shops, ranged
):
    fact_table = warehouse.adopt(many_shops).table("gold.fact_orders")
    fact_table.append(spark.createDataFrame([(MARCH, BAR, 7, 5)], fact_table.schema))
    expected = to_multiset(
        (MARCH, code, shop, quantity)
        for shop in SHOPS
        for code, quantity in [("NET", 1), (BAR, 5)]
    )
    for _ in range(2):
        queries.orders_silver(spark, many_shops, warehouse.location)
        refresh_gold_from_silver(warehouse)
        assert to_multiset(fact_table.read()) == expected
    assert next(count for columns, count in ranged if "stored" in columns) == 2


def test_replay_reports_recovered_orders_without_shuffling_unaffected_totals(
    spark, many_shops, ranged, plans_into
):
    assert to_multiset(queries.quarantine_replay(spark, many_shops)) == to_multiset(
        [(MARCH, BAR, 0, 1, 5, 5, 10)]
    )
    assert [count for columns, count in ranged if "previous_quantity" in columns] == [2]
    assert "SortMergeJoin" not in plans_into("review/recovered_orders")


def test_retraction_reports_unaffected_totals_without_shuffle(
    spark, warehouse, many_shops, ranged
):
    queries.orders_silver(spark, many_shops, warehouse.location)
    append_duplicate_orders(warehouse, 0)
    totals_df = retract_files(
        warehouse, spark.createDataFrame([("depot.csv",)], "file_name string")
    )
    assert to_multiset(totals_df) == to_multiset(
        [(MARCH, BAR, 0, 5, 1, 5), *((MARCH, BAR, shop, 5, 0, 0) for shop in SHOPS[1:])]
    )
    assert [count for columns, count in ranged if "quantity" in columns] == [2]


def test_late_line_is_added_without_shuffling_unaffected_monthly_totals(
    spark, warehouse, many_shops, ranged
):
    queries.orders_silver(spark, many_shops, warehouse.location)
    refresh_monthly_orders(warehouse)
    append_duplicate_orders(warehouse, 0)
    refresh_monthly_orders(warehouse)
    expected = [
        (MARCH, BAR, 0, 10, 1),
        *((MARCH, BAR, shop, 5, 0) for shop in SHOPS[1:]),
    ]
    assert to_multiset(warehouse.read("gold.monthly_orders")) == to_multiset(expected)
    assert [count for columns, count in ranged if "new_lines" in columns] == [2]


def test_upsert_shuffles_keys_only_for_merge(spark, warehouse, ranged):
    fact_table = warehouse.table("gold.fact_orders")
    merge.upsert(
        fact_table, spark.createDataFrame(FACTS[:2], fact_table.schema), FACT_GRAIN
    )
    assert sum("product_code" in columns for columns, _ in ranged) == 1
    assert to_multiset(fact_table.read()) == to_multiset(FACTS[:2])


def test_upsert_accepts_distinct_keys_on_hash_collision(spark, warehouse):
    product_table = warehouse.table("gold.dim_products")
    keys = ["product", "variant"]
    df = spark.createDataFrame(
        [("A", None, None, "Bar", None), ("B", None, None, None, "Bar")],
        product_table.schema,
    )
    assert df.select(xxhash64(*keys)).distinct().count() == 1
    merge.upsert(product_table, df, keys)
    assert to_multiset(product_table.read()) == to_multiset(df)


def test_large_history_avoids_sort_merge_join_when_products_are_too_large_to_broadcast(
    spark, many_shops, plans_into
):
    assert to_multiset(
        queries.orders_silver(spark, many_shops).select("product_code")
    ) == {(BAR,): len(SHOPS)}
    assert "SortMergeJoin" not in plans_into("silver/orders")


def test_product_ids_with_custom_pattern_are_compared_as_strings(
    spark, tmp_path, configure
):
    configure({"spark.ingot.rangeBytes": "400"})
    file_metadata = ("depot.csv", 9, datetime(2024, 3, 5))
    lines = [
        ("A00000000001", None, "71", product, "5", *file_metadata)
        for product in ("7", "07", "B7")
    ]
    tables = {
        "raw_orders": lines,
        "raw_products": [("Bar", "07", None), ("Gel", "B7", None)],
    }
    layers = Layers(
        spark,
        write_datasets(tmp_path / "data", tables),
        replace(DEFAULTS, product_id_pattern=r"\w+"),
    )
    assert to_multiset(layers.orders().select("product_id")) == to_multiset(
        [("07",), ("B7",)]
    )


def test_resent_lines_are_deduplicated_without_streaming_state(
    spark, tmp_path, warehouse, configure, ranged
):
    configure({"spark.ingot.rangeBytes": "400"})
    for part, orders in enumerate([range(200), [199, 200, 200]]):
        lines = [
            (
                str(order),
                None,
                "",
                "10000001",
                "5",
                f"{part}.csv",
                9,
                datetime(2024, 3, 5),
            )
            for order in orders
        ]
        write_parquet(
            tmp_path / f"raw_orders.parquet/part-{part}.parquet", "raw_orders", lines
        )
        query = drop_resent_lines(
            warehouse, stream_dataset(spark, str(tmp_path), "raw_orders")
        )
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
    expected = [(str(order), None, "", "10000001", "5") for order in range(201)]
    assert to_multiset(warehouse.read("bronze.first_seen_orders")) == to_multiset(
        expected
    )
    assert [count for _, count in ranged] == [200, 3]


def test_large_input_is_deduplicated_with_one_sort(spark, data, configure):
    configure({"spark.ingot.rangeBytes": "100"})
    distinct_df = distinct_rows(Layers(spark, data)["fact_orders"], ["customer_code"])
    assert re.findall(
        r"^\(\d+\) (Sort|\w*Aggregate)$", get_query_plan(distinct_df), re.MULTILINE
    ) == ["Sort"]
    assert to_multiset(distinct_df) == to_multiset(set(FACTS))
