"""Tests that totals do not depend on how loads are split into runs or on which jobs run between them."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from ingot.plans.bookings import book_monthly_totals
from ingot.plans.change_feed import (
    consume_order_changes,
    read_order_changes,
    record_silver_changes,
)
from ingot.plans.history import backfill_orders
from ingot.plans.increments import load_landed_orders
from ingot.plans.orders import get_latest_lines
from ingot.plans.refresh import Sources
from ingot.plans.replay import load_repaired_orders
from ingot.plans.retraction import retract_files
from ingot.quality.queries import late_arrival_report
from ingot.schemas import TABLES
from ingot.streaming.landing import watch_landing
from tests.comparison import to_multiset
from tests.exports import BAR, DECEMBER, MARCH, write_landing_file
from tests.samples import ORDER_HEADER, write_datasets, write_lines


def make_order_line(
    order_number: int,
    quantity: object,
    order_date: str = "2024-03-04",
    customer: object = 71,
) -> str:
    return f"A{order_number:011d},{order_date},{customer},10000001,{quantity}"


@pytest.fixture
def fill(spark, warehouse):
    """Return a function that overwrites a table with the given rows."""
    return lambda table_name, *rows: warehouse.store(
        table_name, spark.createDataFrame(list(rows), TABLES[table_name].columns)
    )


@pytest.fixture
def sources(tmp_path, fill) -> Sources:
    fill("silver.products", ("10000001", BAR, "Bar", "", None, None))
    return Sources.under(str(tmp_path))


@pytest.fixture
def increment(spark, sources, warehouse):
    """Return a function that writes one landing file and runs the incremental load."""

    def run_incremental_load(file_name: str, arrival_day: int, *lines: str) -> None:
        write_landing_file(sources, file_name, arrival_day, ORDER_HEADER, *lines)
        load_landed_orders(
            spark, sources.landing, sources.processed, warehouse.location
        )

    return run_incremental_load


@pytest.fixture
def backfill(spark, sources, warehouse):
    """Return a function that writes an order history file, if given any lines, and runs the backfill."""

    def run_backfill(*lines: str, **options) -> None:
        if lines:
            write_lines(Path(sources.order_history, "past.csv"), ORDER_HEADER, *lines)
        backfill_orders(spark, sources.order_history, warehouse.location, **options)

    return run_backfill


def read_quantities(warehouse, table_name: str = "gold.fact_orders") -> list[int]:
    return sorted(row.sold_quantity for row in warehouse.read(table_name).collect())


def test_day_loaded_across_multiple_runs_produces_one_total(
    warehouse, fill, increment, run_with_stops
):
    fill("gold.fact_orders", (MARCH, BAR, 72, 3))
    increment("other day.csv", 2, make_order_line(1, 4, customer=73))
    increment(
        "morning.csv",
        1,
        make_order_line(2, 5),
        make_order_line(3, 3, customer=72),
        make_order_line(4, 4, customer=73),
    )
    assert read_quantities(warehouse) == [3, 4, 5]
    run_with_stops(
        lambda: increment(
            "afternoon.csv",
            1,
            make_order_line(5, 5),
            make_order_line(6, 4, customer=72),
            make_order_line(7, 4, customer=73),
        )
    )
    assert read_quantities(warehouse) == [3, 4, 7, 8, 10]


def test_backfill_skips_unchanged_history(warehouse, backfill):
    def get_table_versions() -> list[int]:
        return [warehouse.table(name).version for name in TABLES]

    backfill(make_order_line(1, 100))
    versions_before = get_table_versions()
    backfill()
    assert get_table_versions() == versions_before
    backfill(make_order_line(1, 100), make_order_line(2, 1))
    assert read_quantities(warehouse) == [101]


def test_change_feed_includes_later_arrivals_in_open_month(warehouse, increment):
    for file_name, arrival_day, lines in [
        ("early.csv", 2, [make_order_line(1, 5), make_order_line(2, 7)]),
        ("late.csv", 20, [make_order_line(2, 1), make_order_line(3, 4)]),
    ]:
        increment(file_name, arrival_day, *lines)
        record_silver_changes(warehouse)
        consume_order_changes(warehouse)
    changes_df = read_order_changes(warehouse).select(
        "version", "change_type", "order_qty"
    )
    assert to_multiset(changes_df) == to_multiset(
        (DECEMBER, "insert", quantity) for quantity in (5, 1, 4)
    )
    assert to_multiset(warehouse.read("gold.corrected_monthly_orders")) == to_multiset(
        [(MARCH, BAR, 71, 10, 3)]
    )


def test_arrival_log_gives_correction_precedence_over_recently_copied_history(
    spark, tmp_path, sources, warehouse, backfill
):
    arrival_log = {
        "past.csv": datetime(2024, 3, 4, 22),
        "correction.csv": datetime(2025, 12, 5, 9),
    }
    arrivals_df = spark.createDataFrame(
        arrival_log.items(), "file_name string, landed_at timestamp_ntz"
    )
    backfill(make_order_line(1, 100), arrivals=arrivals_df)
    write_landing_file(
        sources, "correction.csv", 30, ORDER_HEADER, make_order_line(1, 10)
    )
    watch_landing(
        warehouse,
        sources.landing,
        warehouse.read("silver.products"),
        arrivals=arrivals_df,
    ).awaitTermination()
    assert get_latest_lines(warehouse.read("silver.orders")).first().order_qty == 10

    raw_orders = [
        (*make_order_line(1, quantity).split(","), file_name, 1, arrival_log[file_name])
        for file_name, quantity in zip(arrival_log, (100, 10))
    ]
    extract_dir = write_datasets(
        tmp_path / "extracts",
        {"raw_orders": raw_orders, "raw_products": [("Bar", "10000001", None)]},
    )
    assert to_multiset(late_arrival_report(spark, warehouse.location)) == to_multiset(
        late_arrival_report(spark, extract_dir)
    )


def test_file_retraction_is_idempotent_and_persists_across_loads(
    spark, warehouse, backfill, increment, run_with_stops
):
    backfill(make_order_line(1, 100))
    increment("past.csv", 1, make_order_line(2, 5), make_order_line(3, 6, "2024-04-01"))
    files_df = spark.createDataFrame(
        [("past.csv",), ("announced.csv",)], "file_name string"
    )
    run_with_stops(lambda: retract_files(warehouse, files_df))
    assert to_multiset(retract_files(warehouse, files_df)) == to_multiset(
        [(MARCH, BAR, 71, 100, 1, 5)]
    )
    book_monthly_totals(warehouse)
    assert read_quantities(warehouse) == [100]
    increment("announced.csv", 2, make_order_line(4, 9))
    assert (
        read_quantities(warehouse, "gold.monthly_orders") == [100]
        and warehouse.read("bronze.orders").count() == 4
    )


def test_repaired_lines_load_into_silver_once_and_keep_raw_values(
    warehouse, backfill, run_with_stops
):
    backfill(
        make_order_line(1, 2),
        make_order_line(2, 4),
        make_order_line(3, 9, customer=72),
        make_order_line(1, "lots", customer="?"),
        make_order_line(4, 1, customer="?"),
    )

    def run_repair():
        return load_repaired_orders(
            warehouse,
            warehouse.read("bronze.orders"),
            warehouse.read("silver.products"),
        )

    run_with_stops(run_repair)
    assert to_multiset(run_repair()) == to_multiset(
        [(MARCH, BAR, 71, 8, 1, 2), (MARCH, BAR, 72, 9, 0, 0)]
    )
    columns = ("customer_id", "new_customer_id", "order_qty", "new_order_qty")
    recovered_df = warehouse.read("review.recovered_orders").select(*columns)
    assert to_multiset(recovered_df) == to_multiset([("?", 71, "lots", 2)])
    assert to_multiset(
        warehouse.read("review.orders").select("order_id")
    ) == to_multiset([("A00000000004",)])
