"""End-to-end refresh tests, from CSV files to the dashboard: each layer's output, interrupted runs and reruns."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from ingot import Settings, Warehouse
from ingot.cli import REPORTS
from ingot.plans.layers import open_layers
from ingot.plans.refresh import refresh_warehouse
from ingot.schemas import DATASETS
from ingot.sources.datasets import dataset_path
from tests.comparison import to_multiset
from tests.exports import (
    BAR,
    COPIED_FACTS,
    DECEMBER,
    DRINK,
    HISTORY_TOTALS,
    LANDED_TOTALS,
    MARCH,
    PARENT_DATASETS,
    snapshot_tables,
    seed_from_parent,
    write_exports,
)

VIEW = "refreshed_dashboard"


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Warehouse:
    root = tmp_path_factory.mktemp("refreshed")
    warehouse = seed_from_parent(
        Warehouse(spark, str(root / "warehouse")), root / "parent"
    )
    refresh_warehouse(
        spark, write_exports(root), warehouse.location, Settings(dashboard_view=VIEW)
    )
    return warehouse


def test_bronze_preserves_raw_rows(refreshed):
    assert (
        to_multiset(refreshed.read("bronze.customers"))[
            ("71", " fit  CORNER ", "Poona")
        ]
        == 2
    )
    row_counts = dict(
        refreshed.read("bronze.orders").groupBy("file_name").count().collect()
    )
    assert row_counts == {
        "march.csv": 5,
        "april.csv": 3,
        "north.csv": 1,
        "south.csv": 2,
        "late.csv": 2,
    }


def test_malformed_records_are_quarantined(refreshed):
    expected = {
        "customers": [("customers.csv", "75,Cut off", "too_few_fields")],
        "products": [],
        "prices": [("mixed.csv", "10000001,2025-06-01,10,extra", "too_many_fields")],
        "landed_orders": [("north.csv", "A0000000;semicolons", "too_few_fields")],
    }
    for table_name, records in expected.items():
        assert to_multiset(
            refreshed.read(f"bad_records.{table_name}").drop("fields")
        ) == to_multiset(records)


def test_rejected_rows_keep_their_raw_values_and_reasons(refreshed):
    assert to_multiset(refreshed.read("review.customers")) == to_multiset(
        [("X74", "Gym Stop", "Pune", "malformed_id")]
    )
    assert to_multiset(refreshed.read("review.customers_without_city")) == to_multiset(
        [(73, "Run, Jump")]
    )
    assert to_multiset(refreshed.read("review.products")) == to_multiset(
        [("Mystery", "NONE", "drinks", "malformed_id")]
    )
    assert to_multiset(refreshed.read("review.prices")) == to_multiset(
        [("99999999", "2025-07-01", "10", "unknown_product")]
    )
    assert to_multiset(
        refreshed.read("review.parent_facts").select("reject_reasons")
    ) == to_multiset([(["sold_quantity"],)])
    assert to_multiset(
        refreshed.read("review.orders").select("order_id", "reject_reasons")
    ) == to_multiset(
        [
            ("A000000000013", ["order_id"]),
            ("A00000000003", ["customer_id", "order_qty", "unknown_product"]),
            ("short", ["order_id"]),
        ]
    )


def test_dimensions_are_upserted(refreshed):
    customer_names = {71: "Fit Corner-Pune", 72: "Peak Mart-Puri", 73: "Run, Jump"}
    acquired_customers = [
        (code, name, "India", "NuvrekFuel", "Acquisition")
        for code, name in customer_names.items()
    ]
    assert to_multiset(refreshed.read("gold.dim_customers")) == to_multiset(
        [PARENT_DATASETS["dim_customers"][0], *acquired_customers]
    )
    assert to_multiset(refreshed.read("gold.dim_products")) == to_multiset(
        [
            PARENT_DATASETS["dim_products"][0],
            (BAR, "Nutrition", "Protein Bars", "Nuvrekfuel Protein Bar", "60g"),
            (DRINK, None, "Gift Boxes", "Nuvrekfuel Lime Drink", ""),
        ]
    )
    closing_prices = [(BAR, 50, 2024), (BAR, 0, 2025)]
    assert to_multiset(refreshed.read("gold.dim_gross_price")) == to_multiset(
        [*PARENT_DATASETS["dim_gross_price"][:2], *closing_prices]
    )


def test_date_dimension_covers_reporting_period(refreshed):
    months = sorted(refreshed.read("gold.dim_date").collect())
    assert len(months) == 24
    assert tuple(months[0]) == (
        date(2024, 1, 1),
        202401,
        2024,
        "January",
        "Jan",
        "Q1",
        "2024-Q1",
    )
    assert tuple(months[-1]) == (
        DECEMBER,
        202512,
        2025,
        "December",
        "Dec",
        "Q4",
        "2025-Q4",
    )


def test_missing_totals_are_inserted_into_fact_table(refreshed):
    missing_totals = [
        total for total in HISTORY_TOTALS if total not in PARENT_DATASETS["fact_orders"]
    ]
    assert to_multiset(refreshed.read("gold.fact_orders")) == to_multiset(
        PARENT_DATASETS["fact_orders"] + missing_totals + LANDED_TOTALS + COPIED_FACTS
    )


def test_late_arriving_lines_are_aggregated_into_their_order_month(refreshed):
    unchanged_totals = [(*total, 0) for total in HISTORY_TOTALS[1:]]
    expected = [(MARCH, BAR, 71, 27, 1), (DECEMBER, BAR, 71, 13, 3), *unchanged_totals]
    assert to_multiset(refreshed.read("gold.monthly_orders")) == to_multiset(expected)


@pytest.fixture(scope="module")
def extracted(refreshed, tmp_path_factory) -> str:
    """Export the bronze, business and star schema tables as Parquet extracts and return their directory."""
    extract_dir = str(tmp_path_factory.mktemp("extracted"))
    layers = open_layers(refreshed.spark, refreshed.location)
    for name in DATASETS.keys() - {"landing_files", "raw_parent_facts"}:
        layers[name].write.parquet(dataset_path(extract_dir, name))
    return extract_dir


@pytest.mark.parametrize(
    "name",
    [
        "channel_mix",
        "acquisition_revenue_share",
        "missing_attribute_review",
        "orders_quarantine",
        "month_restatement",
    ],
)
def test_report_from_stored_silver_matches_report_from_extracts(
    spark, refreshed, extracted, name
):
    warehouse_rows = to_multiset(REPORTS[name](spark, refreshed.location))
    assert warehouse_rows and warehouse_rows == to_multiset(
        REPORTS[name](spark, extracted)
    )


def test_refresh_interrupted_before_each_write_produces_same_tables(
    spark, tmp_path, warehouse, refreshed, run_with_stops
):
    seed_from_parent(warehouse, tmp_path / "parent")
    sources = write_exports(tmp_path)
    interruptions = run_with_stops(
        lambda: refresh_warehouse(spark, sources, warehouse.location)
    )
    assert len(interruptions) > 30
    expected = snapshot_tables(refreshed)
    assert snapshot_tables(warehouse) == expected
    assert os.listdir(sources.landing) == []
    assert sorted(os.listdir(sources.processed)) == [
        "drifted.csv",
        "late.csv",
        "north.csv",
        "south.csv",
    ]

    refresh_warehouse(spark, sources, warehouse.location)
    assert snapshot_tables(warehouse) == expected


def test_failed_load_blocks_only_downstream_loads_and_dashboard_view(
    spark, tmp_path, warehouse
):
    seed_from_parent(warehouse, tmp_path / "parent")
    sources = replace(
        write_exports(tmp_path), products=str(tmp_path / "never delivered")
    )
    with pytest.raises(FileNotFoundError, match="never delivered"):
        refresh_warehouse(
            spark, sources, warehouse.location, Settings(dashboard_view="unpublished")
        )
    assert {"bronze", "silver", "gold"} <= {
        path.name for path in Path(warehouse.location).iterdir()
    }
    written_tables = snapshot_tables(warehouse).keys()
    assert "silver.customers" in written_tables and written_tables.isdisjoint(
        {"bronze.prices", "bronze.orders"}
    )
    assert not spark.catalog.tableExists("unpublished")
