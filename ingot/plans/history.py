"""Backfill the order history and keep the monthly totals in sync with silver orders."""

from __future__ import annotations

from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, count_if, lit, xxhash64

from ingot.operators.dedup import split_by_repeats
from ingot.operators.merge import merge_deltas
from ingot.plans.bookings import book_monthly_totals
from ingot.plans.common import read_required, split_export
from ingot.plans.orders import (
    DELIVERY_COLUMNS,
    get_accepted_lines,
    validate_orders,
    aggregate_monthly_totals,
    refused_lines,
    with_reject_reasons,
)
from ingot.runtime import run_in_parallel, staged
from ingot.schemas import FACT_GRAIN, HISTORY, LANDING, ORDER_FIELDS
from ingot.settings import DEFAULTS, Settings
from ingot.sources.csv_files import read_records
from ingot.sources.files import Folder, list_files, with_arrival_times
from ingot.sources.tables import Cursor
from ingot.sources.warehouse import Warehouse


def store_history(
    warehouse: Warehouse, name: str, rows: DataFrame, cursor: Cursor | None = None
) -> DataFrame:
    """Overwrite and return the history partition of an order table. The landing partition is unchanged."""
    table = warehouse.table(name)
    table.overwrite_partition(rows.withColumn("origin", lit(HISTORY)), HISTORY, cursor)
    return table.read([HISTORY])


def clean_history(
    warehouse: Warehouse,
    raw: DataFrame,
    products: DataFrame,
    settings: Settings,
    cursor: Cursor | None = None,
) -> None:
    """Deduplicate and validate the raw history, writing valid lines to silver and rejected lines to review.

    Only potential duplicates are shuffled and staged. All other lines are written directly from `raw`.
    """
    if cursor and all(
        warehouse.table(name).includes(cursor)
        for name in ("silver.orders", "review.orders")
    ):
        return
    # Stage the ids separately so they can be broadcast even when the full product table is too large.
    with (
        staged(warehouse.spark, products.select("product_id")) as product_ids,
        split_by_repeats(raw, DELIVERY_COLUMNS) as (potential_duplicates, unique_lines),
        staged(
            warehouse.spark,
            validate_orders(potential_duplicates, product_ids, settings),
        ) as deduplicated,
    ):
        validated = deduplicated.unionByName(
            with_reject_reasons(unique_lines, product_ids, settings)
        )
        run_in_parallel(
            warehouse.spark,
            lambda: store_history(
                warehouse,
                "silver.orders",
                get_accepted_lines(validated, settings),
                cursor,
            ),
            lambda: store_history(
                warehouse, "review.orders", refused_lines(validated), cursor
            ),
        )


def refresh_monthly_orders(
    warehouse: Warehouse, overwritten_months: list[str] | None = None
) -> None:
    """Refresh the monthly totals from silver, incrementally where that gives the same result as a full rebuild.

    Lines appended since the last refresh, including late arrivals, are merged into their own months without
    rewriting other partitions. If silver was overwritten, all months are recomputed unless the caller limits
    the refresh to `overwritten_months`. new_lines counts the lines from the landing partition.
    """
    silver = warehouse.table("silver.orders")
    gold = warehouse.table("gold.monthly_orders")

    def aggregate(lines: DataFrame) -> DataFrame:
        return aggregate_monthly_totals(
            lines, new_lines=count_if(col("origin") == LANDING)
        )

    appended, cursor = silver.pending_for(gold)
    if gold.position(silver.name) < silver.last_overwrite:
        month_filter = (
            lit(True)
            if overwritten_months is None
            else gold.partition_name().isin(overwritten_months)
        )
        gold.overwrite(
            aggregate(silver.read()).filter(month_filter),
            cursor,
            overwritten_months,
            arranged=True,
        )
    else:
        merge_deltas(gold, aggregate(appended), FACT_GRAIN, cursor, unique=True)


def refresh_gold_from_silver(warehouse: Warehouse) -> None:
    """Refresh the monthly totals and the fact table from silver orders."""
    silver = warehouse.table("silver.orders")
    gold = warehouse.table("gold.monthly_orders")
    if (
        gold.position(silver.name) < silver.last_overwrite
        and silver.read([LANDING]).isEmpty()
    ):
        # The history is a single batch, so the rebuilt totals can be reused as input for the fact table.
        refresh_monthly_orders(warehouse)
        book_monthly_totals(warehouse, gold.read())
        return
    run_in_parallel(
        warehouse.spark,
        partial(refresh_monthly_orders, warehouse),
        partial(book_monthly_totals, warehouse),
    )


def _fingerprint(distinct_rows: DataFrame) -> str:
    return str(tuple(distinct_rows.agg(count("*"), bit_xor(xxhash64("*"))).first()))


def backfill_orders(
    spark: SparkSession,
    source: str,
    location: str,
    settings: Settings = DEFAULTS,
    arrivals: DataFrame | None = None,
) -> None:
    """Load all historical order files at `source` into the warehouse at `location`.

    Pass the delivery log `arrivals` if the files were copied, or their new modification times would give old lines
    precedence over later corrections. Bronze is rebuilt only if the files have changed, and silver only if the files,
    product ids or settings have. Monthly totals are merged into the fact table on all four columns, so the parent
    company's rows are never updated. `ingot.plans.facts.restate_facts` merges on the grain instead.
    """
    warehouse = Warehouse(spark, location)
    folder = Folder(spark, source)
    products = read_required(warehouse, "silver.products")
    bad_records = warehouse.table("bad_records.order_history")

    def ingest() -> str:
        with staged(
            spark, with_arrival_times(list_files(spark, folder), arrivals)
        ) as files:
            bronze_cursor = Cursor("history files", _fingerprint(files))
            if not bad_records.includes(bronze_cursor):
                write_bronze = partial(store_history, warehouse, "bronze.orders")
                records = read_records(files, folder, ORDER_FIELDS)
                split_export(
                    records,
                    ORDER_FIELDS,
                    write_bronze,
                    bad_records,
                    settings,
                    bronze_cursor,
                )
        return bronze_cursor.position

    fingerprints = run_in_parallel(
        spark, ingest, lambda: _fingerprint(products.select("product_id"))
    )
    silver_cursor = Cursor(
        "history", sha256(repr([*fingerprints, settings]).encode()).hexdigest()
    )
    clean_history(
        warehouse,
        warehouse.table("bronze.orders").read([HISTORY]),
        products,
        settings,
        silver_cursor,
    )
    refresh_gold_from_silver(warehouse)
