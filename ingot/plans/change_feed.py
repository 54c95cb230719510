"""Change data feed for the keyed silver orders, and the gold totals maintained solely from that feed.

Lines that land in the same calendar month form one load, versioned by the first day of that month. A version can
receive more lines after it is recorded, especially while its month is still open. The feed is therefore stored as an
append-only journal: later runs append new changes and retract obsolete ones with a sign of -1.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ingot.functions.dates import month_start
from ingot.operators.changes import is_insert_or_postimage, version_changes
from ingot.operators.joins import lookup
from ingot.operators.merge import merge_deltas
from ingot.plans.orders import (
    PRECEDENCE_COLUMNS,
    get_latest_lines,
    aggregate_monthly_totals,
)
from ingot.runtime import repartition_by_range, staged
from ingot.schemas import FACT_GRAIN, ORDER_KEY, ORDER_VALUES
from ingot.sources.tables import Cursor
from ingot.sources.warehouse import Warehouse

_CHANGE_COLUMNS = ("version", "change_type", *ORDER_KEY, *ORDER_VALUES)


def get_line_versions(lines: DataFrame) -> DataFrame:
    """Return the latest line for each order and product in every version that contains it."""
    # Deduplication within each version and comparison across versions share one shuffle.
    partitioned = repartition_by_range(
        lines.select(*ORDER_KEY, *PRECEDENCE_COLUMNS), *ORDER_KEY
    ).distinct()
    latest_lines = get_latest_lines(
        partitioned, per=[month_start("landed_at").alias("version")]
    )
    return latest_lines.select("version", *ORDER_KEY, *ORDER_VALUES)


def read_order_changes(
    warehouse: Warehouse, starting_version: date | None = None
) -> DataFrame:
    """Return the changes from `starting_version` onward, excluding retracted ones. Earlier versions are not read."""
    journal = warehouse.read("silver.order_changes")
    journal = (
        journal.filter(col("version") >= starting_version)
        if starting_version
        else journal
    )
    join_keys = ["recording", "version", "change_type", *ORDER_KEY]
    return (
        journal.filter("sign > 0")
        .join(journal.filter("sign < 0").select(*join_keys), join_keys, "anti")
        .select(*_CHANGE_COLUMNS)
    )


def record_order_changes(
    warehouse: Warehouse,
    lines: DataFrame,
    starting_version: date | None = None,
    cursor: Cursor | None = None,
) -> None:
    """Reconcile the feed with all valid order `lines`. Versions before `starting_version` must be unchanged."""
    feed = warehouse.table("silver.order_changes")
    metadata_columns = {"recording": lit(feed.version + 1), "sign": lit(1)}

    def append_difference(changes: DataFrame) -> None:
        existing = (
            feed.read().filter(col("version") >= starting_version)
            if starting_version
            else feed.read()
        )
        combined = changes.withColumn("sign", lit(1)).unionByName(
            existing.withColumn("sign", -col("sign")), True
        )
        net_changes = combined.groupBy(*_CHANGE_COLUMNS).agg(
            F.sum("sign").cast("int").alias("sign"), F.max("recording").alias("last")
        )
        recording_id = when(col("sign") < 0, col("last")).otherwise(
            metadata_columns["recording"]
        )
        feed.append(
            net_changes.filter("sign != 0")
            .withColumn("recording", recording_id)
            .drop("last"),
            cursor,
        )

    if feed.is_empty():
        feed.append(
            version_changes(
                get_line_versions(lines), ORDER_KEY, ORDER_VALUES
            ).withColumns(metadata_columns),
            cursor,
        )
    elif starting_version is None:
        append_difference(
            version_changes(get_line_versions(lines), ORDER_KEY, ORDER_VALUES)
        )
    else:
        recent_lines = lines.filter(
            col("landed_at") >= lit(starting_version).cast("timestamp_ntz")
        )
        with staged(
            warehouse.spark, get_line_versions(recent_lines)
        ) as recent_versions:
            postimages = read_order_changes(warehouse).filter(
                is_insert_or_postimage() & (col("version") < starting_version)
            )
            previous_versions = lookup(
                postimages.select(*recent_versions.columns),
                recent_versions.select(*ORDER_KEY),
                ORDER_KEY,
                "semi",
            )
            changes = version_changes(
                previous_versions.unionByName(recent_versions), ORDER_KEY, ORDER_VALUES
            )
            append_difference(changes.filter(col("version") >= starting_version))


def record_silver_changes(warehouse: Warehouse) -> None:
    """Update the feed from the silver orders, starting at the earliest version with new lines."""
    silver = warehouse.table("silver.orders")
    feed = warehouse.table("silver.order_changes")
    new_lines, cursor = silver.pending_for(feed)
    if feed.position(silver.name) < silver.last_overwrite:
        record_order_changes(warehouse, silver.read(), None, cursor)
    elif starting_version := new_lines.agg(month_start(F.min("landed_at"))).first()[0]:
        record_order_changes(warehouse, silver.read(), starting_version, cursor)


def consume_order_changes(warehouse: Warehouse) -> None:
    """Apply pending change feed entries to the corrected monthly totals.

    A preimage subtracts its line from the total that included it. Totals with no remaining lines are deleted.
    """
    gold = warehouse.table("gold.corrected_monthly_orders")
    changes, cursor = warehouse.table("silver.order_changes").pending_for(gold)
    line_count_delta = when(is_insert_or_postimage(), 1).otherwise(-1) * col("sign")
    signed_changes = changes.withColumn(
        "order_qty", line_count_delta * col("order_qty")
    )
    deltas = aggregate_monthly_totals(
        signed_changes, order_lines=F.sum(line_count_delta)
    )
    merge_deltas(gold, deltas, FACT_GRAIN, cursor, keep="order_lines > 0", unique=True)
