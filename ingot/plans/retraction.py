"""Retract landed files that were loaded in error. Their raw data is retained in bronze and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from ingot.operators.joins import lookup
from ingot.plans.history import refresh_monthly_orders
from ingot.plans.orders import aggregate_monthly_totals, with_line_subtotals
from ingot.schemas import LANDING
from ingot.sources.warehouse import Warehouse


def retract_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Remove the order lines of the given landed files (file_name) from silver and the monthly totals.

    File names are recorded first so that later loads cannot reload them, and the removed lines are saved to a
    separate table. Returns all monthly totals, with the withdrawn_lines and withdrawn_quantity removed from each.
    The next load, or `ingot.plans.bookings.book_monthly_totals`, propagates the change to the fact table.
    """
    control_table = warehouse.table("control.withdrawn_files")
    silver_table = warehouse.table("silver.orders")
    withdrawn_table = warehouse.table("review.withdrawn_orders")
    gold_table = warehouse.table("gold.monthly_orders")
    new_files = lookup(
        files.select("file_name").dropna().distinct(),
        control_table.read(),
        ["file_name"],
        "anti",
    )
    if not new_files.isEmpty():
        control_table.append(new_files)

    refresh_monthly_orders(warehouse)
    landed_lines = silver_table.read([LANDING])
    pending_files, cursor = control_table.pending_for(withdrawn_table)
    withdrawn_table.append(
        lookup(landed_lines, pending_files, ["file_name"], "semi"), cursor
    )
    lines_to_remove, cursor = withdrawn_table.pending_for(silver_table)
    if affected_months := gold_table.partitions_of(
        aggregate_monthly_totals(lines_to_remove)
    ):
        silver_table.overwrite_partition(
            lookup(landed_lines, control_table.read(), ["file_name"], "anti"),
            LANDING,
            cursor,
        )
        refresh_monthly_orders(warehouse, affected_months)
    return with_line_subtotals(gold_table.read(), withdrawn_table.read(), "withdrawn")


def find_resent_files(warehouse: Warehouse) -> DataFrame:
    """Return the file_name of every archived file that is a byte-for-byte duplicate of an earlier file."""
    return (
        warehouse.read("control.archive_manifest")
        .filter(isnotnull("duplicate_of"))
        .select("file_name")
    )
