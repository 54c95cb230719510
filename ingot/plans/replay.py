"""Reprocess rejected order lines after a rule is relaxed, a missing product is added, or the lines are repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    forall,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from ingot.operators.bitmaps import split_by_possible_match
from ingot.operators.dedup import except_all_rows
from ingot.operators.joins import lookup
from ingot.plans.history import refresh_monthly_orders
from ingot.plans.orders import (
    combine_totals,
    aggregate_monthly_totals,
    filter_valid_raw_lines,
    typed_fields,
    cast_lines,
    with_line_subtotals,
)
from ingot.plans.products import with_product_code
from ingot.quality.repairs import (
    order_customers,
    quantity_evidence,
    with_usual_quantity,
)
from ingot.runtime import run_in_parallel, materialize
from ingot.schemas import FACT_GRAIN
from ingot.settings import DEFAULTS, Settings
from ingot.sources.warehouse import Warehouse

# Maps each repairable column to the column that holds its replacement value.
_REPLACEMENTS = {"customer_id": "new_customer_id", "order_qty": "new_order_qty"}


def _to_silver_orders(recovered_lines: DataFrame, settings: Settings) -> DataFrame:
    repaired = {
        name: coalesce(replacement, name) for name, replacement in _REPLACEMENTS.items()
    }
    return (
        cast_lines(recovered_lines, settings)
        .withColumns(repaired)
        .drop("reject_reasons", *_REPLACEMENTS.values())
    )


def _apply_recovered_orders(warehouse: Warehouse, settings: Settings) -> None:
    """Move recovered lines from the review table to silver and gold, applying each step exactly once."""
    recovered_table = warehouse.table("review.recovered_orders")

    def remove_from_review() -> None:
        review_table = warehouse.table("review.orders")
        lines, cursor = recovered_table.pending_for(review_table)
        remaining = except_all_rows(
            review_table.read(),
            lines.select(*review_table.schema.names),
            ["origin", "landed_at", "file_name"],
        )
        review_table.overwrite(remaining, cursor, arranged=True)

    def append_to_silver() -> None:
        silver_table = warehouse.table("silver.orders")
        lines, cursor = recovered_table.pending_for(silver_table)
        silver_table.append(_to_silver_orders(lines, settings), cursor, arranged=True)
        refresh_monthly_orders(warehouse)

    run_in_parallel(warehouse.spark, remove_from_review, append_to_silver)


def replay_rejected_orders(
    warehouse: Warehouse, products: DataFrame, settings: Settings
) -> DataFrame:
    """Move rejected lines that pass validation under `settings` to silver, and update the monthly totals.

    The lines are first written to a separate table, which serves as an audit trail and lets the next
    run resume an interrupted move. Returns the before and after values of the totals changed by this run;
    `ingot.plans.facts.restate_facts` or the next load propagates them to the fact table.
    """
    recovered_table = warehouse.table("review.recovered_orders")
    gold_table = warehouse.table("gold.monthly_orders")
    _apply_recovered_orders(warehouse, settings)
    previous_totals = gold_table.read().select(
        *FACT_GRAIN, col("sold_quantity").alias("previous_quantity")
    )

    null_replacements = dict.fromkeys(_REPLACEMENTS.values(), lit(None).cast("bigint"))
    recovered_table.append(
        filter_valid_raw_lines(
            warehouse.read("review.orders"), products, settings
        ).withColumns(null_replacements)
    )
    lines, _ = recovered_table.pending_for(warehouse.table("silver.orders"))
    _apply_recovered_orders(warehouse, settings)

    deltas = materialize(
        aggregate_monthly_totals(
            _to_silver_orders(lines, settings), recovered_lines=count("*")
        )
    )
    candidate_totals, _ = split_by_possible_match(previous_totals, deltas, FACT_GRAIN)
    return combine_totals(deltas, candidate_totals).select(
        *FACT_GRAIN,
        "recovered_lines",
        col("sold_quantity").alias("recovered_quantity"),
        "previous_quantity",
        (col("sold_quantity") + zeroifnull("previous_quantity")).alias("sold_quantity"),
    )


def _repair_rejected_orders(
    rejected: DataFrame, raw_orders: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Impute values for lines rejected only for customer or quantity, returning those that are fully repairable."""
    invalid_customer, invalid_quantity = (
        array_contains("line.reject_reasons", name) for name in _REPLACEMENTS
    )
    repairable = rejected.filter(
        forall("reject_reasons", lambda reason: reason.isin(*_REPLACEMENTS))
    )
    typed_ids = (
        typed_fields(settings)[name].alias(name)
        for name in ("order_id", "customer_id", "product_id")
    )
    lines = with_product_code(repairable, products, "inner").select(
        struct("*").alias("line"), *typed_ids
    )

    customer_id = when(invalid_customer, col("recommended_customer_id")).otherwise(
        col("customer_id")
    )
    lines = lookup(
        lines, order_customers(raw_orders, settings), ["order_id"]
    ).withColumn("customer_id", customer_id)
    observed_quantities = quantity_evidence(raw_orders, products, settings)
    lines = with_usual_quantity(
        materialize(lines.filter(isnotnull("customer_id"))), observed_quantities
    )
    return lines.filter(~invalid_quantity | isnotnull("recommended_qty")).select(
        "line.*",
        when(invalid_customer, col("customer_id")).alias("new_customer_id"),
        when(invalid_quantity, col("recommended_qty")).alias("new_order_qty"),
    )


def load_repaired_orders(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    products: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Impute customers and quantities for rejected lines, and move the repaired lines to silver and gold.

    Imputed values are derived from `raw_orders`, so one repair never influences another. The recovered orders
    table stores each raw value alongside its replacement. Returns all monthly totals, with their
    repaired_lines and repaired_quantity subtotals.
    """
    recovered_table = warehouse.table("review.recovered_orders")
    _apply_recovered_orders(warehouse, settings)
    recovered_table.append(
        _repair_rejected_orders(
            warehouse.read("review.orders"), raw_orders, products, settings
        )
    )
    _apply_recovered_orders(warehouse, settings)
    repaired = recovered_table.read().filter(
        coalesce(*_REPLACEMENTS.values()).isNotNull()
    )
    return with_line_subtotals(
        warehouse.read("gold.monthly_orders"),
        _to_silver_orders(repaired, settings),
        "repaired",
    )
