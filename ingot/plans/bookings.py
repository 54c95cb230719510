"""Merge the acquired company's monthly totals into the parent's fact table, however loads are split across runs.

The order history forms one batch, as do the files of each landing day. A batch's monthly totals are candidate facts,
inserted only if no identical row exists. A journal tracks how many batches produce each total (`offers`) and whether
a fact row was inserted for it. When a batch's lines change, the changed totals replace the rows it previously
inserted. Unchanged totals are never resubmitted, so the facts can safely be consolidated between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    length,
    lit,
    to_date,
    when,
    zeroifnull,
)

from ingot.operators.bitmaps import split_by_possible_match
from ingot.operators.joins import lookup
from ingot.plans.orders import aggregate_monthly_totals
from ingot.runtime import repartition_by_range, staged
from ingot.schemas import FACT_FIELDS, LANDING
from ingot.sources.warehouse import Warehouse

# Totals use a surrogate key as their product code, so facts with a different code length can never match.
_CODE_LENGTH = 64


def _with_batch(lines: DataFrame) -> DataFrame:
    """Add a batch column holding the landing date, or null for historical lines."""
    return lines.withColumn(
        "batch", when(col("origin") == LANDING, to_date("landed_at"))
    )


def _aggregate_batch_totals(lines: DataFrame) -> DataFrame:
    return aggregate_monthly_totals(lines, per=["batch"], offers=lit(1))


def _compute_batch_deltas(lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the current totals (`offers` = 1) and previous totals (`offers` = -1) of batches with `new_lines`."""
    batches = {row.batch for row in new_lines.select("batch").distinct().collect()}
    # This range predicate is redundant, but it lets the scan skip files from earlier days.
    is_recent = col("landed_at") >= lit(min(batches - {None}, default=None)).cast(
        "timestamp_ntz"
    )
    affected_lines = lines.filter(
        _isin_null_safe("batch", batches) & (is_recent | lit(None in batches))
    )
    reversals = new_lines.withColumns(
        {"order_qty": -col("order_qty"), "weight": lit(-1)}
    )
    weighted_lines = affected_lines.withColumn("weight", lit(1)).unionByName(reversals)
    previous_totals = aggregate_monthly_totals(
        weighted_lines, per=["batch"], offers=when(F.sum("weight") > 0, -1)
    )
    return _aggregate_batch_totals(affected_lines).union(
        previous_totals.filter(isnotnull("offers"))
    )


def _isin_null_safe(column: str, values: set) -> Column:
    return col(column).isin(values - {None}) | isnull(column) & lit(None in values)


def _build_journal_entries(
    deltas: DataFrame, journal: DataFrame, facts: DataFrame
) -> DataFrame:
    """Build entries for `deltas`. A total's first reference may insert a fact row; removing its last retracts it."""
    combined = deltas.unionByName(
        journal.withColumnRenamed("offers", "before"), allowMissingColumns=True
    )
    combined = combined.unionByName(
        facts.withColumn("stored", lit(1)), allowMissingColumns=True
    )
    ref_delta, previous_refs, inserted_count, existing_count = (
        zeroifnull(F.sum(name)) for name in ("offers", "before", "fact_rows", "stored")
    )
    fact_rows = (
        when((previous_refs == 0) & (existing_count == 0), 1)
        .when(previous_refs + ref_delta == 0, -inserted_count)
        .otherwise(0)
    )
    grouped = repartition_by_range(combined, *FACT_FIELDS).groupBy(*FACT_FIELDS)
    return grouped.agg(ref_delta.alias("offers"), fact_rows.alias("fact_rows")).filter(
        "offers != 0"
    )


def _build_history_entries(
    totals: DataFrame, journal: DataFrame, facts: DataFrame
) -> DataFrame:
    """Build the journal entries that replace all previously journaled totals with the historical `totals`.

    Each total occurs once, so those that match no fact or journal entry are inserted without a shuffle.
    """
    candidates = totals.selectExpr(*FACT_FIELDS, "1 AS offers")
    existing = journal.select(*FACT_FIELDS).union(facts)
    possible_matches, unmatched = split_by_possible_match(
        candidates, existing, FACT_FIELDS
    )
    return _build_journal_entries(
        possible_matches.union(_reverse_entries(journal)), journal, facts
    ).union(unmatched.withColumn("fact_rows", lit(1)))


def _reverse_entries(journal: DataFrame) -> DataFrame:
    return journal.select(*FACT_FIELDS, -col("offers"))


def _post_journal_entries(warehouse: Warehouse) -> None:
    """Apply pending journal entries to the fact table. Already consolidated rows are retracted with a reversal row."""
    facts = warehouse.table("gold.fact_orders")
    entries, cursor = warehouse.table("control.fact_bookings").pending_for(facts)
    if facts.includes(cursor):
        return
    inserts, retractions = (
        entries.filter(col("fact_rows") == sign).select(*FACT_FIELDS)
        for sign in (1, -1)
    )
    if not facts.position(cursor.source) or retractions.count() == 0:
        facts.append(inserts, cursor, arranged=True)
        return
    affected_partitions = facts.partitions_of(retractions)
    existing = facts.read(affected_partitions)
    consolidated = lookup(
        retractions, existing.distinct(), FACT_FIELDS, "anti", null_matches=True
    )
    reversals = consolidated.withColumn("sold_quantity", -col("sold_quantity"))
    facts.overwrite(
        existing.exceptAll(retractions).union(reversals).union(inserts),
        cursor,
        affected_partitions,
    )


def book_monthly_totals(
    warehouse: Warehouse, history_totals: DataFrame | None = None
) -> None:
    """Incrementally update the fact table from the silver orders, aggregating only the batches that changed.

    If silver contains only the order history, pass `history_totals` to avoid aggregating it again.
    """
    silver, journal, facts = map(
        warehouse.table, ("silver.orders", "control.fact_bookings", "gold.fact_orders")
    )
    _post_journal_entries(warehouse)
    new_lines, cursor = silver.pending_for(journal)
    lines = _with_batch(silver.read())
    entries = journal.read()
    comparable_facts = facts.read().filter(length("product_code") == _CODE_LENGTH)
    if history_totals is not None:
        journal.append(
            _build_history_entries(history_totals, entries, comparable_facts), cursor
        )
    elif journal.position(silver.name) < silver.last_overwrite:
        journal.append(
            _build_journal_entries(
                _aggregate_batch_totals(lines).union(_reverse_entries(entries)),
                entries,
                comparable_facts,
            ),
            cursor,
        )
    elif not journal.includes(cursor):
        deltas = (
            _aggregate_batch_totals(lines)
            if journal.is_empty()
            else _compute_batch_deltas(lines, _with_batch(new_lines))
        )
        with staged(warehouse.spark, deltas) as staged_deltas:
            is_affected_month = _isin_null_safe(
                "date",
                {row.date for row in staged_deltas.select("date").distinct().collect()},
            )
            existing_entries, _ = split_by_possible_match(
                entries.filter(is_affected_month), staged_deltas, FACT_FIELDS
            )
            existing_facts, _ = split_by_possible_match(
                comparable_facts.filter(is_affected_month), staged_deltas, FACT_FIELDS
            )
            journal.append(
                _build_journal_entries(staged_deltas, existing_entries, existing_facts),
                cursor,
            )
    _post_journal_entries(warehouse)
