"""Merge operations for stored tables. Key matching is null-safe, and only the affected partitions are read.

All operations except `merge_deltas` read their source more than once, so pass a stored table or staged DataFrame
rather than an expensive query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    desc,
    lit,
    rank,
    struct,
    xxhash64,
)

from ingot.operators.bitmaps import split_by_possible_match
from ingot.operators.dedup import max_row_per_key
from ingot.runtime import repartition_by_range, staged
from ingot.sources.tables import Cursor, Table


class DuplicateKeyError(ValueError):
    """Raised when an upsert is ambiguous because the source has multiple rows for the same key."""


def _repartition_for_merge(
    table: Table, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Range-partition by the table's partition column, then the other keys, so merge and write share one shuffle."""
    return repartition_by_range(
        df, *sorted(keys, key=lambda key: key != table.partition_by)
    )


def _require_partition_in_keys(table: Table, keys: Sequence[str]) -> None:
    if table.partition_by not in (None, *keys):
        raise ValueError(
            f"a merge into {table.name} needs {table.partition_by} among its keys"
        )


def _replace(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    affected_partitions: list[str] | None,
    cursor: Cursor | None = None,
) -> None:
    combined = (
        table.read(affected_partitions)
        .withColumn("_new", lit(False))
        .unionByName(source.withColumn("_new", lit(True)))
    )
    key_window = Window.partitionBy(*keys).orderBy(desc("_new"))
    merged = (
        _repartition_for_merge(table, combined, keys)
        .withColumn("_rank", rank().over(key_window))
        .filter("_rank = 1")
    )
    table.overwrite(
        merged.drop("_new", "_rank"), cursor, affected_partitions, arranged=True
    )


def _require_unique_keys(table: Table, source: DataFrame, keys: Sequence[str]) -> None:
    duplicate_keys = (
        _repartition_for_merge(table, source, keys)
        .groupBy(*keys)
        .count()
        .filter(col("count") > 1)
    )
    example = duplicate_keys.agg(F.min(struct(*keys))).first()[0]
    if example is not None:
        raise DuplicateKeyError(f"the source has several rows for {example.asDict()}")


def upsert(table: Table, source: DataFrame, keys: Sequence[str]) -> None:
    """Upsert like `replace_keys`, checking for duplicate source keys in the pass that finds the affected partitions."""
    _require_partition_in_keys(table, keys)
    # Unique hashes imply unique keys, so the keys themselves are only shuffled if a duplicate hash is found.
    hashes = source.select(
        table.partition_name().alias("part"), xxhash64(*keys).alias("hash")
    )
    hash_counts = (
        repartition_by_range(hashes, *hashes.columns).groupBy(*hashes.columns).count()
    )
    has_duplicate_hashes, affected_partitions = hash_counts.agg(
        bool_or(col("count") > 1), collect_set("part")
    ).first()
    if has_duplicate_hashes:
        _require_unique_keys(table, source, keys)
    _replace(table, source, keys, affected_partitions)


def replace_keys(
    table: Table, source: DataFrame, keys: Sequence[str], cursor: Cursor | None = None
) -> None:
    """Replace all existing rows for each source key with the source rows, and insert rows with new keys."""
    _require_partition_in_keys(table, keys)
    _replace(table, source, keys, table.partitions_of(source), cursor)


def upsert_greatest(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    cursor: Cursor | None = None,
) -> None:
    """Upsert `source`, keeping the existing or incoming row with the greatest `by` values for each key."""
    _require_partition_in_keys(table, keys)
    affected_partitions = None if table.is_empty() else table.partitions_of(source)
    combined = _repartition_for_merge(
        table, table.read(affected_partitions).unionByName(source), keys
    )
    table.overwrite(
        max_row_per_key(combined, keys, by), cursor, affected_partitions, arranged=True
    )


def insert_missing(
    table: Table, source: DataFrame, cursor: Cursor | None = None
) -> None:
    """Append the distinct source rows not already in the table, matching on all columns. Nothing is rewritten."""
    affected_partitions = None if table.is_empty() else table.partitions_of(source)
    existing, _ = split_by_possible_match(
        table.read(affected_partitions), source, source.columns
    )
    # A single aggregation replaces a distinct and an anti join.
    combined = source.withColumn("_stored", lit(False)).unionByName(
        existing.withColumn("_stored", lit(True))
    )
    deduplicated = (
        _repartition_for_merge(table, combined, source.columns)
        .groupBy(*source.columns)
        .agg(bool_or("_stored").alias("_stored"))
    )
    table.append(
        deduplicated.filter("NOT _stored").drop("_stored"), cursor, arranged=True
    )


def merge_deltas(
    table: Table,
    deltas: DataFrame,
    keys: Sequence[str],
    cursor: Cursor,
    keep: Column | str = "true",
    unique: bool = False,
) -> None:
    """Add `deltas` (one row per key) to the stored sums, and delete rows that no longer satisfy `keep`.

    Addition is not idempotent, so the cursor is required. The initial load is written without repartitioning, so
    range-partition `deltas` by the table's partition column. If the stored keys are `unique`, existing rows need no
    further aggregation, and those without a delta are copied without a shuffle.
    """
    if table.includes(cursor):
        return
    if table.is_empty():
        table.append(deltas.filter(keep), cursor, arranged=True)
        return
    with staged(table.spark, deltas) as staged_deltas:
        affected_partitions = table.partitions_of(staged_deltas)
        sums = [F.sum(name).alias(name) for name in deltas.columns if name not in keys]
        existing = table.read(affected_partitions)
        possible_matches, unchanged = (
            split_by_possible_match(existing, staged_deltas, keys)
            if unique
            else (existing, existing.limit(0))
        )
        updated = (
            _repartition_for_merge(
                table, possible_matches.unionByName(staged_deltas), keys
            )
            .groupBy(*keys)
            .agg(*sums)
        )
        table.overwrite(
            updated.unionByName(unchanged).filter(keep),
            cursor,
            affected_partitions,
            arranged=True,
        )
