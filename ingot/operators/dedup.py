"""Deterministic deduplication: select one row per key by value, regardless of input order.

Rows are selected with an aggregation rather than a window. Partial aggregation keeps one row per key in each task, so
a hot key with a third of all rows costs no more than any other. Input range-partitioned by the keys is not reshuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ingot.operators.bitmaps import split_by_possible_match
from ingot.runtime import repartition_by_range, is_large, staged

# Maximum number of row copies generated by exploding a single array.
_COPIES = 10_000


def _ordering_columns(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> list[str]:
    return [
        *by,
        *(name for name in rows.columns if name not in keys and name not in by),
    ]


def _aggregate_row_per_key(
    rows: DataFrame, keys: Sequence[str], row_agg: Column, extra_aggs: dict[str, Column]
) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    columns = [name if name in keys else f"_winner.{name}" for name in rows.columns]
    return (
        rows.groupBy(*keys)
        .agg(row_agg.alias("_winner"), *agg_exprs)
        .select(*columns, *extra_aggs)
    )


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest `by` values for each key. Nulls rank last; the other columns break ties.

    `extra_aggs` are additional aggregates computed over all rows of each key.
    """
    return _aggregate_row_per_key(
        rows, keys, F.max(struct(*_ordering_columns(rows, keys, by))), extra_aggs
    )


def min_row_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the row with the smallest `by` values for each key. As in `max_row_per_key`, nulls rank last."""
    nulls_last = [
        expr
        for name in _ordering_columns(rows, keys, by)
        for expr in (isnull(name).alias(f"_no_{name}"), col(name))
    ]
    return _aggregate_row_per_key(rows, keys, F.min(struct(*nulls_last)), extra_aggs)


def distinct_rows(rows: DataFrame, first: Sequence[str] = ()) -> DataFrame:
    """Deduplicate mostly unique rows. Large inputs are range-partitioned by all columns, starting with `first`."""
    if not is_large(rows):
        return rows.distinct()
    # Sorting holds a partition in memory once, whereas `distinct` builds two hash tables (partial and final).
    columns = _ordering_columns(rows, (), first)
    row_number = F.row_number().over(Window.partitionBy(*columns).orderBy(columns[0]))
    return (
        repartition_by_range(rows, *columns)
        .withColumn("_copy", row_number)
        .filter("_copy = 1")
        .drop("_copy")
    )


@contextmanager
def split_by_repeats(
    rows: DataFrame, first: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (possible duplicates, guaranteed unique rows). Both are only valid inside the `with` block.

    Only a hash of each row is shuffled. Its upper half depends only on the `first` columns, which adjacent rows
    tend to share, so it compresses well.
    """
    if not is_large(rows):
        yield rows, rows.limit(0)
        return
    high_bits = shiftleft(xxhash64(*first), 32)
    low_bits = shiftrightunsigned(xxhash64(*rows.columns), 32)
    hashed = rows.withColumn("_hash", high_bits.bitwiseOR(low_bits))
    hash_counts = (
        repartition_by_range(hashed.select("_hash"), "_hash").groupBy("_hash").count()
    )
    with staged(
        rows.sparkSession, hash_counts.filter(col("count") > 1).select("_hash")
    ) as duplicate_hashes:
        possible_duplicates, unique_rows = split_by_possible_match(
            hashed, duplicate_hashes, ["_hash"], reused=True
        )
        yield possible_duplicates.drop("_hash"), unique_rows.drop("_hash")


def except_all_rows(
    rows: DataFrame, other: DataFrame, first: Sequence[str] = ()
) -> DataFrame:
    """Return `rows.exceptAll(other)`, range-partitioned by all columns, starting with `first`."""
    combined = rows.withColumn("_copies", lit(1)).unionByName(
        other.withColumn("_copies", lit(-1))
    )
    net_counts = (
        repartition_by_range(combined, *_ordering_columns(rows, (), first))
        .groupBy(*rows.columns)
        .agg(F.sum("_copies").alias("_copies"))
    )
    chunk_starts = explode(sequence(lit(0), col("_copies") - 1, lit(_COPIES)))
    copies = array_repeat(
        lit(0), least(col("_copies") - col("_start"), lit(_COPIES)).cast("int")
    )
    exploded = (
        net_counts.filter("_copies > 0")
        .withColumn("_start", chunk_starts)
        .withColumn("_copy", explode(copies))
    )
    return exploded.select(*rows.columns)
