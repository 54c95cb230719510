"""Order statistics over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from ingot.operators.joins import lookup
from ingot.runtime import materialize

_BLOCK_SIZE = 1 << 15


def running_sums(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column],
    **measures: Column,
) -> DataFrame:
    """Add each measure's running sum as `<name>` and its group total as `<name>_total`.

    A plain window would sort an entire group in one task. Instead, rows are split into range partitions of similar
    size, and each partition's running sum is offset by the totals of the preceding partitions. The partitions
    are materialized first because Spark resamples the range boundaries on every evaluation.
    `order_by` must uniquely order the rows within a group.
    """
    range_partitioned = rows.withColumns(measures).repartitionByRange(
        *groups, *order_by
    )
    partitioned = materialize(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )

    # These two windows only process one row per group and range partition.
    group_window = Window.partitionBy(*groups)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_sums = partitioned.groupBy(*groups, "_slice").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = partition_sums.select(
        *groups,
        "_slice",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"_before_{name}"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )

    partition_window = (
        Window.partitionBy(*groups, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(name).over(partition_window) for name in measures}
    )
    return (
        lookup(local_sums, offsets, [*groups, "_slice"], "inner", null_matches=True)
        .withColumns({name: col(name) + col(f"_before_{name}") for name in measures})
        .drop("_slice", *(f"_before_{name}" for name in measures))
    )


def top_per_group(
    rows: DataFrame, groups: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their row number in `position`.

    For limits up to 1000, Spark applies the per-group limit within each task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= limit)


def sample_per_group(
    rows: DataFrame, groups: Sequence[str], sample_size: int
) -> DataFrame:
    """Return a uniform, hash-based sample of `sample_size` rows per group, independent of input order."""
    row_hash = xxhash64(*rows.columns)
    return top_per_group(
        rows, groups, [row_hash, *map(col, rows.columns)], sample_size
    ).drop("position")


def lower_median(
    rows: DataFrame, groups: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's exact lower median of an integer column: position ceil(n/2) among n sorted values.

    Values are counted per block to locate the median's block, then counted within that block to find the median.
    For nine-digit values, both windows process fewer than 100,000 rows per group. Nearly all values are small;
    each small value gets its own block and skips the second step.
    """
    value, count = col(value_col), col("count")
    is_small = value.between(0, _BLOCK_SIZE - 1)
    with_block = rows.withColumn(
        "_block", when(is_small, value).otherwise(value - pmod(value, _BLOCK_SIZE))
    )

    group_window = Window.partitionBy(*groups)
    preceding_count = F.sum(count).over(group_window.orderBy("_block")) - count
    median_blocks = (
        with_block.groupBy(*groups, "_block")
        .count()
        .withColumn(
            "_wanted", ceil(F.sum(count).over(group_window) / 2) - preceding_count
        )
        .filter(col("_wanted").between(1, count))
    )

    cumulative_count = F.sum(count).over(
        Window.partitionBy(*groups, "_block").orderBy(value)
    )
    large_values = (
        with_block.filter(~is_small)
        .groupBy(*groups, "_block", value)
        .count()
        .withColumn("_reached", cumulative_count)
    )
    return (
        lookup(
            median_blocks,
            large_values.drop("count"),
            [*groups, "_block"],
            null_matches=True,
        )
        .filter("_reached IS NULL OR _reached >= _wanted")
        .groupBy(*groups)
        .agg(F.min(coalesce(value, "_block")).alias(output_col))
    )
