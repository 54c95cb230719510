"""Joins that tolerate skewed join keys.

Dimensions grow with the data, so no broadcast hints are used. Spark broadcasts a side whose estimated or
measured size is under its threshold; otherwise it shuffles, and adaptive query execution (AQE) splits skewed
partitions. AQE can only do so when both inputs come directly from shuffles and no downstream operator relies
on the join's partitioning, which no longer holds once either side is grouped by the join key. A null-safe
comparison partitions by different expressions than a grouping does, so it meets both conditions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, last, lit


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_matches: bool = False,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `dimension` with at most a few rows per key.

    `how` is 'left', 'inner', 'semi' or 'anti'. The join keys appear once, in their original positions in `df`.
    """
    if not null_matches:
        dimension = dimension.filter(
            " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        )
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(dimension.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def translate(df: DataFrame, column: str, mapping: DataFrame, into: str) -> DataFrame:
    """Map `column` from raw_value to mapped_value and store the result in `into`. Unmapped values become null."""
    entries = mapping.select(col("raw_value").alias(column), "mapped_value")
    return (
        lookup(df, entries, [column])
        .withColumn(into, col("mapped_value"))
        .drop("mapped_value")
    )


def fill_missing(
    df: DataFrame, column: str, corrections: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fill nulls in `column` from `corrections`, using the minimum value if a key has several."""
    fill_values = corrections.groupBy(*keys).agg(F.min(column).alias("_correction"))
    filled = lookup(df, fill_values, keys).withColumn(
        column, coalesce(column, "_correction")
    )
    return filled.drop("_correction")


def asof_lookup(
    df: DataFrame, timeline: DataFrame, keys: Sequence[str], on: str, value: str
) -> DataFrame:
    """As-of join: add `value` from the key's latest timeline entry at or before each row's `on` time.

    Both sides are unioned and sorted per key, so each row matches at most one entry. Aggregate both to one row
    per key and day first, so that even a hot key's row count is bounded by the number of days.
    """
    combined = df.withColumn("_asks", lit(True)).unionByName(
        timeline.select(*keys, on, value, lit(False).alias("_asks")),
        allowMissingColumns=True,
    )
    asof_window = (
        Window.partitionBy(*keys)
        .orderBy(on, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined.withColumn(value, last(value, ignorenulls=True).over(asof_window))
        .filter("_asks")
        .drop("_asks")
    )
