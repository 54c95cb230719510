"""Date parsing through a broadcast lookup table, for large DataFrames with low-cardinality date strings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_format,
    date_sub,
    explode,
    lit,
)

# Maximum number of days in the broadcast lookup table, regardless of the requested date range.
_MAX_DAYS = 3653


def with_parsed_dates(
    df: DataFrame,
    column: str,
    parse_expr: Column,
    formats: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Parse the date strings in `column`. Equivalent to `df.withColumn(column, parse_expr)`, but faster.

    The dates from `start_date` to `end_date` are rendered in each of `formats` and parsed once to build a broadcast
    lookup table. Only rows with no match in the table fall back to evaluating `parse_expr`.
    """
    days = df.sparkSession.range(
        0, min((end_date - start_date).days + 1, _MAX_DAYS), numPartitions=1
    )
    day = date_sub(lit(end_date), col("id").cast("int"))
    date_strings = days.select(
        explode(array(*(date_format(day, fmt) for fmt in formats))).alias(column)
    )
    date_lookup = broadcast(
        date_strings.distinct().withColumn("_known_date", parse_expr)
    )
    joined = df.join(date_lookup, column, "left").withColumn(
        column, coalesce("_known_date", parse_expr)
    )
    return joined.select(*df.columns)
