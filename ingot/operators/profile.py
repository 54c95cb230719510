"""Data profiling for string columns: summary statistics, type inference and frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    trim,
    try_divide,
    when,
)

from ingot.functions.dates import parse_date
from ingot.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, total
from ingot.functions.text import matches
from ingot.operators.joins import lookup
from ingot.runtime import materialize

# One bit per type. Each value has a mask of its compatible types; a column's mask is the bitwise AND of those.
_BIGINT, _DOUBLE, _DATE = 1, 2, 4


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    return df.unpivot(list(id_columns), list(columns), "column_name", "value")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact counts, min and max, and the mean and sample stddev of its numeric values.

    A single scan computes counts per distinct value. The standard deviation then uses the precomputed
    mean, because the sum-of-squares formula loses all precision on large, closely spaced IDs.
    """
    trimmed, count = trim("value"), col("count")
    value_counts = _unpivot_columns(df, columns).groupBy("column_name", "value").count()
    parsed_values = materialize(
        value_counts.withColumn(
            "number",
            when(matches(trimmed, DECIMAL_PATTERN), trimmed.try_cast("double")),
        )
    )
    numeric_by_column = parsed_values.filter(isnotnull("number")).groupBy("column_name")
    means = dict(
        numeric_by_column.agg(F.sum(col("number") * count) / F.sum(count)).collect()
    )

    def build_column_stats(name: str) -> Column:
        is_current_column = col("column_name") == name
        mean = lit(means.get(name)).cast("double")
        value = when(is_current_column, col("value"))
        number = when(is_current_column, col("number"))
        numeric_count = total(when(number.isNotNull(), count))
        return struct(
            lit(name).alias("column_name"),
            total(when(value.isNotNull(), count)).alias("filled"),
            total(when(is_current_column & value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            numeric_count.alias("numeric_values"),
            mean.alias("mean"),
            sqrt(
                try_divide(F.sum(F.pow(number - mean, 2) * count), numeric_count - 1)
            ).alias("stddev"),
        )

    # A grouped min/max on strings makes Spark sort all values. A global aggregation only streams through them.
    return parsed_values.agg(
        array(*map(build_column_stats, columns)).alias("profiles")
    ).select(inline("profiles"))


def _type_name(mask_col: str) -> Column:
    def has_bit(bit: int) -> Column:
        return col(mask_col).bitwiseAND(bit) != 0

    return (
        when(has_bit(_BIGINT), "bigint")
        .when(has_bit(_DOUBLE), "double")
        .when(has_bit(_DATE), "date")
        .otherwise("string")
    )


def infer_types(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Infer each column's narrowest compatible type, both per `by` group and across all groups."""
    trimmed = trim("value")
    type_mask = (
        when(matches(trimmed, INTEGER_PATTERN), _BIGINT | _DOUBLE)
        .when(matches(trimmed, DECIMAL_PATTERN), _DOUBLE)
        .when(parse_date(trimmed, ["yyyy-MM-dd"]).isNotNull(), _DATE)
        .when(trimmed.isNotNull(), 0)
    )
    grouped = _unpivot_columns(df, columns, [by]).groupBy(by, "column_name")
    group_masks = materialize(
        grouped.agg(F.count("value").alias("filled"), bit_and(type_mask).alias("fits"))
    )
    overall_masks = group_masks.groupBy("column_name").agg(
        bit_and("fits").alias("fits_overall")
    )
    return lookup(group_masks, overall_masks, ["column_name"]).select(
        by,
        "column_name",
        "filled",
        _type_name("fits").alias("inferred_type"),
        _type_name("fits_overall").alias("overall_type"),
    )


def frequent_values(df: DataFrame, min_support: float) -> DataFrame:
    """Return each column's non-null values that occur in at least a `min_support` fraction of rows, with row_count.

    The first scan finds candidates with a Misra-Gries summary, which has at most 2/min_support entries per column
    and no false negatives. The second scan counts only the candidates, so the long tail is never shuffled.
    """
    candidates = df.stat.freqItems(df.columns, min_support / 2).first()
    masked = df.select(
        *(
            when(
                col(name).isin([value for value in values if value is not None]),
                col(name),
            ).alias(name)
            for name, values in zip(df.columns, candidates)
        )
    )
    value_counts = (
        _unpivot_columns(masked, df.columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )
    per_column = value_counts.groupBy("column_name").agg(
        F.sum("row_count").alias("all_rows"),
        collect_list(struct("value", "row_count")).alias("counts"),
    )
    return (
        per_column.select("column_name", "all_rows", inline("counts"))
        .filter(
            isnotnull("value") & (col("row_count") / col("all_rows") >= min_support)
        )
        .drop("all_rows")
    )
