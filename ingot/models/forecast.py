"""Monthly demand forecast per product: the product's demand level times its category's seasonal factor.

Sales of a single product are too irregular to estimate seasonality, so it is estimated per category. The fact
table is scanned once and aggregated to one row per product.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    col,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    transform,
    try_divide,
    when,
)

from ingot.functions.dates import calendar_months_between
from ingot.functions.numbers import total
from ingot.operators.joins import lookup
from ingot.plans.star import StarSchema
from ingot.runtime import materialize

MONTHS_PER_YEAR = 12
BASELINE_MONTHS = 3
# A product with no sales for this many months is treated as discontinued.
DORMANT_MONTHS = 6


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _build_product_histories(facts: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Aggregate monthly units for the previous twelve months and the horizon, per product sold before `cutoff`."""
    offset = col("offset")

    def sum_monthly_units(offsets: range) -> Column:
        return array(
            *(total(when(offset == month, col("sold_quantity"))) for month in offsets)
        )

    return (
        facts.dropna(subset=["date", "product_code"])
        .withColumn("offset", calendar_months_between(lit(cutoff), col("date")))
        .groupBy("product_code")
        .agg(
            sum_monthly_units(range(-MONTHS_PER_YEAR, 0)).alias("last_year"),
            sum_monthly_units(range(horizon)).alias("actuals"),
            (-F.min(offset)).alias("age"),
            (-F.max(when(offset < 0, offset))).alias("idle"),
        )
        .filter("age > 0")
    )


def _compute_seasonal_factors(histories: DataFrame) -> DataFrame:
    """Compute each category's seasonal factors as last year's monthly units relative to its monthly average.

    Factors are smoothed with a weighted three-month moving average. A month with no sales in the whole category,
    for example before its launch, is treated as average.
    """
    units = array(*(F.sum(col("last_year")[month]) for month in range(MONTHS_PER_YEAR)))
    positive_units = F.filter("units", lambda qty: qty > 0)
    factors = transform(
        "units", lambda qty: when(qty > 0, qty / col("average")).otherwise(1.0)
    )

    def smooth_factor(factor: Column, month: Column) -> Column:
        prev_factor, next_factor = (
            get("factors", pmod(month + step, MONTHS_PER_YEAR)) for step in (-1, 1)
        )
        return (prev_factor + 2 * factor + next_factor) / 4

    return (
        histories.groupBy("category")
        .agg(units.alias("units"))
        .withColumn(
            "average", try_divide(_array_sum(positive_units), size(positive_units))
        )
        .withColumn("factors", factors)
        .select("category", transform("factors", smooth_factor).alias("season"))
    )


def forecast_demand(star: StarSchema, cutoff: date, horizon: int = 3) -> DataFrame:
    """Forecast `horizon` months from the month starting at `cutoff`, using earlier facts only.

    Each row also includes the actual units to date and a baseline, the mean of the three months before `cutoff`.
    """
    histories = materialize(
        star.with_product(_build_product_histories(star.facts, cutoff, horizon))
    )

    def sum_last_months(column: str, months: Column) -> Column:
        return _array_sum(F.slice(column, -months, months))

    months_on_sale = least("age", lit(MONTHS_PER_YEAR))
    level = greatest(
        sum_last_months("last_year", months_on_sale), lit(0.0)
    ) / sum_last_months("season", months_on_sale)
    step = col("step")
    return (
        lookup(
            histories,
            _compute_seasonal_factors(histories),
            ["category"],
            null_matches=True,
        )
        .withColumn("level", when(col("idle") <= DORMANT_MONTHS, level).otherwise(0.0))
        .select("*", posexplode("actuals").alias("step", "actual_units"))
        .select(
            "product_code",
            add_months(lit(cutoff), step).alias("month"),
            "actual_units",
            (
                sum_last_months("last_year", lit(BASELINE_MONTHS)) / BASELINE_MONTHS
            ).alias("baseline_units"),
            (col("level") * get("season", step % MONTHS_PER_YEAR)).alias(
                "forecast_units"
            ),
        )
    )
