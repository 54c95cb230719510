"""Build and load the month dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    explode,
    lit,
    make_ym_interval,
    month,
    sequence,
    year,
)

from ingot.functions.dates import month_start
from ingot.settings import DEFAULTS, Settings
from ingot.sources.warehouse import Warehouse

# Date format pattern for each label column.
_LABEL_FORMATS = {
    "month_name": "MMMM",
    "month_short_name": "MMM",
    "quarter": "QQQ",
    "year_quarter": "yyyy-QQQ",
}


def _generate_months(date_range: DataFrame) -> DataFrame:
    start_dates = sequence(
        month_start("first"), month_start("last"), make_ym_interval(months=lit(1))
    )
    start_date = col("month_start_date")
    return date_range.select(explode(start_dates).alias("month_start_date")).select(
        start_date,
        (year(start_date) * 100 + month(start_date)).alias("date_key"),
        year(start_date).alias("year"),
        *(
            date_format(start_date, fmt).alias(name)
            for name, fmt in _LABEL_FORMATS.items()
        ),
    )


def build_month_dimension(
    spark: SparkSession, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row for each month of the reporting period."""
    date_bounds = {"first": lit(settings.first_month), "last": lit(settings.last_month)}
    return _generate_months(spark.range(0, 1, numPartitions=1).withColumns(date_bounds))


def build_months_from_facts(facts: DataFrame) -> DataFrame:
    """Return one row per month from the earliest to the latest fact, so every dated fact has a dimension row."""
    return _generate_months(
        facts.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    )


def load_months(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> None:
    """Overwrite the month dimension in the warehouse at `location` with the months of the reporting period."""
    Warehouse(spark, location).table("gold.dim_date").overwrite(
        build_month_dimension(spark, settings)
    )
