"""Load the acquired company's customer export into the parent company's customer dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, initcap, isnull, lit

from ingot.functions.text import empty_to_null, matches, tidy
from ingot.operators.dedup import min_row_per_key
from ingot.operators.joins import fill_missing, translate
from ingot.operators.merge import upsert
from ingot.operators.validate import get_invalid_id_rows
from ingot.plans.common import dictionary, ingest_export, read_required
from ingot.runtime import run_in_parallel
from ingot.settings import DEFAULTS, Settings
from ingot.sources.warehouse import Warehouse


def _has_valid_id(settings: Settings) -> Column:
    return matches(tidy("customer_id"), settings.customer_id_pattern)


def get_rejected_customers(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return get_invalid_id_rows(raw, "customer_id", _has_valid_id(settings))


def clean_customer_versions(
    raw: DataFrame, value_maps: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean every export row with a valid id. Cities missing from the value map become null."""
    normalised = raw.filter(_has_valid_id(settings)).select(
        tidy("customer_id").try_cast("bigint").alias("customer_code"),
        empty_to_null(initcap(tidy("customer_name"))).alias("shop_name"),
        tidy("city").alias("city"),
    )
    return translate(normalised, "city", dictionary(value_maps, "city"), into="city")


def deduplicate_customers(
    raw: DataFrame, value_maps: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per customer_code, preferring a version with a non-null city."""
    versions = clean_customer_versions(raw, value_maps, settings)
    return min_row_per_key(versions, ["customer_code"], by=["city", "shop_name"])


def clean_customers(
    raw: DataFrame,
    value_maps: DataFrame,
    corrections: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build silver customers: deduplicate, fill null cities from `corrections` and add parent company attributes."""
    city_lookup = corrections.withColumnRenamed("customer_id", "customer_code")
    filled = fill_missing(
        deduplicate_customers(raw, value_maps, settings),
        "city",
        city_lookup,
        ["customer_code"],
    )
    return filled.withColumns(
        {
            "customer_name": concat_ws("-", "shop_name", "city"),
            "market": lit(settings.market),
            "platform": lit(settings.platform),
            "channel": lit(settings.channel),
        }
    )


def as_customer_dimension(silver: DataFrame) -> DataFrame:
    return silver.withColumnRenamed("customer_name", "customer").drop(
        "shop_name", "city"
    )


def load_customers(
    spark: SparkSession, source: str, location: str, settings: Settings = DEFAULTS
) -> None:
    """Load the customer export at `source` into the warehouse at `location`.

    Every step is an idempotent overwrite or upsert, so an interrupted load can safely be rerun.
    """
    warehouse = Warehouse(spark, location)
    value_maps = read_required(warehouse, "business.value_maps")
    corrections = warehouse.read("business.city_corrections")
    silver = warehouse.table("silver.customers")
    gold = warehouse.table("gold.acquired_customers")

    def publish_gold() -> None:
        gold.overwrite(as_customer_dimension(silver.read()))
        upsert(warehouse.table("gold.dim_customers"), gold.read(), ["customer_code"])

    def report_missing_cities() -> None:
        without_city = (
            silver.read().filter(isnull("city")).select("customer_code", "shop_name")
        )
        warehouse.table("review.customers_without_city").overwrite(without_city)

    raw = ingest_export(warehouse, "customers", source, settings)
    run_in_parallel(
        spark,
        lambda: silver.overwrite(
            clean_customers(raw, value_maps, corrections, settings)
        ),
        lambda: warehouse.table("review.customers").overwrite(
            get_rejected_customers(raw, settings)
        ),
    )
    run_in_parallel(spark, publish_gold, report_missing_cities)
