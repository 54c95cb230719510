"""Load the monthly list price export into the parent company's yearly price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    lag,
    lead,
    lit,
    trim,
    when,
    year,
)

from ingot.functions.dates import parse_date
from ingot.functions.numbers import whole_part
from ingot.functions.text import matches, replace_all
from ingot.operators.dedup import max_row_per_key
from ingot.operators.merge import upsert
from ingot.operators.validate import filter_not_null, get_invalid_id_rows
from ingot.plans.common import ingest_export, read_required
from ingot.plans.products import (
    has_valid_product_id,
    with_product_code,
    get_unknown_product_rows,
)
from ingot.runtime import run_in_parallel
from ingot.settings import DEFAULTS, Settings
from ingot.sources.warehouse import Warehouse


def get_rejected_prices(
    raw: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    unmatched = get_unknown_product_rows(raw, products, settings).withColumn(
        "reason", lit("unknown_product")
    )
    return get_invalid_id_rows(
        raw, "product_id", has_valid_product_id(settings)
    ).unionByName(unmatched)


def clean_prices(
    raw: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build silver prices for known products.

    Minus signs are treated as typos and removed. Non-numeric prices become 0 and are flagged as
    imputed, and unparseable months become null.
    """
    amount = trim(replace_all(col("gross_price"), {"-": ""}))
    is_valid_price = matches(amount, settings.price_pattern)
    return with_product_code(raw.distinct(), products, "inner").select(
        "product_code",
        trim("product_id").alias("product_id"),
        parse_date(
            replace_all(col("month"), {" ": ""}), settings.price_date_formats
        ).alias("month"),
        when(is_valid_price, whole_part(amount)).otherwise(0).alias("gross_price"),
        (~is_valid_price).alias("price_imputed"),
    )


def get_closing_prices(prices: DataFrame) -> DataFrame:
    """Return each year's last price list. A product missing from that list has no price for the year."""
    # Filter with a scalar subquery of one date per year. A join would shuffle all prices on a low-cardinality key.
    closing_dates = (
        prices.groupBy(year("month"))
        .agg(F.max("month").alias("last"))
        .agg(collect_list("last"))
    )
    return (
        prices.filter(array_contains(closing_dates.scalar(), col("month")))
        .groupBy("product_code", year("month").alias("year"))
        .agg(F.max("gross_price").alias("price_inr"))
        .select("product_code", "price_inr", "year")
    )


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest price per product and year, breaking ties by highest price, then non-imputed first."""
    candidates = filter_not_null(prices, "month").select(
        "product_code",
        year("month").alias("year"),
        col("gross_price").alias("price_inr"),
        col("month").alias("priced_on"),
        "price_imputed",
        (~col("price_imputed")).alias("stated"),
    )
    latest = max_row_per_key(
        candidates, ["product_code", "year"], by=["priced_on", "price_inr", "stated"]
    )
    return latest.drop("stated")


def get_non_imputed_prices(prices: DataFrame) -> DataFrame:
    """Return the highest non-imputed gross_price per product and priced_on date."""
    non_imputed = filter_not_null(prices.filter(~col("price_imputed")), "month")
    grouped = non_imputed.groupBy("product_id", col("month").alias("priced_on"))
    return grouped.agg(F.max("gross_price").alias("gross_price"))


def build_price_periods(prices: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of non-imputed prices, with one row per validity period.

    valid_to is exclusive: it is the start date of the next price, or null for the current price.
    """
    # A product has at most one non-imputed price per day, so the date range bounds each window partition.
    window = Window.partitionBy("product_id").orderBy("priced_on")
    with_previous = get_non_imputed_prices(prices).withColumn(
        "previous_price", lag("gross_price").over(window)
    )
    return with_previous.filter("gross_price IS DISTINCT FROM previous_price").select(
        "product_id",
        col("priced_on").alias("valid_from"),
        lead("priced_on").over(window).alias("valid_to"),
        "gross_price",
        "previous_price",
    )


def load_prices(
    spark: SparkSession, source: str, location: str, settings: Settings = DEFAULTS
) -> None:
    """Load the folder of price files at `source` into the warehouse at `location`.

    Every step is an idempotent overwrite or upsert, so an interrupted load can safely be rerun.
    """
    warehouse = Warehouse(spark, location)
    products = read_required(warehouse, "silver.products")
    silver = warehouse.table("silver.prices")
    gold = warehouse.table("gold.acquired_prices")

    raw = ingest_export(warehouse, "prices", source, settings)
    run_in_parallel(
        spark,
        lambda: silver.overwrite(clean_prices(raw, products, settings)),
        lambda: warehouse.table("review.prices").overwrite(
            get_rejected_prices(raw, products, settings)
        ),
    )
    gold.overwrite(get_closing_prices(silver.read()))
    upsert(
        warehouse.table("gold.dim_gross_price"), gold.read(), ["product_code", "year"]
    )
