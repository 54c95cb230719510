"""Cleaning and merge jobs that read a directory of Parquet extracts instead of CSV exports.

Jobs that persist tables write them to the warehouse at `location` and return the written data. By default,
a new warehouse is created in the session's shared scratch directory.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ingot.operators.changes import snapshot_diff
from ingot.operators.merge import upsert
from ingot.plans.change_feed import (
    consume_order_changes,
    read_order_changes,
    record_order_changes,
)
from ingot.plans.customers import as_customer_dimension
from ingot.plans.history import clean_history, store_history
from ingot.plans.layers import Layers
from ingot.plans.months import load_months, build_months_from_facts
from ingot.plans.orders import get_latest_lines, aggregate_monthly_totals
from ingot.plans.prices import (
    get_closing_prices,
    get_latest_prices,
    build_price_periods,
)
from ingot.plans.products import as_product_dimension
from ingot.plans.replay import load_repaired_orders, replay_rejected_orders
from ingot.runtime import staged
from ingot.schemas import FACT_FIELDS, SILVER_ORDER_COLUMNS
from ingot.settings import DEFAULTS
from ingot.sources.warehouse import PARENT_TABLES, Warehouse


def customers_silver(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write silver customers with normalized names, mapped and corrected cities, and parent company attributes."""
    return Warehouse(spark, location).store(
        "silver.customers", Layers(spark, data_dir).customers()
    )


def products_silver(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write rebranded products to silver with their variant, surrogate key and division."""
    return Warehouse(spark, location).store(
        "silver.products", Layers(spark, data_dir).products()
    )


def prices_silver(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write monthly prices of known products to silver, with dates parsed, signs fixed and unknown prices set to 0."""
    return Warehouse(spark, location).store(
        "silver.prices", Layers(spark, data_dir).prices()
    )


def orders_silver(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write valid, deduplicated, typed order lines to silver with their product code."""
    silver_orders = store_history(
        Warehouse(spark, location), "silver.orders", Layers(spark, data_dir).orders()
    )
    return silver_orders.select(*SILVER_ORDER_COLUMNS)


def orders_monthly_gold(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Aggregate the order history into gold monthly totals and return them in the parent company's fact schema."""
    totals = aggregate_monthly_totals(
        Layers(spark, data_dir).orders(), new_lines=lit(0).cast("bigint")
    )
    gold_table = Warehouse(spark, location).table("gold.monthly_orders")
    gold_table.overwrite(totals, arranged=True)
    return gold_table.read().select(*FACT_FIELDS)


def orders_key_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest line for each order and product, with its version count."""
    return get_latest_lines(Layers(spark, data_dir).orders(), versions=count("*")).drop(
        "landed_at"
    )


def price_closing_list(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write each year's closing price list, which the price load supplies to the parent company as yearly prices."""
    prices = get_closing_prices(Layers(spark, data_dir).prices())
    return Warehouse(spark, location).store("gold.acquired_prices", prices)


def price_latest_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per product and year, whether or not it is on the closing list."""
    return get_latest_prices(Layers(spark, data_dir).prices())


def price_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity periods, each with the previous price."""
    return build_price_periods(Layers(spark, data_dir).prices())


def month_dimension_from_facts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write a month dimension covering the fact table's date range instead of a fixed reporting period."""
    months = build_months_from_facts(Layers(spark, data_dir)["fact_orders"])
    return Warehouse(spark, location).store("gold.dim_date", months)


def silver_change_feed(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Record and return the inserts and updates that each month's files made to the keyed silver orders."""
    warehouse = Warehouse(spark, location)
    record_order_changes(warehouse, Layers(spark, data_dir).orders_with_repeats())
    return read_order_changes(warehouse)


def gold_from_change_feed(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain monthly totals from the change feed alone, counting only the latest version of a corrected line."""
    warehouse = Warehouse(spark, location)
    record_order_changes(warehouse, Layers(spark, data_dir).orders_with_repeats())
    consume_order_changes(warehouse)
    return warehouse.read("gold.corrected_monthly_orders")


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the acquired customers in the parent company's dimension against the newly cleaned export."""
    layers = Layers(spark, data_dir)
    existing_customers = layers["dim_customers"].filter(
        col("channel") == DEFAULTS.channel
    )
    return snapshot_diff(
        existing_customers, as_customer_dimension(layers.customers()), ["customer_code"]
    )


def product_dimension_changes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the cleaned products into the product dimension and diff the before and after snapshots."""
    dimension = (
        Warehouse(spark, location)
        .adopt(data_dir, ["gold.dim_products"])
        .table("gold.dim_products")
    )
    previous_snapshot = dimension.read()
    with staged(
        spark, as_product_dimension(Layers(spark, data_dir).products())
    ) as products:
        upsert(dimension, products, ["product_code"])
    return snapshot_diff(previous_snapshot, dimension.read(), ["product_code"])


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    order_id_pattern: str = r"\S{12,13}",
) -> DataFrame:
    """Load the order history, replay rejected lines with a relaxed order id rule, and return the changed totals."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, location)
    products = layers.product_codes()
    clean_history(warehouse, layers["raw_orders"], products, DEFAULTS)
    return replay_rejected_orders(
        warehouse, products, replace(DEFAULTS, order_id_pattern=order_id_pattern)
    )


def orders_repair_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the history, then its rejected lines with imputed customers and quantities; return all monthly totals."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(spark, location)
    products = layers.product_codes()
    clean_history(warehouse, layers["raw_orders"], products, DEFAULTS)
    return load_repaired_orders(warehouse, layers["raw_orders"], products)
