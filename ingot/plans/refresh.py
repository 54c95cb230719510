"""Orchestration of all warehouse loads in dependency order."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ingot.functions.numbers import total
from ingot.plans.customers import load_customers
from ingot.plans.dashboard import STAR_TABLES, publish_dashboard
from ingot.plans.facts import copy_parent_facts
from ingot.plans.history import backfill_orders
from ingot.plans.increments import load_landed_orders
from ingot.plans.months import load_months
from ingot.plans.prices import load_prices
from ingot.plans.products import load_products
from ingot.runtime import run_in_parallel
from ingot.schemas import TABLES
from ingot.settings import DEFAULTS, Settings
from ingot.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Sources:
    """CSV input directories for a full refresh, plus the archive directory for processed files."""

    customers: str
    products: str
    prices: str
    order_history: str
    landing: str
    processed: str
    parent_facts: str

    @classmethod
    def under(cls, root: str) -> Sources:
        """Build the default layout: one subdirectory of `root` per field, named after that field."""
        return cls(*(f"{str(root).rstrip('/')}/{field.name}" for field in fields(cls)))


def refresh_warehouse(
    spark: SparkSession,
    sources: Sources,
    location: str,
    settings: Settings = DEFAULTS,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Run every load into the warehouse at `location`, then publish its tables and return the dashboard view.

    `arrivals` is the delivery log (file_name, landed_at) of both historical and newly landed order files.
    Independent loads run in parallel. A failed load blocks its downstream loads and the view, while
    the others finish. Each load is idempotent, so an interrupted refresh is resumed by calling this again.
    """
    warehouse = Warehouse(spark, location)
    warehouse.create_areas()

    def load_facts() -> None:
        backfill_orders(spark, sources.order_history, location, settings, arrivals)
        load_landed_orders(
            spark, sources.landing, sources.processed, location, settings, arrivals
        )
        copy_parent_facts(spark, sources.parent_facts, location, settings)

    def load_products_and_downstream() -> None:
        load_products(spark, sources.products, location, settings)
        run_in_parallel(
            spark,
            lambda: load_prices(spark, sources.prices, location, settings),
            load_facts,
        )

    run_in_parallel(
        spark,
        lambda: load_customers(spark, sources.customers, location, settings),
        lambda: load_months(spark, location, settings),
        load_products_and_downstream,
    )
    return publish_warehouse(warehouse, settings)


def publish_warehouse(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Register every table in the catalog for SQL access, then create and return the dashboard view."""
    warehouse.publish(TABLES.keys() - STAR_TABLES)
    return publish_dashboard(warehouse, settings)


def catalog_contents(spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
    """Return row counts and, where applicable, units sold for the main catalog tables and the dashboard view."""
    view = settings.dashboard_view
    quantity_columns = {
        "silver.orders": "order_qty",
        "gold.fact_orders": "sold_quantity",
        view: "sold_quantity",
    }
    layer_tables = map(
        ".".join,
        product(("bronze", "silver"), ("customers", "products", "prices", "orders")),
    )

    def summarize_table(name: str) -> DataFrame:
        units = (
            total(quantity_columns[name])
            if name in quantity_columns
            else lit(None).cast("bigint")
        )
        return (
            spark.table(name)
            .agg(lit(name), count("*"), units)
            .toDF("table_name", "row_count", "units")
        )

    return reduce(
        DataFrame.union,
        map(summarize_table, [*layer_tables, "review.orders", *STAR_TABLES, view]),
    )
