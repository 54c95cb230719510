"""Entry points that run the streaming queries over the files currently in a folder of Parquet extracts.

Each returns its output table from the warehouse at `location`, which defaults to a new warehouse in the session's
shared scratch folder. Rerunning with the same location processes only files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingot.plans.layers import Layers
from ingot.sources.datasets import stream_dataset
from ingot.sources.warehouse import Warehouse
from ingot.streaming.orders import (
    drop_resent_lines,
    upsert_latest_lines,
    maintain_monthly_totals,
    monitor_quality,
)
from ingot.streaming.revenue import maintain_division_revenue


def stream_resent_line_filter(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return order lines deduplicated across all source files."""
    warehouse = Warehouse(spark, location)
    drop_resent_lines(
        warehouse, stream_dataset(spark, data_dir, "raw_orders")
    ).awaitTermination()
    return warehouse.read("bronze.first_seen_orders")


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the latest line for each order and product, even if corrections arrive out of order."""
    warehouse = Warehouse(spark, location)
    products_df = Layers(spark, data_dir).product_codes()
    upsert_latest_lines(
        warehouse, stream_dataset(spark, data_dir, "raw_orders"), products_df
    ).awaitTermination()
    return warehouse.read("silver.latest_orders").drop("landed_at", "bucket")


def stream_monthly_fact(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return incrementally updated monthly totals in the parent company's fact table schema."""
    warehouse = Warehouse(spark, location)
    products_df = Layers(spark, data_dir).product_codes()
    maintain_monthly_totals(
        warehouse, stream_dataset(spark, data_dir, "raw_orders"), products_df
    ).awaitTermination()
    return warehouse.read("gold.live_monthly_orders")


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return daily counts of invalid fields, with an alert on days when over 25% of lines fail validation."""
    warehouse = Warehouse(spark, location)
    monitor_quality(
        warehouse, stream_dataset(spark, data_dir, "raw_orders")
    ).awaitTermination()
    return warehouse.read("review.daily_quality")


def stream_division_revenue(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return monthly revenue by division, updated incrementally as fact rows arrive."""
    warehouse = Warehouse(spark, location)
    star_schema = Layers(spark, data_dir).star()
    maintain_division_revenue(
        warehouse, stream_dataset(spark, data_dir, "fact_orders"), star_schema
    ).awaitTermination()
    return warehouse.read("gold.live_division_revenue")
