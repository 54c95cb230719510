"""Model entry points. Each reads from a `source`: a warehouse or a directory of Parquet extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from ingot.models.categories import predict_categories
from ingot.models.cross_sell import recommend_products
from ingot.models.forecast import forecast_demand
from ingot.models.segments import segment_customers
from ingot.operators.itemsets import find_frequent_itemsets
from ingot.plans.layers import Source, open_layers

# Models train on facts before this date. Later facts are held out for evaluation.
HOLDOUT_START = date(2025, 9, 1)


def demand_forecast(
    spark: SparkSession, source: Source, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return a three-month unit forecast per product, with a baseline and actuals."""
    return forecast_demand(open_layers(spark, source).star(), cutoff)


def cross_sell_recommendations(
    spark: SparkSession, source: Source, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Recommend ten products to each customer that they have not bought yet."""
    return recommend_products(open_layers(spark, source)["fact_orders"], cutoff)


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 6
) -> DataFrame:
    """Cluster customers by the distribution of their purchases across divisions."""
    return segment_customers(open_layers(spark, source).star(), segments)


def product_category_predict(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each product's category from its name, to impute missing categories and flag mislabelled products."""
    return predict_categories(open_layers(spark, source).products())


def frequent_product_sets(
    spark: SparkSession, source: Source, min_orders: int = 50
) -> DataFrame:
    """Find product sets that occur in at least `min_orders` orders, as candidates for bundles."""
    order_lines = open_layers(spark, source).orders_with_repeats()
    return find_frequent_itemsets(
        order_lines, "order_id", "product_id", min_orders
    ).select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        "support",
    )
