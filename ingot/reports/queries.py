"""Report entry points. Each reads from a `source`: a warehouse or a directory of Parquet extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ingot.plans.layers import Source, open_layers
from ingot.reports import customers, estimates, products, sales
from ingot.sources.warehouse import Warehouse


def quarterly_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return units, revenue and active customers per quarter, with quarter-over-quarter growth."""
    return sales.compute_quarterly_trend(open_layers(spark, source).star())


def division_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, share of total revenue and unpriced units per division."""
    return sales.compute_revenue_by_division(open_layers(spark, source).star())


def channel_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each market's quarterly revenue by platform and channel."""
    return sales.compute_revenue_by_channel(open_layers(spark, source).star())


def dashboard_subtotals(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Write the subtotals for every combination of quarter, division and channel to a gold table."""
    totals = sales.compute_subtotals(open_layers(spark, source).star())
    return Warehouse(spark, location).store("gold.dashboard_subtotals", totals)


def acquisition_revenue_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the acquired company's monthly units and revenue with the parent company's."""
    layers = open_layers(spark, source)
    return sales.compute_company_shares(
        layers.star(), layers.orders(), layers.prices(), layers.settings
    )


def category_product_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's units and revenue, with its share and rank within its category."""
    return products.compute_product_performance(open_layers(spark, source).star())


def top_products_per_division(
    spark: SparkSession, source: Source, limit: int = 5
) -> DataFrame:
    """Return the top `limit` product variants by revenue for each division and year."""
    return products.find_best_sellers(open_layers(spark, source).star(), limit)


def monthly_sales_to_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return a gap-filled monthly time series per product, with year-to-date and prior-year revenue."""
    return products.build_monthly_series(open_layers(spark, source).star())


def price_volume_bridge(
    spark: SparkSession, source: Source, year: int = 2025
) -> DataFrame:
    """Split each product's year-over-year revenue change into a volume effect and a price effect."""
    return products.compute_revenue_bridge(
        open_layers(spark, source).star(), year - 1, year
    )


def revenue_at_monthly_price(spark: SparkSession, source: Source) -> DataFrame:
    """Compare revenue at the list price as of each order date with revenue at a single price per year."""
    layers = open_layers(spark, source)
    return products.compute_revenue_at_effective_prices(
        layers.orders(), layers.prices()
    )


def customer_order_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each customer's purchases, active months and revenue."""
    return customers.summarize_customer_activity(open_layers(spark, source).star())


def customer_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank paying customers by revenue, with their cumulative share and ABC class."""
    return customers.compute_revenue_concentration(open_layers(spark, source).star())


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by the month of first purchase."""
    return customers.compute_cohort_retention(open_layers(spark, source)["fact_orders"])


def customer_reorder_rhythm(
    spark: SparkSession, source: Source, report_date: date = date(2025, 11, 30)
) -> DataFrame:
    """Return each acquired customer's reorder frequency and flag those overdue for an order."""
    return customers.compute_reorder_frequency(
        open_layers(spark, source).orders_with_repeats(), report_date
    )


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of active customers per division by month, quarter and year."""
    return estimates.estimate_active_customers(open_layers(spark, source).star())


def approx_quantity_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of order line quantities per category."""
    layers = open_layers(spark, source)
    return estimates.estimate_quantity_percentiles(layers.orders(), layers.products())
