"""Sales reports by customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    lag,
    lit,
    when,
)

from ingot.functions.dates import month_start, calendar_months_between
from ingot.functions.numbers import total
from ingot.operators.ranking import running_sums
from ingot.operators.validate import filter_not_null
from ingot.plans.star import StarSchema, sales_measures


def summarize_customer_activity(star: StarSchema) -> DataFrame:
    """Summarize each customer's purchases, active months and revenue, along with their market and channel."""
    activity = (
        star.with_amount(star.facts.filter(isnotnull("customer_code")))
        .groupBy("customer_code")
        .agg(
            count_distinct(month_start("date")).alias("active_months"),
            count_distinct("product_code").alias("products"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *sales_measures(),
        )
    )
    attributes = ("customer", "market", "platform", "channel")
    return star.with_customer(activity).select(
        "customer_code", *attributes, *activity.columns[1:]
    )


def compute_revenue_concentration(
    star: StarSchema, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank paying customers by revenue and assign ABC classes by the cumulative share of those ranked above them."""
    revenue = col("revenue_inr")
    customer_revenue = (
        star.with_amount(star.facts.filter(isnotnull("customer_code")))
        .groupBy("customer_code")
        .agg(F.sum("total_amount_inr").alias("revenue_inr"))
        .filter(revenue > 0)
    )
    sort_order = [revenue.desc(), asc("customer_code")]
    ranked = running_sums(
        customer_revenue, [], sort_order, position=lit(1), covered=revenue
    )

    def is_preceding_share_below(percent: int) -> Column:
        # Use decimals to keep the comparison exact at the class boundaries, however large the total is.
        preceding_revenue = (col("covered") - revenue).cast("decimal(24, 0)")
        return (
            preceding_revenue * 100
            < col("covered_total").cast("decimal(24, 0)") * percent
        )

    revenue_class = (
        when(is_preceding_share_below(a_percent), "A")
        .when(is_preceding_share_below(b_percent), "B")
        .otherwise("C")
    )
    return ranked.select(
        "customer_code",
        revenue,
        "position",
        (col("covered") / col("covered_total")).alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by the month of first purchase."""
    purchases = facts.dropna(subset=["date", "customer_code"]).filter(
        col("sold_quantity") > 0
    )
    # In both windows, each partition has at most one row per calendar month.
    customer_months = (
        purchases.groupBy("customer_code", month_start("date").alias("month"))
        .agg(F.sum("sold_quantity").alias("units"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_code"))
        )
    )
    month_offset = calendar_months_between(col("cohort_month"), col("month"))
    return (
        customer_months.groupBy("cohort_month", month_offset.alias("months_since"))
        .agg(count("*").alias("active_customers"), F.sum("units").alias("units"))
        .withColumn(
            "cohort_customers",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_customers"))
    )


def compute_reorder_frequency(orders: DataFrame, report_date: date) -> DataFrame:
    """Compute each customer's order frequency and flag those inactive for longer than their longest previous gap."""
    order_date = col("order_placement_date")
    orders_to_date = filter_not_null(orders, "order_placement_date").filter(
        order_date <= report_date
    )
    # Grouping sets find each customer's distinct orders and distinct dates in one shuffle. The orders are then
    # aggregated into one row with a null date, so each window partition has at most one row per date.
    distinct_orders_and_dates = orders_to_date.groupingSets(
        [["customer_id", "order_id"], ["customer_id", order_date]],
        "customer_id",
        "order_id",
        order_date,
    ).agg(lit(1))
    gap_days = datediff(
        order_date,
        lag(order_date).over(Window.partitionBy("customer_id").orderBy(order_date)),
    )
    order_stats = (
        distinct_orders_and_dates.groupBy("customer_id", order_date)
        .agg(count("order_id").alias("orders"))
        .withColumn("gap", gap_days)
        .groupBy("customer_id")
        .agg(
            total("orders").alias("order_count"),
            count(order_date).alias("order_days"),
            F.max(order_date).alias("last_order"),
            avg("gap").alias("mean_gap_days"),
            F.max("gap").alias("longest_gap_days"),
        )
        .withColumn("quiet_days", datediff(lit(report_date), "last_order"))
    )
    is_overdue = col("quiet_days") > col("longest_gap_days")
    return order_stats.withColumn("overdue", coalesce(is_overdue, lit(False)))
