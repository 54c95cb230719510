"""Sales reports by period, division, channel and company."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    quarter,
    try_divide,
    when,
    year,
)

from ingot.functions.dates import month_start
from ingot.functions.numbers import total
from ingot.functions.text import surrogate_key
from ingot.operators.joins import lookup
from ingot.operators.validate import filter_not_null
from ingot.plans.prices import get_latest_prices
from ingot.plans.star import StarSchema, sales_measures
from ingot.settings import DEFAULTS, Settings


def _aggregate_by_customer(sales: DataFrame, *group_keys: str) -> DataFrame:
    """Pre-aggregate priced facts to one row per customer and group, removing skew on the customer key."""
    sums = [F.sum(name).alias(name) for name in ("sold_quantity", "total_amount_inr")]
    return sales.groupBy(*group_keys, "customer_code").agg(*sums)


def compute_quarterly_trend(star: StarSchema) -> DataFrame:
    """Compute quarterly units, revenue, active customers and quarter-over-quarter growth for the reporting period."""
    sales = star.with_amount(star.with_month(star.facts, "inner"))
    sales_with_quarter = sales.withColumn(
        "quarter_number", year("date") * 4 + quarter("date")
    )
    quarterly_totals = (
        _aggregate_by_customer(sales_with_quarter, "year_quarter", "quarter_number")
        .groupBy("year_quarter", "quarter_number")
        .agg(*sales_measures(), count("customer_code").alias("customers"))
    )
    # This unpartitioned window has one row per quarter. Its range frame is empty if the previous quarter had no sales.
    previous_revenue = F.max("revenue_inr").over(
        Window.orderBy("quarter_number").rangeBetween(-1, -1)
    )
    growth = try_divide(
        col("revenue_inr") - col("previous_revenue_inr"), "previous_revenue_inr"
    )
    trend = quarterly_totals.withColumn(
        "previous_revenue_inr", previous_revenue
    ).withColumn("growth", growth)
    return trend.orderBy("quarter_number").drop("quarter_number")


def compute_revenue_by_division(star: StarSchema) -> DataFrame:
    """Compute revenue, share of total revenue and unpriced units per division."""
    units, revenue = sales_measures()
    unpriced_units = total(when(isnull("price_inr"), col("sold_quantity"))).alias(
        "unpriced_units"
    )
    totals = (
        star.with_product(star.yearly_product_sales())
        .groupBy("division")
        .agg(units, unpriced_units, revenue)
    )
    # This unpartitioned window has only one row per division.
    total_revenue = F.sum("revenue_inr").over(Window.partitionBy())
    return totals.withColumn(
        "revenue_share", try_divide("revenue_inr", total_revenue)
    ).orderBy(desc("revenue_inr"))


def compute_revenue_by_channel(star: StarSchema) -> DataFrame:
    """Break down each market's quarterly revenue by platform and channel."""
    customer_totals = _aggregate_by_customer(
        star.with_amount(star.with_month(star.facts, "inner")), "year_quarter"
    )
    channel_totals = (
        star.with_customer(customer_totals)
        .groupBy("year_quarter", "market", "platform", "channel")
        .agg(
            count("customer_code").alias("customers"),
            total("total_amount_inr").alias("revenue_inr"),
        )
    )
    market_revenue = F.sum("revenue_inr").over(
        Window.partitionBy("year_quarter", "market")
    )
    return channel_totals.withColumn(
        "market_share", try_divide("revenue_inr", market_revenue)
    )


def compute_subtotals(star: StarSchema) -> DataFrame:
    """Compute subtotals and exact customer counts for every combination of the dashboard's three filters."""
    flags = ("by_quarter", "by_division", "by_channel")
    sales = star.with_month(star.with_product(star.with_amount(star.facts)))
    # Each grouping set duplicates its input, so pre-aggregate the facts by customer. A customer has one channel,
    # so customer counts are additive across channels and only the other two filters need their own grouping sets.
    grouping_sets = [
        ["channel", *keys]
        for keys in ([], ["year_quarter"], ["division"], ["year_quarter", "division"])
    ]
    subtotals = (
        star.with_customer(_aggregate_by_customer(sales, "year_quarter", "division"))
        .groupingSets(grouping_sets, "year_quarter", "division", "channel")
        .agg(
            (grouping("year_quarter") == 0).alias("by_quarter"),
            (grouping("division") == 0).alias("by_division"),
            *sales_measures(),
            count_distinct("customer_code").alias("customers"),
        )
        .withColumn("by_channel", explode(lit([True, False])))
    )
    # The dashboard expects a grand total row even when there are no facts.
    grand_total = subtotals.sparkSession.sql("VALUES (false, false, false)").toDF(
        *flags
    )
    return (
        subtotals.unionByName(grand_total, allowMissingColumns=True)
        .groupBy(
            *flags,
            "year_quarter",
            "division",
            when(col("by_channel"), col("channel")).alias("channel"),
        )
        .agg(
            *(total(name).alias(name) for name in ("units", "revenue_inr", "customers"))
        )
    )


def compute_company_shares(
    star: StarSchema,
    orders: DataFrame,
    prices: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the parent company's monthly units and revenue with those in the acquired company's silver tables.

    Facts for acquired customers come from an earlier load and are excluded from the parent's totals.
    """
    acquired_customers = star.read("dim_customers").filter(
        col("channel") == settings.channel
    )
    parent_facts = lookup(
        star.facts.filter(isnotnull("date")),
        acquired_customers,
        ["customer_code"],
        "anti",
    )
    parent_sales = star.with_amount(
        parent_facts.groupBy(month_start("date").alias("date"), "product_code").agg(
            F.sum("sold_quantity").alias("sold_quantity")
        )
    ).selectExpr(
        "date AS month",
        "sold_quantity AS parent_units",
        "total_amount_inr AS parent_revenue_inr",
    )

    acquired_volumes = (
        filter_not_null(orders, "order_placement_date")
        .groupBy(month_start("order_placement_date").alias("month"), "product_id")
        .agg(F.sum("order_qty").alias("acquired_units"))
        .withColumns(
            {"product_code": surrogate_key("product_id"), "year": year("month")}
        )
    )
    acquired_sales = lookup(
        acquired_volumes, get_latest_prices(prices), ["product_code", "year"]
    ).selectExpr(
        "month", "acquired_units", "acquired_units * price_inr AS acquired_revenue_inr"
    )

    all_sales = parent_sales.unionByName(acquired_sales, allowMissingColumns=True)
    monthly_totals = all_sales.groupBy("month").agg(
        *(total(name).alias(name) for name in all_sales.columns[1:])
    )
    total_revenue = col("parent_revenue_inr") + col("acquired_revenue_inr")
    return monthly_totals.withColumn(
        "acquired_share", try_divide("acquired_revenue_inr", total_revenue)
    )
