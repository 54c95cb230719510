"""Approximate dashboard metrics. Sketches keep the shuffle size per group fixed regardless of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from ingot.functions.dates import month_start
from ingot.operators.joins import lookup
from ingot.plans.star import StarSchema

PERIODS = ("month", "quarter", "year")
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_customers(star: StarSchema, precision: int = 14) -> DataFrame:
    """Estimate the number of active customers per division by month, quarter and year.

    The facts are scanned once to build monthly HyperLogLog sketches with 2**precision registers, which are merged
    into quarterly and yearly sketches. The default precision has a standard error of 0.8%.
    """
    monthly_sketches = (
        star.with_product(star.facts.dropna(subset=["date", "customer_code"]))
        .groupBy("division", month_start("date").alias("month"))
        .agg(
            count("*").alias("fact_rows"),
            hll_sketch_agg("customer_code", precision).alias("sketch"),
        )
    )
    periods = [
        struct(
            lit(period).alias("period"), trunc("month", period).alias("period_start")
        )
        for period in PERIODS
    ]
    approx_customer_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        monthly_sketches.select("*", inline(array(*periods)))
        .groupBy("division", "period", "period_start")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            approx_customer_count.alias("customers"),
        )
    )


def estimate_quantity_percentiles(
    orders: DataFrame, products: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate order line quantity percentiles per category, with a relative rank error of at most 1/accuracy."""
    estimates = percentile_approx("order_qty", list(PERCENTILES.values()), accuracy)
    return (
        lookup(orders, products.select("product_id", "category"), ["product_id"])
        .groupBy("category")
        .agg(
            count("*").alias("order_lines"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
