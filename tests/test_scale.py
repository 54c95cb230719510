"""Tests that the jobs scale on a cluster, limited to what can be checked in their query plans."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64

from ingot.operators.joins import lookup
from ingot.plans.layers import Layers
from ingot.plans.queries import orders_key_dedup
from ingot.reports import queries as reports
from ingot.reports.queries import (
    customer_cohort_retention,
    division_revenue,
    top_products_per_division,
)
from tests.comparison import get_query_plan

# Lower the thresholds so that Spark plans a few thousand rows like tables too large to broadcast.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def executed_plan(capsys):
    def execute_and_get_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return execute_and_get_plan


def skewed_key(num_keys: int):
    """Return a key column that maps a third of the ids to 0 and hashes the rest across `num_keys` values."""
    return when(col("id") % 3 == 0, 0).otherwise(pmod(xxhash64("id"), num_keys))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_join_is_optimized_between_aggregations_on_join_key(
    spark, configure, executed_plan, how
):
    configure(LARGE_SCALE_CONFIG)
    skewed_df = spark.range(30_000, numPartitions=8).select(
        skewed_key(5000).alias("key"), xxhash64("id").alias("value")
    )
    dim_df = (
        spark.range(4000)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("label"))
    )
    joined_df = lookup(skewed_df, dim_df, ["key"], how)
    assert "skew=true" in executed_plan(
        joined_df.groupBy("key").agg(*map(F.max, joined_df.columns[1:]))
    )


def test_order_cleaning_scans_and_shuffles_orders_once_without_python_udfs(
    spark, folders, executed_plan
):
    plan = executed_plan(Layers(spark, folders["small"]).orders())
    assert len(re.findall(r"FileScan parquet \[order_id", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*order_id", plan)) == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job", [orders_key_dedup, division_revenue, top_products_per_division]
)
def test_tables_above_size_threshold_are_not_broadcast(
    spark, folders, configure, executed_plan, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = executed_plan(job(spark, folders["small"]))
    date_lookup_keys = ["order_placement_date"] if job is orders_key_dedup else []
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == date_lookup_keys
    assert not re.search("NestedLoop|Cartesian", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, folders, executed_plan):
    plan = executed_plan(top_products_per_division(spark, folders["small"]))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, folders, configure, executed_plan
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(customer_cohort_retention(spark, folders["small"]))
    assert "GreaterThan(sold_quantity,0)" in plan and "product_code" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "quarterly_sales_trend",
        "channel_mix",
        "monthly_sales_to_date",
        "price_volume_bridge",
    ],
)
def test_report_date_filter_is_pushed_down_to_every_fact_scan(spark, folders, name):
    plan = get_query_plan(getattr(reports, name)(spark, folders["small"]))
    scans = [node for node in plan.split("\n\n") if "fact_orders.parquet" in node]
    assert scans and all(
        "GreaterThanOrEqual(date,2024-01-01)" in scan for scan in scans
    )
