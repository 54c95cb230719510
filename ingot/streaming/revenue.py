"""Streaming aggregation of fact rows for a live revenue dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from ingot.functions.dates import month_start
from ingot.operators.merge import merge_deltas
from ingot.plans.star import StarSchema, sales_measures
from ingot.sources.tables import Cursor
from ingot.sources.warehouse import Warehouse
from ingot.streaming.runner import start_stream


def maintain_division_revenue(
    warehouse: Warehouse,
    facts_df: DataFrame,
    star_schema: StarSchema,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally aggregate `facts_df` into revenue by month and division, using prices from `star_schema`.

    Each batch is pre-aggregated by product before joining the dimensions, which a stream-static join could not do.
    """
    revenue_table = warehouse.table("gold.live_division_revenue")
    merge_keys = ["month", "division"]

    def write_batch(batch_df: DataFrame, cursor: Cursor) -> None:
        product_totals_df = batch_df.groupBy(
            month_start("date").alias("date"), "product_code"
        ).agg(
            count("*").alias("fact_rows"), F.sum("sold_quantity").alias("sold_quantity")
        )
        sales_df = star_schema.with_product(
            star_schema.with_amount(product_totals_df)
        ).withColumnRenamed("date", "month")
        deltas_df = sales_df.groupBy(*merge_keys).agg(
            F.sum("fact_rows").alias("fact_rows"), *sales_measures()
        )
        merge_deltas(revenue_table, deltas_df, merge_keys, cursor)

    return start_stream(warehouse, facts_df, revenue_table, write_batch, interval)
