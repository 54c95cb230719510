"""Streaming queries over raw order lines, which may arrive out of order and in arbitrary batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, to_date, trim
from pyspark.sql.streaming import StreamingQuery

from ingot.operators.joins import lookup
from ingot.operators.merge import (
    merge_deltas,
    insert_missing,
    upsert_greatest,
    replace_keys,
)
from ingot.operators.validate import passes_all_rules
from ingot.plans.orders import (
    PRECEDENCE_COLUMNS,
    get_accepted_lines,
    field_rules,
    validate_orders,
    aggregate_monthly_totals,
    refused_lines,
    cast_lines,
)
from ingot.runtime import staged
from ingot.schemas import FACT_GRAIN, ORDER_FIELDS, ORDER_KEY, ORDER_VALUES
from ingot.settings import DEFAULTS, Settings
from ingot.sources.tables import Cursor
from ingot.sources.warehouse import Warehouse
from ingot.streaming.runner import start_stream


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, in bounded memory, before a shuffle sends all duplicates to one task."""

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears."""
    return _deduplicate_arrow_batches(df).dropDuplicates()


def drop_resent_lines(
    warehouse: Warehouse, raw_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append new order lines, deduplicating on the five trimmed fields across all source files.

    The target table serves as the deduplication state, since it holds exactly the lines seen so far. Each batch
    scans it, but shuffles only the stored lines that could match an incoming line.
    """
    table = warehouse.table("bronze.first_seen_orders")

    def write_batch(batch_df: DataFrame, cursor: Cursor) -> None:
        with staged(warehouse.spark, batch_df) as lines_df:
            insert_missing(table, lines_df, cursor)

    trimmed_df = raw_df.select(*(trim(name).alias(name) for name in ORDER_FIELDS))
    return start_stream(
        warehouse, _deduplicate_arrow_batches(trimmed_df), table, write_batch, interval
    )


def upsert_latest_lines(
    warehouse: Warehouse,
    raw_df: DataFrame,
    products_df: DataFrame,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert one silver line per order and product, replacing it only with a line of higher precedence.

    The target table serves as the state. It is partitioned by a hash of the order ID, so each batch reads only the
    buckets for its own keys. Rejected lines are written for review once, even if they appear in multiple batches.
    """
    silver_table = warehouse.table("silver.latest_orders")
    review_table = warehouse.table("review.latest_orders")
    bucket = pmod(F.hash(trim("order_id")), lit(settings.order_buckets))

    def write_batch(batch_df: DataFrame, cursor: Cursor) -> None:
        # Shuffles are sized to the micro-batch, whose size is only known once it is materialized.
        with (
            staged(warehouse.spark, batch_df) as lines_df,
            staged(
                warehouse.spark,
                validate_orders(lines_df, products_df, settings).withColumn(
                    "bucket", bucket
                ),
            ) as validated_df,
        ):
            insert_missing(review_table, refused_lines(validated_df), cursor)
            updates_df = get_accepted_lines(validated_df, settings).select(
                *silver_table.schema.names
            )
            upsert_greatest(
                silver_table,
                updates_df,
                ["bucket", *ORDER_KEY],
                PRECEDENCE_COLUMNS,
                cursor,
            )

    return start_stream(warehouse, raw_df, silver_table, write_batch, interval)


def maintain_monthly_totals(
    warehouse: Warehouse,
    raw_df: DataFrame,
    products_df: DataFrame,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally aggregate new valid lines into totals by month, product and customer.

    Spark's state store tracks the well-formed rows seen so far, so duplicates across batches count once. The
    aggregation itself is stateless, because each batch's sums are added to the stored totals.
    """
    gold_table = warehouse.table("gold.live_monthly_orders")

    def write_batch(batch_df: DataFrame, cursor: Cursor) -> None:
        with staged(
            warehouse.spark,
            cast_lines(batch_df, settings).select("product_id", *ORDER_VALUES),
        ) as lines_df:
            matched_df = lookup(
                lines_df, products_df.select("product_id"), ["product_id"], "semi"
            )
            merge_deltas(
                gold_table,
                aggregate_monthly_totals(matched_df),
                FACT_GRAIN,
                cursor,
                unique=True,
            )

    deduplicated_df = deduplicate_stream(
        raw_df.filter(passes_all_rules(field_rules(settings)))
    )
    return start_stream(warehouse, deduplicated_df, gold_table, write_batch, interval)


def monitor_quality(
    warehouse: Warehouse,
    raw_df: DataFrame,
    alert_percent: int = 25,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Count invalid fields per landing date, and flag dates on which over `alert_percent` of rows fail validation."""
    quality_table = warehouse.table("review.daily_quality")
    rules = field_rules(settings)
    metrics_df = (
        raw_df.groupBy(to_date("landed_at").alias("landed_on"))
        .agg(
            count("*").alias("row_count"),
            *(count_if(~rule).alias(f"bad_{name}") for name, rule in rules.items()),
            count_if(~passes_all_rules(rules)).alias("rejected_rows"),
        )
        .withColumn(
            "alert", col("rejected_rows") * 100 > col("row_count") * alert_percent
        )
    )

    def write_batch(batch_df: DataFrame, cursor: Cursor) -> None:
        with staged(warehouse.spark, batch_df) as updates_df:
            replace_keys(quality_table, updates_df, ["landed_on"], cursor)

    return start_stream(
        warehouse,
        metrics_df,
        quality_table,
        write_batch,
        interval,
        output_mode="update",
    )
