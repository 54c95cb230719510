"""Partition documents into size-balanced shards, the leaves of a k-d tree over document metadata.

Each shard covers a bounding box in the metadata space, so a reader filtering by language or document length opens
only a few shards. Only keys, sizes and coordinates are sorted; the texts are not moved until they are written.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    lit,
    md5,
    octet_length,
    row_number,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from ingot.llm.documents import document_key, temp_column_name, text_or_empty
from ingot.operators.joins import lookup
from ingot.operators.ranking import running_sums
from ingot.runtime import materialize


def stored_bytes() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one separator byte."""
    return octet_length(text_or_empty()).cast("long") + 1


def _coordinate(docs: DataFrame, dimension: str | Column) -> Column:
    """Convert a dimension to a double. Non-numeric values are hashed; null and non-finite numbers become 0."""
    value = col(dimension) if isinstance(dimension, str) else dimension
    if not isinstance(docs.select(value).schema[0].dataType, NumericType):
        return F.hash(value).cast("double")
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number).otherwise(0.0)


def _extents(dimensions: int) -> list[Column]:
    return [
        F.max(col("place")[axis]) - F.min(col("place")[axis])
        for axis in range(dimensions)
    ]


def _split_nodes(points: DataFrame, global_extents: Sequence[float]) -> DataFrame:
    """Split every tree node in two. A node holds the points for `shards` consecutive shards starting at `shard`."""
    widths = array(
        *(
            extent / (global_extent or 1.0)
            for extent, global_extent in zip(
                _extents(len(global_extents)), global_extents
            )
        )
    )
    split_axes = points.groupBy("shard").agg(
        array_position(widths, array_max(widths)).cast("int").alias("axis")
    )
    projected = lookup(points, split_axes, ["shard"]).withColumn(
        "value", element_at("place", col("axis"))
    )
    cumulative = running_sums(
        projected, ["shard"], [col("value"), col("point")], reached=col("bytes")
    )

    # A point goes left if its byte midpoint precedes the weighted median, which is off-centre for odd shard counts.
    num_shards = col("shards")
    num_left_shards = shiftright("shards", 1)
    is_left = (col("reached") - col("bytes") / 2) / col(
        "reached_total"
    ) < num_left_shards / num_shards
    return cumulative.select(
        "point",
        "place",
        "bytes",
        (col("shard") + when(is_left, 0).otherwise(num_left_shards)).alias("shard"),
        when(is_left, num_left_shards)
        .otherwise(num_shards - num_left_shards)
        .alias("shards"),
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
) -> DataFrame:
    """Add each document's `size`, zero-based `shard`, and `slot` within the shard (consecutive from 0 in id order).

    The tree splits each node at the exact byte-weighted median of its widest dimension, normalised by that
    dimension's extent in the whole corpus, until the leaves hold `target_bytes`. If `shards` is given, the target
    is the corpus size divided by `shards` instead. Identical texts form one point and share a shard, unless they
    would exceed its size. A shard's size differs from the mean by less than twice the size of the largest point.

    Ties in a dimension are broken by a hash of the text, so a skewed source is split like any other. Null is its
    own category, or 0 in a numeric dimension. A null or empty text has size 1. Duplicate rows get consecutive
    slots. With fewer points than shards, some shards stay empty. Null ids, column name conflicts and empty tables
    follow the package conventions.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError("sharding needs a dimension and a positive target")
    coordinates = array(*(_coordinate(docs, dimension) for dimension in dimensions))
    content_hash = unhex(md5(text_or_empty()))
    metadata = docs.select(
        document_key(), content_hash, coordinates, stored_bytes()
    ).toDF("doc", "content", "place", "bytes")
    metadata = materialize(metadata)
    total_bytes, *extents = metadata.agg(
        coalesce(F.sum("bytes"), lit(1)), *_extents(len(dimensions))
    ).first()
    shards = shards or math.ceil(total_bytes / target_bytes)

    skewed_keys = (
        metadata.groupBy("content")
        .agg((F.sum("bytes") > total_bytes / shards).alias("heavy"))
        .filter("heavy")
    )
    salted_key = struct(
        "content", when(col("heavy"), xxhash64("doc")).otherwise(0).alias("salt")
    )
    doc_points = lookup(metadata, materialize(skewed_keys), ["content"]).withColumn(
        "point", salted_key
    )
    points = doc_points.groupBy("point").agg(
        F.min("place").alias("place"), F.sum("bytes").alias("bytes")
    )
    points = points.withColumns({"shard": lit(0), "shards": lit(shards)})
    for _ in range((shards - 1).bit_length()):
        points = _split_nodes(materialize(points), extents)

    doc_shards = lookup(
        doc_points.groupBy("doc", "point").count(),
        points.select("point", "shard"),
        ["point"],
    ).drop("point")
    doc_slots = running_sums(
        materialize(doc_shards), ["shard"], [col("doc")], slot=col("count")
    )
    join_key = temp_column_name(docs)
    assignments = doc_slots.select(col("doc").alias(join_key), "shard", "slot")
    keyed_docs = docs.withColumns(
        {join_key: document_key(), "size": stored_bytes()}
    ).drop("shard", "slot")
    duplicate_rank = row_number().over(Window.partitionBy(join_key).orderBy(join_key))
    return (
        keyed_docs.join(assignments, join_key, "left")
        .withColumn("slot", col("slot") - duplicate_rank)
        .drop(join_key)
    )


def sort_by_shard(sharded: DataFrame) -> DataFrame:
    """Rebalance `assign_shards` output by shard and sort by slot. Spark may split a large shard across tasks."""
    return sharded.hint("rebalance", "shard").sortWithinPartitions("shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output as Parquet, with one `shard=N` partition directory per shard."""
    sort_by_shard(sharded).write.partitionBy("shard").parquet(path)
