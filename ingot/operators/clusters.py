"""Clustering of strings linked by an edit distance of one, without pairwise comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    posexplode,
    split,
    when,
    xxhash64,
)

from ingot.operators.joins import lookup
from ingot.runtime import materialize, repartition_for_parallelism, staged


def find_single_edit_edges(
    texts: DataFrame, node_col: str, text_col: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return (node, neighbour) edges that connect texts one insertion, deletion or substitution apart.

    Texts must be unique per value of `blocking_keys`. Two texts are one edit apart if and only if they yield the
    same prefix and suffix when each is split at one position, optionally dropping the character there. All texts
    that share a split are linked to the smallest node among them, and a split has at most one text per character
    of the alphabet. Prefixes and suffixes are fingerprinted by XORing the hashes of each character paired with its
    distance from that end of the text. These are cumulative aggregates, so the cost is linear in the text length.
    """
    # Append an empty string as a sentinel for the position after the last character.
    char_array = array_append(array_remove(split(text_col, ""), ""), "")
    chars = repartition_for_parallelism(
        texts.withColumnRenamed(node_col, "node"), "node"
    ).select(
        "node",
        xxhash64(lit(0), *blocking_keys).alias("scope"),
        length(text_col).alias("length"),
        char_array.alias("all"),
    )
    chars = chars.select(
        "node", "scope", "length", posexplode("all").alias("place", "letter")
    )

    running_frame = (
        Window.partitionBy("node")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_frame = running_frame.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    forward_hash = xxhash64("place", "letter")
    backward_hash = xxhash64(col("length") - col("place"), "letter")
    prefix_hash = (
        bit_xor(forward_hash)
        .over(running_frame)
        .bitwiseXOR(forward_hash)
        .bitwiseXOR(col("scope"))
    )
    suffix_hash = (
        bit_xor(backward_hash)
        .over(full_frame)
        .bitwiseXOR(bit_xor(backward_hash).over(running_frame))
    )
    return (
        chars.select(
            "node",
            prefix_hash.alias("left"),
            array(suffix_hash, suffix_hash.bitwiseXOR(backward_hash)).alias("rights"),
        )
        .withColumn("right", explode("rights"))
        .select(
            "node",
            F.min("node").over(Window.partitionBy("left", "right")).alias("neighbour"),
        )
        .filter("node != neighbour")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(col("node").alias("neighbour")).agg(
        F.min(edges.neighbour).alias("smallest")
    )
    joined = lookup(edges, min_neighbours, ["neighbour"])
    return joined.select(
        "node", coalesce("smallest", "neighbour").alias("neighbour")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    source_node = when(col("neighbour") == col("smallest"), col("node")).otherwise(
        col("neighbour")
    )
    joined = lookup(edges, min_neighbours, ["node"])
    return joined.select(
        source_node.alias("node"), col("smallest").alias("neighbour")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either points to a single root or is a root with no outgoing edges."""
    endpoints = edges.select(posexplode(array("node", "neighbour")))
    degrees = endpoints.groupBy("col").agg(
        F.min("pos").alias("first_role"), count("*").alias("edges")
    )
    return degrees.filter("first_role = 0 AND edges > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every non-root node, where `component` is the smallest node connected to it.

    This alternates the small-star and large-star operations of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never increases, and path lengths roughly halve with each step.
    """
    endpoint_cols = ("node", "neighbour")
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("neighbour")
    )
    edges = materialize(oriented_edges.filter("node != neighbour").distinct())
    while not _is_star_forest(edges):
        with staged(edges.sparkSession, _small_star(edges)) as small_star_edges:
            edges = materialize(_large_star(small_star_edges))
    return edges.withColumnRenamed("neighbour", "component")
