"""Near-duplicate document clustering with circulant MinHash (Li and Li, "C-MinHash", 2021).

1. Compute signatures from two permutations. Documents with identical shingle sets are deduplicated to one
   representative.
2. Split signatures into LSH bands. Compare each representative in a bucket with the bucket's centre, using the
   full shingle sets. This takes one comparison per member, regardless of bucket size.
3. Buckets whose non-centre members still span several components may contain more similar pairs. Run those members
   through an exact prefix-filtered similarity join that only generates cross-component pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    lit,
    nullif,
    posexplode,
    reverse,
    sort_array,
    struct,
    xxhash64,
)

from ingot.llm.documents import (
    KEY_TYPE,
    MISSING_ID,
    join_report,
    document_key,
    select_keyed_texts,
    deduplicate_by_key,
)
from ingot.llm.words import (
    NOT_SPACE,
    Words,
    distinct,
    to_long_list_array,
    mix64,
    slice_batches,
)
from ingot.operators.clusters import connected_components
from ingot.operators.joins import lookup
from ingot.runtime import materialize

_UNIVERSE_BITS = 20
_BAND_WIDTH = 5
_SHINGLE_BATCH_SIZE = 1024


class CirculantMinHash:
    """MinHash with two permutations: the first permutes the input, the second is shifted once per coordinate."""

    def __init__(self, num_hashes: int, seed: int = 0):
        rng = np.random.RandomState(seed)
        self.coordinates = num_hashes
        self.first, self.second = (
            rng.permutation(1 << _UNIVERSE_BITS).astype(np.uint32) for _ in range(2)
        )
        self._shifts = sliding_window_view(
            np.r_[self.second, self.second[:num_hashes]], num_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self.first[shingles >> 64 - _UNIVERSE_BITS]
        min_hashes = np.full(self.coordinates, len(self.second), np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                self._shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=min_hashes,
            )
        return min_hashes


def band_count(threshold: float, miss_rate: float) -> int:
    """Return the number of bands needed to miss a pair at `threshold` with probability at most `miss_rate`."""
    return (
        1
        if threshold == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(threshold**_BAND_WIDTH)))
    )


def _build_shingle_sets(batch: pa.RecordBatch, shingle_words: int) -> list[np.ndarray]:
    return [
        distinct(shingles)
        for shingles in Words(batch["text"], NOT_SPACE, lower=True).shingles(
            shingle_words
        )
    ]


def _compute_sketches(
    texts: DataFrame, shingle_words: int, num_bands: int
) -> DataFrame:
    """Compute each document's shingle set `size`, a 128-bit `digest` of the set, and its LSH `buckets`."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(num_bands * _BAND_WIDTH)
        coordinate_salts = np.arange(minhash.coordinates, dtype=np.uint64) << 32
        for batch in slice_batches(batches):
            shingle_sets = _build_shingle_sets(batch, shingle_words)
            signatures = mix64(
                np.stack([minhash.signature(shingles) for shingles in shingle_sets])
                | coordinate_salts
            )
            buckets = to_long_list_array(
                signatures.reshape(len(shingle_sets), num_bands, _BAND_WIDTH).sum(
                    axis=2
                )
            )
            digests = [
                shingles.sum().tobytes() + mix64(shingles).sum().tobytes()
                for shingles in shingle_sets
            ]
            sizes = [len(shingles) for shingles in shingle_sets]
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "size": sizes,
                    "digest": digests,
                    "buckets": buckets,
                }
            )

    return texts.mapInArrow(
        sketch_batches, f"doc {KEY_TYPE}, size long, digest binary, buckets array<long>"
    )


def _shingle_documents(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "shingles": to_long_list_array(
                        _build_shingle_sets(batch, shingle_words)
                    ),
                }
            )

    return texts.mapInArrow(shingle_batches, f"doc {KEY_TYPE}, shingles array<long>")


def _find_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return (bucket, doc, size, centre) for every non-centre member of a bucket.

    The centre is the member whose shared buckets have the largest total size. Among edited copies this is the
    original, which is similar to far more of the copies than they are to each other.
    """
    entries = representatives.select("doc", "size", explode("buckets").alias("bucket"))
    collisions = materialize(
        lookup(
            entries,
            entries.groupBy("bucket").count().filter("count > 1"),
            ["bucket"],
            "inner",
        )
    )
    scored = collisions.withColumn(
        "company", F.sum("count").over(Window.partitionBy("doc"))
    )
    centres = scored.groupBy("bucket").agg(
        F.max(struct("company", "doc", "size")).alias("centre")
    )
    return lookup(collisions.drop("count"), centres, ["bucket"]).filter(
        "doc != centre.doc"
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether the given overlap and set sizes meet the Jaccard threshold, using exact integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct (node, neighbour) pairs whose full shingle sets meet the Jaccard threshold."""
    joined = lookup(
        pairs.distinct(), shingle_sets.toDF("node", "own"), ["node"], "inner"
    )
    joined = lookup(
        joined, shingle_sets.toDF("neighbour", "other"), ["neighbour"], "inner"
    )
    sizes = (
        F.size(array).cast("long")
        for array in (array_intersect("own", "other"), "own", "other")
    )
    counts = joined.select(
        "node",
        "neighbour",
        inline(F.array(struct(*sizes))).alias("overlap", "own", "other"),
    )
    return counts.filter(
        _meets_jaccard_threshold(counts.overlap, counts.own, counts.other, threshold)
    ).select("node", "neighbour")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(df, components.toDF("doc", "component"), ["doc"])
    return joined.withColumn("component", coalesce("component", "doc"))


def _find_cross_component_pairs(
    shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate candidates covering all similar cross-component pairs in `shingle_sets` (doc, shingles, component).

    Uses prefix filtering: with shingles globally ordered rarest first, the overlap of two sets is bounded by the
    shorter suffix starting at their first common shingle. A mostly boilerplate document has its unique shingles
    in its prefix, so it generates no candidates.
    """
    postings = shingle_sets.select(
        "doc",
        "component",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    component_hash = xxhash64("component")
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        (F.min(component_hash) != F.max(component_hash)).alias("crosses"),
    )

    # Shingles confined to one component are ordered first, so suffixes contain only cross-component shingles.
    sorted_sets = (
        lookup(postings, shingle_stats.filter("crosses"), ["shingle"], "inner")
        .groupBy("doc", "component", col("size").cast("long").alias("size"))
        .agg(
            sort_array(collect_list(struct("holders", "shingle")))
            .getField("shingle")
            .alias("shingles")
        )
    )
    suffix_length, size = col("left"), col("size")
    indexed = sorted_sets.select(
        "doc",
        "component",
        size,
        posexplode(reverse("shingles")).alias("left", "shingle"),
    )
    indexed = indexed.withColumn("left", suffix_length.cast("long") + 1)
    prefixes = materialize(
        indexed.filter(
            _meets_jaccard_threshold(suffix_length, size, suffix_length, threshold)
        )
    )

    # Exclude each shingle's most frequent component from the probe side to avoid self-joining a large component.
    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("holders"), F.min(size).alias("smallest")
    )
    prefix_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("holders", "component")).getField("component").alias("main"),
        F.min("smallest").alias("smallest"),
    )
    candidates = lookup(prefixes, prefix_stats, ["shingle"]).filter(
        _meets_jaccard_threshold(suffix_length, size, col("smallest"), threshold)
    )
    probe = struct("doc", "component", size, suffix_length).alias("asker")
    return (
        candidates.join(
            candidates.filter("component != main").select("shingle", probe), "shingle"
        )
        .filter("component = main OR component < asker.component")
        .filter(
            _meets_jaccard_threshold(
                least(suffix_length, "asker.left"), size, col("asker.size"), threshold
            )
        )
        .select(col("asker.doc").alias("node"), col("doc").alias("neighbour"))
    )


def _find_components(
    representatives: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    members = materialize(_find_bucket_members(representatives))
    candidate_keys = members.select(
        explode(F.array("doc", "centre.doc")).alias("doc")
    ).distinct()
    shingle_sets = materialize(
        _shingle_documents(
            deduplicate_by_key(lookup(texts, candidate_keys, ["doc"], "semi"), "doc"),
            shingle_words,
        )
    )

    size = col("size")
    centre_size = col("centre.size")
    size_filtered = members.filter(
        _meets_jaccard_threshold(least(size, centre_size), size, centre_size, threshold)
    )
    centre_pairs = size_filtered.select("doc", "centre.doc").toDF("node", "neighbour")
    components = connected_components(
        _verify_pairs(centre_pairs, shingle_sets, threshold)
    )

    labelled = _with_component(members.select("bucket", "doc"), components)
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = materialize(
        lookup(labelled, mixed_buckets, ["bucket"], "semi")
        .select("doc", "component")
        .distinct()
    )
    pairs = _find_cross_component_pairs(
        lookup(shingle_sets, unresolved, ["doc"], "inner"), threshold
    )
    new_edges = materialize(_verify_pairs(materialize(pairs), shingle_sets, threshold))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components))
    )


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-8,
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `kept`, which marks the document with the smallest id in each group.

    Shingles are distinct n-grams of `shingle_words` words, split on ASCII whitespace with A-Z lowercased; a shorter
    text is a single shingle. Documents are linked if the Jaccard similarity of their full sets of 64-bit shingle
    fingerprints is at least `threshold`. Groups are the connected components. Bucket sizes are not capped, so a
    link is missed only if its documents share no band, which has probability at most `miss_rate`.

    A null, empty or blank text has no shingles and forms its own group. Duplicate rows get the same result. A
    group whose ids are all null has a null `component_id`. Column name conflicts and empty tables follow the
    package conventions.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    texts = select_keyed_texts(docs)
    sketches = materialize(
        _compute_sketches(texts, shingle_words, band_count(threshold, miss_rate))
    )
    by_digest = sketches.filter("size > 0").groupBy("digest", "size")
    representatives = by_digest.agg(
        F.min("doc").alias("doc"), any_value("buckets").alias("buckets")
    )
    components = _find_components(
        representatives,
        texts,
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
    )

    digest_components = _with_component(
        representatives.select("digest", "doc"), components
    ).drop("doc")
    root = coalesce("component", "doc")
    report = lookup(
        sketches.drop("buckets").distinct(), digest_components, ["digest"]
    ).select(
        "doc",
        col("size").alias("n_shingles"),
        nullif(root.getField("id"), lit(MISSING_ID)).alias("component_id"),
        (root == col("doc")).alias("kept"),
    )
    return join_report(docs, document_key(), report)
