"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles. A document span that meets the containment threshold
must contain one of the window's rarest shingles (its prefix); for full containment the prefix is a single shingle.
Only prefix shingles are joined with the corpus. Candidates are kept if the whole window fits in the document at
that position, then verified word by word. Only the context around each match is shuffled, never the full text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    zip_with,
)

from ingot.llm.documents import (
    KEY_TYPE,
    ascii_lower,
    join_report,
    bind,
    document_key,
    select_keyed_texts,
    text_or_empty,
    split_words,
)
from ingot.llm.words import (
    ALPHANUMERIC,
    Fingerprints,
    Words,
    to_long_list_array,
    slice_batches,
)
from ingot.operators.joins import lookup
from ingot.runtime import materialize

_SHINGLE_WORDS = 3
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FILTER_BITS = 1 << 26


def _extract_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct pairs of `item_id` and window `text`."""

    def sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, window), " ")
        )

    window_text = explode(
        bind(
            split_words(ascii_lower(text_or_empty()), _SEPARATOR_PATTERN),
            sliding_windows,
        )
    ).alias("text")
    return benchmark.select("item_id", window_text).filter("text != ''").distinct()


def _extract_window_shingles(windows: DataFrame) -> DataFrame:
    """Return (text, length, offset, shingle) for each shingle of each distinct window."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"], ALPHANUMERIC)
            shingles = to_long_list_array(words.shingles(_SHINGLE_WORDS))
            yield pa.record_batch(
                {
                    "text": batch["text"],
                    "length": words.counts.astype(np.int32),
                    "shingles": shingles,
                }
            )

    shingled = (
        windows.select("text")
        .distinct()
        .mapInArrow(shingle_batches, "text string, length int, shingles array<long>")
    )
    return shingled.select(
        "text", "length", posexplode("shingles").alias("offset", "shingle")
    )


def _build_shingle_filter(shingles: DataFrame) -> Broadcast:
    """Broadcast the shingle lengths in words and a fixed-size (8 MB) bitmap of the shingle hashes.

    The bitmap only prefilters the join input, so false positives affect performance but not correctness.
    """
    bit_index = pmod("shingle", lit(_FILTER_BITS))
    bit_positions = shingles.select(
        shiftright(bit_index, 6).alias("cell"),
        (bit_index % 64).cast("int").alias("bit"),
        "length",
    )
    masks = (
        bit_positions.groupBy("cell")
        .agg(expr("bit_or(shiftleft(1L, bit))").alias("mask"))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[masks["cell"].to_numpy()] = masks["mask"].to_numpy()
    lengths = bit_positions.agg(
        collect_set(least("length", lit(_SHINGLE_WORDS)))
    ).first()[0]
    return shingles.sparkSession.sparkContext.broadcast(
        (lengths or [_SHINGLE_WORDS], bitmap.view(np.uint64))
    )


def _apply_shingle_filter(
    words: Words, shingle_filter: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of each shingle that passes the filter, sorted by position."""
    (lengths, bitmap), fingerprints, candidates = (
        shingle_filter.value,
        Fingerprints(words.hashes()),
        [],
    )
    for length in lengths:
        _, starts = words.windows(length)
        shingles = fingerprints.of(starts, length)
        passed = np.flatnonzero(
            bitmap[(shingles & _FILTER_BITS - 1) >> 6] >> (shingles & 63) & 1
        )
        candidates.append((starts[passed], shingles[passed].view(np.int64)))
    starts, shingles = map(np.concatenate, zip(*candidates))
    order = np.argsort(starts)
    return starts[order], shingles[order]


def _count_corpus_shingles(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """Count the occurrences of the given shingles across the corpus."""
    shingle_filter = _build_shingle_filter(shingles)

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            _, hashes = _apply_shingle_filter(
                Words(batch["text"], ALPHANUMERIC, lower=True), shingle_filter
            )
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "frequency"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, containment: Fraction
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, given k allowed mismatches, and drop those not in the corpus."""
    shingle_count = greatest(col("length") - _SHINGLE_WORDS + 1, lit(1))
    max_mismatch_ratio = 1 - containment
    frequency_rank = row_number().over(
        Window.partitionBy("text").orderBy(asc_nulls_first("frequency"), "offset")
    )
    return (
        lookup(shingles, frequencies, ["shingle"])
        .withColumns(
            {
                "rarity": frequency_rank,
                "spare": floor(
                    shingle_count
                    * max_mismatch_ratio.numerator
                    / max_mismatch_ratio.denominator
                ),
            }
        )
        .filter("rarity <= spare + 1 AND frequency IS NOT NULL")
        .select(
            "text", "length", "offset", "shingle", "spare", shingle_count.alias("count")
        )
    )


def _build_probes(texts: DataFrame, prefixes: DataFrame, window: int) -> DataFrame:
    """Return each document's `n_words` and `probes`: candidate prefix shingles with their surrounding context."""
    shingle_filter = _build_shingle_filter(prefixes)

    def extract_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"], ALPHANUMERIC, lower=True)
            starts, shingles = _apply_shingle_filter(words, shingle_filter)
            row_indices = np.searchsorted(words.firsts, starts, "right") - 1
            first_word = np.maximum(starts - window + 1, words.firsts[row_indices])
            last_word = (
                np.minimum(
                    starts + window,
                    words.firsts[row_indices] + words.counts[row_indices],
                )
                - 1
            )
            contexts = [
                words.data[start:end]
                for start, end in zip(words.starts[first_word], words.ends[last_word])
            ]
            fields = [
                shingles,
                (starts - words.firsts[row_indices]).astype(np.int32),
                pa.array(contexts, pa.string()),
            ]
            probes = pa.ListArray.from_arrays(
                np.searchsorted(row_indices, np.arange(len(batch) + 1)).astype(
                    np.int32
                ),
                pa.StructArray.from_arrays(fields, ["shingle", "position", "around"]),
            )
            yield pa.record_batch(
                {"doc": batch["doc"], "n_words": words.counts, "probes": probes}
            )

    probe_type = "struct<shingle: long, position: int, around: string>"
    return texts.mapInArrow(
        extract_probes, f"doc {KEY_TYPE}, n_words long, probes array<{probe_type}>"
    )


def _find_window_occurrences(
    doc_probes: DataFrame, prefixes: DataFrame, window: int
) -> DataFrame:
    """Return (doc, start, length, text) for each occurrence of a benchmark window in a document."""
    start = col("position") - col("offset")
    length = col("length")
    candidates = lookup(
        doc_probes.select("doc", "n_words", inline("probes")),
        prefixes,
        ["shingle"],
        "inner",
    )
    in_bounds = candidates.filter((start >= 0) & (start + length <= col("n_words")))

    def meets_containment(word_matches: Column) -> Column:
        shingle_starts = sequence(lit(1), "count")
        mismatches = F.filter(
            shingle_starts,
            lambda pos: array_contains(
                F.slice(word_matches, pos, _SHINGLE_WORDS), False
            ),
        )
        return size(mismatches) <= col("spare")

    context_offset = least("position", lit(window - 1)) - col("offset")
    span_words = F.slice(
        split_words(col("around"), _SEPARATOR_PATTERN),
        greatest(context_offset, lit(0)) + 1,
        length,
    )
    comparisons = zip_with(
        span_words,
        split("text", " "),
        lambda actual, expected: actual.eqNullSafe(expected),
    )
    return in_bounds.filter(bind(comparisons, meets_containment)).select(
        "doc", start.alias("start"), length, "text"
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, containment: float = 1.0
) -> DataFrame:
    """Add `n_words`, `hit_words` (sorted 0-based positions), `item_ids` (sorted matched ids) and `contaminated`.

    `benchmark` has `item_id` and `text`. Words are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z lowercased. Each item is split into sliding windows of `window` words; a shorter item is one window. A
    window matches a document span of the same length if at least a `containment` fraction of its three-word
    shingles appear at the same offsets, so the default requires an exact match. Every word in the span is a hit.

    Null and empty texts, in documents or items, have no words and match nothing. An item with a null id produces
    hits but is not listed, and duplicate items count once. An empty benchmark flags no documents. Null ids,
    duplicate rows, column name collisions and an empty corpus follow the package conventions.
    """
    if window < 1 or not 0 < containment <= 1:
        raise ValueError(
            "a window needs at least one word, and containment must lie above 0 and at most at 1"
        )
    texts = select_keyed_texts(docs)
    windows = _extract_benchmark_windows(benchmark, window)
    shingles = materialize(_extract_window_shingles(windows))
    min_containment = Fraction(containment).limit_denominator(10**4)
    prefixes = materialize(
        _select_prefix_shingles(
            shingles, _count_corpus_shingles(texts, shingles), min_containment
        )
    )
    doc_probes = materialize(_build_probes(texts, prefixes, window))

    covered_positions = sequence("start", col("start") + col("length") - 1)
    matches = (
        _find_window_occurrences(doc_probes, prefixes, window)
        .groupBy("doc", "text")
        .agg(collect_set(covered_positions).alias("covered"))
    )
    hit_positions = flatten(flatten(collect_set("covered")))
    item_ids = collect_set("item_id")
    hits = (
        lookup(matches, windows, ["text"], "inner")
        .groupBy("doc")
        .agg(hit_positions.alias("hit"), item_ids.alias("items"))
    )
    word_counts = doc_probes.groupBy("doc").agg(F.max("n_words").alias("n_words"))
    report = word_counts.join(hits, "doc", "left").select(
        "doc",
        "n_words",
        sort_array(array_distinct(coalesce("hit", array()))).alias("hit_words"),
        sort_array(coalesce("items", array())).alias("item_ids"),
        col("hit").isNotNull().alias("contaminated"),
    )
    return join_report(docs, document_key(), report)
