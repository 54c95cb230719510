"""Exact substring deduplication using recompression.

1. Recompression assigns each window of words an anchor, such that equal windows have equal anchors. Consecutive
   windows that share an anchor form a segment, and only segments are shuffled: about one row per eight words.
2. Segments are partitioned by anchor. If an identical segment occurs earlier, all windows in the segment are
   duplicates. If the anchor has no other segment, none are.
3. The remaining segments are contested: they share an anchor but differ in content, as happens at the edges of a
   repeated passage. Their windows are compared individually.

Passages are considered equal if two 64-bit fingerprints match. Each batch is deduplicated locally before the shuffle
and emits at most one row per key, so neither duplicate documents nor very common passages create hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    flatten,
    lag,
    sort_array,
    struct,
    when,
)

from ingot.llm.documents import (
    join_report,
    document_key,
    select_keyed_texts,
    text_or_empty,
    with_struct_fields,
)
from ingot.llm.recompression import find_anchors
from ingot.llm.words import (
    NOT_SPACE,
    Fingerprints,
    Words,
    expand_ranges,
    mix64,
    is_run_start,
    slice_batches,
)
from ingot.runtime import materialize

_ALONE, _CONTESTED, _REPEATED = range(3)
_CLAIM_SCHEMA = (
    "key long, content long, id long, version long, start int, count int, state tinyint"
)
_RESULT_SCHEMA = "n_words long, n_removed long, kept_text string"


class _Segments(NamedTuple):
    """Runs of `count` windows starting at word `start` of a batch's `row`, with anchor and content fingerprints."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def _build_anchored_segments(part: pa.RecordBatch, window: int) -> _Segments:
    words = Words(part["text"], NOT_SPACE)
    hashes, (rows, starts) = words.hashes(), words.windows(window)
    positions, lengths = (values[starts] for values in find_anchors(hashes, window))
    run_starts = np.flatnonzero(is_run_start(positions) | is_run_start(lengths))
    rows, starts, counts, fingerprints = (
        rows[run_starts],
        starts[run_starts],
        np.diff(run_starts, append=len(rows)),
        Fingerprints(hashes),
    )
    anchor = fingerprints.of(positions[run_starts], lengths[run_starts])
    content = fingerprints.of(starts, counts + window - 1)
    return _Segments(rows, starts - words.firsts[rows], counts, anchor, content)


def _flatten_ranges(ranges: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column of ranges into arrays of row indices, starts and counts."""
    flat = ranges.flatten()
    return (
        pc.list_parent_indices(ranges).to_numpy(),
        flat.field("start").to_numpy(),
        flat.field("count").to_numpy(),
    )


def _fingerprint_contested_windows(part: pa.RecordBatch, window: int) -> _Segments:
    words, (rows, starts, counts) = Words(part["text"], NOT_SPACE), _flatten_ranges(
        part["contested"]
    )
    rows = np.repeat(rows, counts)
    starts = expand_ranges(starts, counts)
    fingerprints = Fingerprints(words.hashes())
    positions = starts + words.firsts[rows]
    return _Segments(
        rows,
        starts,
        np.ones_like(starts),
        fingerprints.of(positions, window),
        fingerprints.of(positions, window // 2 + 1),
    )


def _build_batch_claims(docs: pa.StructArray, segments: _Segments) -> pa.RecordBatch:
    """Flag duplicates within a batch and assign shuffle keys. `segments` must be in corpus order."""
    order = np.lexsort((segments.content, segments.anchor))
    is_new_anchor = is_run_start(segments.anchor[order])
    is_new_content = is_new_anchor | is_run_start(segments.content[order])
    anchor_group = np.cumsum(is_new_anchor) - 1
    has_conflict = np.bincount(anchor_group, is_new_content)[anchor_group] > 1
    state = np.empty(len(order), np.int8)
    is_representative = np.empty(len(order), bool)
    state[order] = np.select(
        [~is_new_content, has_conflict], [_REPEATED, _CONTESTED], _ALONE
    )
    is_representative[order] = is_new_anchor

    # One representative per anchor is keyed by the anchor. Conflicting segments only need to match their own
    # copies, so they are keyed by anchor and content. Known duplicates need no comparison and are spread evenly.
    ids, versions = (
        docs.field(name).to_numpy()[segments.row] for name in ("id", "version")
    )
    is_repeated = state == _REPEATED
    starts = segments.start.astype(np.int32)
    counts = segments.count
    position_hashes = mix64(mix64(ids.view(np.uint64)) + starts.astype(np.uint64))
    keys = np.select(
        [is_representative, is_repeated],
        [segments.anchor, position_hashes],
        mix64(segments.anchor) ^ segments.content,
    )

    extends_previous = np.zeros(len(order), bool)
    extends_previous[1:] = (
        is_repeated[1:] & is_repeated[:-1] & (starts[1:] == starts[:-1] + counts[:-1])
    )
    run_starts = np.flatnonzero(~extends_previous | is_run_start(segments.row))
    columns = (
        keys.view(np.int64),
        segments.content.view(np.int64),
        ids,
        versions,
        starts,
    )
    return pa.record_batch(
        [
            *(column[run_starts] for column in columns),
            np.add.reduceat(counts, run_starts).astype(np.int32),
            state[run_starts],
        ],
        [field.split()[0] for field in _CLAIM_SCHEMA.split(",")],
    )


def _classify_windows(texts: DataFrame, find_segments: partial[_Segments]) -> DataFrame:
    """Return each document's `repeated` (duplicate) and `contested` (unresolved) window ranges."""

    def build_claims(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = np.column_stack(
                [batch["doc"].field(name) for name in ("id", "version")]
            )
            sorted_batch = batch.take(np.unique(keys, axis=0, return_index=True)[1])
            segment_chunks, row_offset = [], 0
            for part in slice_batches([sorted_batch]):
                segments = find_segments(part)
                segment_chunks.append(segments._replace(row=segments.row + row_offset))
                row_offset += len(part)
            yield _build_batch_claims(
                sorted_batch["doc"],
                _Segments(*map(np.concatenate, zip(*segment_chunks))),
            )

    position_cols = ("id", "version", "start")
    content = col("content")
    state = col("state")
    key_window = Window.partitionBy("key").orderBy(content, *position_cols)
    full_frame = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_position = struct(
        *(lag(name).over(key_window).alias(name) for name in position_cols)
    ) != struct(*position_cols)
    has_conflict = (F.max(state).over(full_frame) != _ALONE) | (
        F.min(content).over(full_frame) != F.max(content).over(full_frame)
    )
    classified = texts.mapInArrow(build_claims, _CLAIM_SCHEMA).select(
        struct("id", "version").alias("doc"),
        struct("start", "count").alias("range"),
        (
            (state == _REPEATED)
            | lag(content).over(key_window).eqNullSafe(content) & is_new_position
        ).alias("repeated"),
        has_conflict.alias("has_rival"),
    )
    return (
        classified.filter("repeated OR has_rival")
        .groupBy("doc")
        .agg(
            collect_list(when(col("repeated"), col("range"))).alias("repeated"),
            sort_array(collect_set(when(~col("repeated"), col("range")))).alias(
                "contested"
            ),
        )
    )


def _remove_repeated_words(part: pa.RecordBatch, window: int) -> pa.StructArray:
    """Remove every word covered by a repeated window, along with its trailing whitespace."""
    words, (rows, starts, counts) = Words(part["text"], NOT_SPACE), _flatten_ranges(
        part["repeated"]
    )
    starts = starts + words.firsts[rows]
    size = len(words.starts) + 1
    coverage_deltas = np.bincount(starts, minlength=size) - np.bincount(
        starts + counts + window - 1, minlength=size
    )
    removed = np.flatnonzero(np.cumsum(coverage_deltas))
    text_indices = np.searchsorted(words.firsts, removed, "right") - 1
    end_offsets = np.minimum(
        np.r_[words.starts, len(words.data)][removed + 1],
        words.offsets[text_indices + 1] - 1,
    )

    # 0xFF never occurs in UTF-8, so it is a safe sentinel for the bytes to delete.
    marked = np.frombuffer(words.data, np.uint8).copy()
    marked[
        expand_ranges(words.starts[removed], end_offsets - words.starts[removed])
    ] = 0xFF
    texts = [
        text[:-1].tobytes().translate(None, b"\xff")
        for text in np.split(marked, words.offsets)[1:-1]
    ]
    columns = [
        words.counts,
        np.bincount(text_indices, minlength=len(part)),
        pa.array(texts, pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove passages that occur earlier in the corpus, adding `kept_text`, `n_words` and `n_removed`.

    Words are split on ASCII whitespace and compared without normalisation. A word is removed if it lies in `window`
    consecutive words that also occur earlier, in the same document or one with a smaller id. Windows are evaluated
    against the input, so the first occurrence of every passage is kept and a text without duplicates is unchanged.

    A null or empty text has no words, and a text shorter than the window is kept in full. Duplicate input rows do
    not count as repeats of each other. Null ids, column name collisions and empty tables follow the package
    conventions.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    segments = materialize(
        _classify_windows(
            select_keyed_texts(docs), partial(_build_anchored_segments, window=window)
        )
    )

    contested = join_report(
        docs,
        document_key(),
        segments.filter("size(contested) > 0").select("doc", "contested"),
    )
    contested_texts = select_keyed_texts(
        contested.filter("contested IS NOT NULL"), "contested"
    )
    windows = _classify_windows(
        contested_texts, partial(_fingerprint_contested_windows, window=window)
    )
    repeated_ranges = (
        segments.unionByName(windows)
        .groupBy("doc")
        .agg(flatten(collect_list("repeated")).alias("n_removed"))
    )

    @arrow_udf(_RESULT_SCHEMA)
    def remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        parts = slice_batches([pa.record_batch({"text": texts, "repeated": ranges})])
        return pa.concat_arrays(
            [_remove_repeated_words(part, window) for part in parts]
        )

    # The ranges are stored under an output column name so that they cannot overwrite an unrelated input column.
    return with_struct_fields(
        join_report(docs, document_key(), repeated_ranges),
        remove_ranges(text_or_empty(), "n_removed"),
    )
