"""Mask personal data and the terms that disclose it (Sánchez and Batet, "C-sanitized", 2016).

The protected entities are the values of direct identifiers. Masking one is not enough if a co-occurring term, such
as a surname, appears with that entity and almost nowhere else. An entity's information content is -log P(entity),
of which a term discloses PMI(entity; term) = log P(entity | term) - log P(entity). Probabilities are relative
document frequencies. A term that discloses too much is generalised to a prefix, or removed if the prefix does too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    md5,
    struct,
    xxhash64,
)

from ingot.llm.documents import (
    join_report,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from ingot.llm.identifiers import (
    PREFILTER_PATTERN,
    IDENTIFIER_KINDS,
    Span,
    find_identifiers,
)
from ingot.llm.words import (
    ALPHANUMERIC,
    Words,
    distinct,
    to_long_list_array,
    mix64,
    slice_batches,
)
from ingot.operators.joins import lookup
from ingot.runtime import materialize

GENERALISED, REMOVED = "generalised", "removed"
_SPAN_ORDER = (*IDENTIFIER_KINDS, GENERALISED, REMOVED)
_STEM_LETTERS = 3
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Byte length of a UTF-8 character, indexed by the upper four bits of its first byte.
_CHARACTER_BYTES = np.array([1] * 12 + [2, 2, 3, 4])


def _hash_terms_and_stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its stem (prefix). A word too short to truncate uses its own hash for both."""
    data = np.frombuffer(words.data, np.uint8)
    stem_ends = words.starts
    for _ in range(_STEM_LETTERS):
        stem_ends = np.minimum(
            stem_ends + _CHARACTER_BYTES[data[stem_ends] >> 4], words.ends
        )
    term_hashes = words.hashes()
    return term_hashes, np.where(
        stem_ends < words.ends, mix64(words.hashes(stem_ends)), term_hashes
    )


def _build_term_sets(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct word and stem hashes of each text."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    return [
        distinct(terms.ravel())
        for terms in np.split(
            np.column_stack(_hash_terms_and_stems(words)), words.firsts[1:]
        )
    ]


def _count_document_frequencies(docs: DataFrame) -> DataFrame:
    """Return each term's document frequency as (term, with_term)."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            term_hashes = np.concatenate(
                [
                    terms
                    for chunk in slice_batches([batch])
                    for terms in _build_term_sets(chunk["text"])
                ]
            )
            yield pa.record_batch(
                list(np.unique(term_hashes.view(np.int64), return_counts=True)),
                ["term", "count"],
            )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_terms, "term long, count long"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("with_term"))


def _extract_mentions(candidates: DataFrame) -> DataFrame:
    """Return (content, copies, entities, terms) for each distinct text that contains an identifier."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            identifiers = [
                sorted({value for _, value in find_identifiers(text)})
                for text in batch["text"].to_pylist()
            ]
            if len(matched := batch.filter(list(map(bool, identifiers)))):
                entities = list(filter(None, identifiers))
                terms = to_long_list_array(_build_term_sets(matched["text"]))
                yield pa.record_batch(
                    {
                        "content": matched["content"],
                        "entities": entities,
                        "terms": terms,
                    }
                )

    texts = candidates.select(md5("text").alias("content"), "text")
    extracted = texts.mapInArrow(
        extract, "content string, entities array<string>, terms array<long>"
    )
    agg_exprs = (any_value(name).alias(name) for name in ("entities", "terms"))
    return extracted.groupBy("content").agg(count("*").alias("copies"), *agg_exprs)


def _find_disclosive_terms(
    mentions: DataFrame,
    frequencies: DataFrame,
    num_docs: int,
    max_disclosure: float,
    min_support: int,
) -> DataFrame:
    """Return (content, terms), listing each text's terms that reach `max_disclosure` for one of its entities."""

    def is_disclosive(joint_count: Column) -> Column:
        prior = col("with_entity") / num_docs
        return (prior < 1) & (
            joint_count / col("with_term") >= F.pow(prior, 1 - max_disclosure)
        )

    # Entities that occur in exactly the same texts, such as a mailing list, are scored as one group (`circle`).
    entity_mentions = mentions.select(
        "content", "copies", explode("entities").alias("entity")
    )
    entity_stats = entity_mentions.groupBy("entity").agg(
        bit_xor(xxhash64("content")).alias("circle"),
        F.sum("copies").alias("with_entity"),
        count("*").alias("texts"),
    )
    supported_mentions = lookup(
        entity_mentions,
        entity_stats.filter(col("texts") >= min_support),
        ["entity"],
        "inner",
    )
    entity_groups = materialize(
        supported_mentions.select("content", "circle", "with_entity").distinct()
    )

    # A term far more frequent than every entity in its text cannot disclose one, so prune it before pairing.
    max_entity_counts = entity_groups.groupBy("content").agg(
        F.max("with_entity").alias("with_entity")
    )
    text_terms = mentions.join(max_entity_counts, "content").select(
        "content", "copies", "with_entity", explode("terms").alias("term")
    )
    max_frequency = col("with_entity") / F.pow(
        col("with_entity") / num_docs, 1 - max_disclosure
    )
    supported_terms = lookup(
        text_terms,
        frequencies.filter(col("with_term") >= min_support),
        ["term"],
        "inner",
    )
    pairs = materialize(
        supported_terms.filter(col("with_term") <= max_frequency + 1)
        .drop("with_entity")
        .join(entity_groups, "content")
    )

    cooccurrences = pairs.groupBy("circle", "term", "with_entity", "with_term")
    cooccurrences = cooccurrences.agg(
        F.sum("copies").alias("together"), count("*").alias("texts")
    )
    disclosive_pairs = cooccurrences.filter(
        (col("texts") >= min_support) & is_disclosive(col("together"))
    ).select("circle", "term")
    return (
        lookup(pairs, disclosive_pairs, ["circle", "term"], "semi")
        .groupBy("content")
        .agg(collect_set("term").alias("terms"))
    )


def _find_term_spans(
    text: str, revealing: Sequence[int], masked_spans: Sequence[Span]
) -> Iterator[Span]:
    """Yield a span for each occurrence of a `revealing` term that does not overlap `masked_spans`."""
    words = Words(pa.array([text]), ALPHANUMERIC, lower=True)
    is_masked = np.zeros(len(text), bool)
    for span in masked_spans:
        is_masked[span.start : span.end] = True
    is_disclosive_term, is_disclosive_stem = (
        np.isin(hashes.view(np.int64), revealing)
        for hashes in _hash_terms_and_stems(words)
    )
    char_offsets = (
        np.cumsum(np.frombuffer(words.data, np.uint8) >> 6 != 0b10)
        - 1
        - words.offsets[0]
    )
    for word_index in np.flatnonzero(is_disclosive_term):
        start = int(char_offsets[words.starts[word_index]])
        end = int(char_offsets[words.ends[word_index]])
        if not is_masked[start:end].any():
            yield Span(
                REMOVED if is_disclosive_stem[word_index] else GENERALISED, start, end
            )


def _sanitise_text(text: str, revealing: Sequence[int] | None) -> dict:
    spans = [span for span, _ in find_identifiers(text)]
    spans += list(_find_term_spans(text, revealing, spans)) if revealing else []
    spans.sort(key=lambda span: (span.start, _SPAN_ORDER.index(span.kind)))
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            mask = (
                f"{text[start : start + _STEM_LETTERS]}*"
                if kind == GENERALISED
                else f"[{kind.upper()}]"
            )
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return {
        "spans": [span._asdict() for span in spans],
        "sanitised_text": "".join([*parts, text[cursor:]]),
    }


def sanitise(
    docs: DataFrame, max_disclosure: float = 0.95, min_support: int = 1
) -> DataFrame:
    """Add sorted `spans` (kind, start, end in code points) and `sanitised_text` with those spans masked.

    Each direct identifier is replaced with its kind, such as `[EMAIL]`. In a text with an identifier, a word is
    also masked, as `Zwi*` or `[REMOVED]`, if it discloses at least the fraction `max_disclosure` of that entity's
    information. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Overlapping spans share one mask.

    By default every entity is scored, even if it occurs in only one text. Counts cannot distinguish a surname
    unique to that text from any other unique word, so both are masked. Raising `min_support` skips words that
    co-occur with the entity in fewer distinct texts, which leaves rare entities unprotected.

    A text without identifiers has no spans and is unchanged; a null text becomes empty. Duplicate texts and rows
    count towards document frequencies but not support, and ids are ignored. An entity present in every document
    carries no information, so no term discloses it. Column name conflicts and empty tables follow the package
    conventions.
    """
    if not 0 < max_disclosure <= 1:
        raise ValueError("max_disclosure must lie above 0 and at most at 1")
    is_candidate = text_or_empty().rlike(PREFILTER_PATTERN)
    candidates = docs.filter(is_candidate)
    num_docs = max(docs.count(), 1)
    terms_col = temp_column_name(docs)
    mentions = materialize(_extract_mentions(candidates))
    disclosive_terms = _find_disclosive_terms(
        mentions,
        _count_document_frequencies(docs),
        num_docs,
        max_disclosure,
        min_support,
    )

    @arrow_udf(f"spans {_SPANS_TYPE}, sanitised_text string")
    def mask(texts: pa.Array, term_lists: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        results = list(map(_sanitise_text, texts.to_pylist(), term_lists.to_pylist()))
        return pa.array(
            results,
            pa.struct({"spans": pa.list_(span_type), "sanitised_text": pa.string()}),
        )

    # Most texts do not match the identifier prefilter, so they skip both the join and the Python UDF.
    with_terms = join_report(
        candidates,
        md5("text"),
        materialize(disclosive_terms).withColumnRenamed("terms", terms_col),
    )
    passthrough = struct(
        array().cast(_SPANS_TYPE).alias("spans"),
        text_or_empty().alias("sanitised_text"),
    )
    return (
        with_struct_fields(with_terms, mask("text", terms_col))
        .drop(terms_col)
        .union(with_struct_fields(docs.filter(~is_candidate), passthrough))
    )
