"""Interpretable quality filtering: a decision list over text statistics, learned from labelled documents.

Training uses a bounded sample of the labels. Inference is one expression per row and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from ingot.llm.decision_list import Rule, first_matching_rule, learn_rules
from ingot.llm.documents import (
    bind,
    normalised_words,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from ingot.runtime import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_REPEAT_WINDOW = 3
_MIN_TOXIC_TEXTS = 5


class QualityModel(NamedTuple):
    """Ordered rejection rules and the word list used to compute `n_flagged_words`."""

    rules: Sequence[Rule] = ()
    flagged_words: Sequence[str] = ()


def _find_adjacent_duplicates(
    entries: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return all entries that have a duplicate under `are_equal`. Duplicates must be adjacent once sorted."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return are_equal(entry, get(sorted_entries, index - 1)) | are_equal(
                entry, get(sorted_entries, index + 1)
            )

        return F.filter(sorted_entries, has_duplicate)

    return bind(sort_array(entries), select_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Each trigram is first packed into a long (hash in the high bits, start in the low bits), because integers sort
    several times faster than strings. Only trigrams that share a hash are then compared word by word.
    """

    def pack_ngram(ngram: Column, start: Column) -> Column:
        return shiftleft(F.hash(ngram).cast("long"), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        ngram = struct(
            shiftright(packed, 32), F.slice(words, start + 1, _REPEAT_WINDOW)
        )
        return struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
        return aggregate(
            gaps, lit(0), lambda total, gap: total + least(gap, lit(_REPEAT_WINDOW))
        )

    num_ngrams = greatest(size(words) - _REPEAT_WINDOW + 1, lit(0))
    packed_ngrams = transform(
        arrays_zip(
            *(
                F.slice(words, offset + 1, num_ngrams)
                for offset in range(_REPEAT_WINDOW)
            )
        ),
        pack_ngram,
    )
    candidates = _find_adjacent_duplicates(
        packed_ngrams, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    repeated = _find_adjacent_duplicates(
        transform(candidates, unpack_ngram), lambda a, b: a.window == b.window
    )
    return bind(sort_array(repeated.getField("start")), count_covered_words)


def text_statistics(text: Column, flagged_words: Sequence[str] = ()) -> Column:
    """Return a struct of counts over the whole text. Words are split on ASCII whitespace, lines on line feeds."""

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def compute_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        flagged = (
            F.filter(normalised_words(text), lambda word: word.isin(*flagged_words))
            if flagged_words
            else array()
        )
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": bind(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_flagged_words": size(flagged),
        }
        return struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    return bind(split_words(text), compute_metrics)


def _feature_columns() -> dict[str, Column]:
    """Return the features available to rules, derived from the `text_statistics` columns."""
    num_words = greatest("n_words", lit(1))
    num_chars = greatest("word_chars", lit(1))
    return {
        "n_flagged_words": col("n_flagged_words"),
        "symbols_per_word": col("n_symbols") / num_words,
        "capital_share": col("n_capitals") / num_chars,
        "repeat_share": col("n_repeat_words") / num_words,
        "dup_lines_per_word": col("n_dup_lines") / num_words,
        "word_length": col("word_chars") / num_words,
        "n_words": col("n_words"),
    }


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _learn_flagged_words(examples: DataFrame, limit: int) -> list[str]:
    """Return words that occur in at least five distinct toxic texts and predict toxicity with at least 95% precision.

    Minimum support is a count rather than a fraction of the toxic texts, so words in rare languages can qualify.
    """
    texts = examples.select(
        "toxic", xxhash64("text").alias("content"), "text"
    ).dropDuplicates(["content", "toxic"])
    occurrences = texts.select(
        "toxic", explode(array_distinct(normalised_words(col("text")))).alias("word")
    )
    counts = occurrences.groupBy("word").agg(
        count_if("toxic").alias("toxic"), count("*").alias("texts")
    )
    toxic_words = counts.filter(
        (col("toxic") >= _MIN_TOXIC_TEXTS) & (col("toxic") >= 0.95 * col("texts"))
    )
    return sorted(
        row.word
        for row in toxic_words.orderBy(desc("toxic"), "word").limit(limit).collect()
    )


def learn_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_flagged_words: int = 1_000,
) -> QualityModel:
    """Train a model on `labels` (doc_id, quality, toxic) to reject documents with quality = 0 or toxic = 1.

    At most `max_examples` labels are sampled by a hash of their id; only those are broadcast, and only their
    statistics are collected. Examples that fail the base rules are uninformative and excluded from rule learning.

    Labels with a null id, or with both `quality` and `toxic` null, are ignored. Labels are deduplicated by id,
    keeping the worst. Without usable labels the model has no rules.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull()
        & (col("quality").isNotNull() | col("toxic").isNotNull())
    )
    is_toxic = col("toxic").eqNullSafe(1)
    is_low_quality = col("quality").eqNullSafe(0)
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(is_toxic).alias("toxic"), F.max(is_toxic | is_low_quality).alias("reject")
    )
    sample_order = [xxhash64("doc_id"), col("doc_id")]
    sampled_labels = broadcast(doc_labels.orderBy(*sample_order).limit(max_examples))
    examples = materialize(
        docs.select("doc_id", text_or_empty().alias("text")).join(
            sampled_labels, "doc_id"
        )
    )

    flagged_words = _learn_flagged_words(examples, max_flagged_words)
    features = _feature_columns()
    with_stats = with_struct_fields(
        examples, text_statistics(col("text"), flagged_words)
    ).filter(~_fails_base_rules())
    training_data = with_stats.select(
        "doc_id", "reject", *(value.alias(name) for name, value in features.items())
    ).distinct()
    rows = training_data.orderBy(*sample_order, *features).limit(max_examples).collect()
    rules = learn_rules(
        {name: [row[name] for row in rows] for name in features},
        [row.reject for row in rows],
    )
    return QualityModel(rules, flagged_words)


def apply_quality_model(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the `text_statistics` columns, `base_failed`, the first matching learned `rule`, and `kept`.

    The base rules reject texts with fewer than 50 words or with over half their words in repeated trigrams.
    A document is kept if no base or learned rule rejects it.

    All counts are 0 for a null or empty text, so it fails the base rules. Ids are ignored, so null ids and duplicate
    rows need no special handling. Column name conflicts and empty tables follow the package conventions.
    """
    with_stats = with_struct_fields(
        docs, text_statistics(text_or_empty(), model.flagged_words)
    )
    evaluated = with_stats.withColumns(
        {
            "base_failed": _fails_base_rules(),
            "rule": first_matching_rule(model.rules, _feature_columns()),
        }
    )
    return evaluated.withColumn("kept", ~col("base_failed") & col("rule").isNull())
