"""Test substring deduplication against a brute-force search over all sliding windows."""

from __future__ import annotations

import math
import random

import pytest

from ingot.llm.substrings import remove_repeated_passages
from tests.comparison import to_multiset
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    passthrough_columns_preserved,
    replace_random_words,
    generate_text,
    split,
    table,
    with_conflicting_columns,
)


def expected_retained_words(
    documents: list[tuple], window: int
) -> dict[tuple, list[str]]:
    seen, retained_by_doc = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda row: math.inf if row[0] is None else row[0]
    ):
        words, removed_indices = split(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            removed_indices.update(
                range(start, start + window) if passage in seen else ()
            )
            seen.add(passage)
        retained_by_doc[doc_id, text] = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
    return retained_by_doc


def assert_matches_brute_force(rows: list, documents: list[tuple], window: int) -> None:
    expected = expected_retained_words(documents, window)
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(documents)
    for row in rows:
        retained_words = expected[row.doc_id, row.text]
        n_words = len(split(row.text))
        assert (row.n_words, row.n_removed) == (
            n_words,
            n_words - len(retained_words),
        ), row.doc_id
        assert split(row.kept_text) == retained_words


@pytest.mark.parametrize("rows_per_batch", [1, 1000])
def test_matches_brute_force_on_duplicated_text_and_edge_cases(
    spark, configure, rows_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)})
    original = generate_text("original", 300)
    quote = generate_text("quote", 20)
    texts = [
        *(replace_random_words(original, seed, seed % 7) for seed in range(30)),
        *(
            f"{generate_text(seed, 30)}\n{quote}\t{generate_text(-seed, 9)}"
            for seed in range(1, 30)
        ),
        *(
            f"{generate_text(seed, 25)} {quote.rpartition(' ')[0]} end"
            for seed in range(100, 105)
        ),
        "la " * 19,
        "la " * 500,
        "one two three " * 40,
        LONG_TEXT[5000:9000],
    ]
    random.Random(1).shuffle(texts)
    documents = [*enumerate(texts), *EDGE_CASE_DOCUMENTS, (None, quote)]
    rows = remove_repeated_passages(
        with_conflicting_columns(table(spark, documents), "n_removed", "kept_text")
    ).collect()
    assert_matches_brute_force(rows, documents, 20)
    assert passthrough_columns_preserved(rows)


@pytest.mark.parametrize("window", [1, 6, 20])
def test_matches_brute_force_on_two_word_vocabulary(spark, configure, window):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(window)
    documents = [
        (doc_id, " ".join(rng.choices("ab", [3, 1], k=rng.randrange(200))))
        for doc_id in range(100)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(table(spark, documents), window).collect(),
        documents,
        window,
    )


def test_preserves_whitespace_of_retained_words(spark):
    documents = [(1, " a b\tc\n"), (2, "first\n\na  b c last\n"), (2, "x y z a b c")]
    deduplicated_df = remove_repeated_passages(table(spark, documents), window=3)
    assert to_multiset(deduplicated_df.select("kept_text")) == to_multiset(
        [(" a b\tc\n",), ("first\n\nlast\n",), ("x y z ",)]
    )


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
