"""Test benchmark contamination detection against a brute-force sliding-window search."""

from __future__ import annotations

import math
import re

import pytest

from ingot.llm.decontamination import find_contamination
from tests.comparison import to_multiset
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    passthrough_columns_preserved,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    text: str | None, items: list[tuple], containment: float
) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    positions_by_word: dict[bytes, list[int]] = {}
    for position, word in enumerate(words):
        positions_by_word.setdefault(word, []).append(position)
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        for window in (
            item_words[i : i + 10]
            for i in range(max(len(item_words) - 9, bool(item_words)))
        ):
            offsets = range(max(len(window) - 2, 1))
            for start in {
                position - offset
                for offset in offsets
                for position in positions_by_word.get(window[offset], ())
            }:
                candidate = words[start : start + len(window)] if start >= 0 else []
                num_matches = sum(
                    candidate[offset : offset + 3] == window[offset : offset + 3]
                    for offset in offsets
                )
                if len(candidate) == len(window) and num_matches >= math.ceil(
                    containment * len(offsets)
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_matches_brute_force_for_full_partial_edited_and_short_items(
    spark, containment
):
    question = generate_text("question", 30)
    shared_passage = generate_text("shared", 12)
    items = [
        (1, question),
        (1, question),
        (2, f"{shared_passage} {generate_text(2, 8)}"),
        (10, f"{generate_text(10, 8)} {shared_passage}"),
        (3, "Solo!"),
        (4, "two words"),
        (5, "just five words, Ünïcode too"),
        (6, "la " * 15),
        (7, " ".join(LONG_TEXT.split()[-10:])),
        (8, None),
        (9, "?!"),
        (None, generate_text("anonymous", 10)),
    ]
    texts = [
        f"{generate_text(1, 40)}\n{question.title().replace(' ', ', ')} {generate_text(2, 5)}",
        question,
        *(" ".join(question.split()[5:end]) for end in (14, 15, 16)),
        *(replace_random_words(question, seed, 3) for seed in range(8)),
        f"{shared_passage} {shared_passage}",
        "solo",
        "a soloist has TWO-words",
        "Just five words Ünïcode too. just five words ünïcode too",
        "la " * 9,
        "la " * 40,
        generate_text("anonymous", 10),
        generate_text("clean", 200),
    ]
    documents = [*enumerate(texts), *EDGE_CASE_DOCUMENTS, (9006, question)]
    docs_df = with_conflicting_columns(
        table(spark, documents), "n_words", "contaminated"
    )
    rows = find_contamination(
        docs_df, table(spark, items, ITEM_SCHEMA), containment=containment
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.hit_words, row.item_ids, row.contaminated)
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *brute_force_contamination(text, items, containment))
        for doc_id, text in documents
    )
    assert passthrough_columns_preserved(rows)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        table(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset([(1, "a b", 2, [], [], False)])


def test_empty_corpus_returns_no_rows(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a b")], ITEM_SCHEMA)
        ).collect()
        == []
    )
