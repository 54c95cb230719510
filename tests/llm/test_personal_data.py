"""Test PII detection against reference regexes and masking against the disclosure formula. All PII is synthetic."""

from __future__ import annotations

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ingot.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from ingot.llm.personal_data import sanitise
from tests.comparison import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    passthrough_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"a_@.-+ (é٣07",
    "a@b.c",
    "255.",
    "256",
    "0001.2.",
    "4111111111111111",
    "+1 555 0100",
]


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@given(st.lists(st.sampled_from(FRAGMENTS)))
@settings(deadline=None, database=None, max_examples=1000)
def test_identifiers_match_reference_and_pass_prefilter(fragments):
    text = "".join(fragments)
    spans = [span for span, _ in find_identifiers(text)]
    assert spans == reference_pii_spans(text) and (
        not spans or re.search(PREFILTER_PATTERN, text)
    )


def test_scans_long_near_matches_in_linear_time():
    text = " ".join(
        ["a" * 500_000, "1" * 500_000, "1." * 2 + "0" * 9000 + "1.1", "a@b.c_d@e.f"]
    )
    assert [span.kind for span, _ in find_identifiers(text)] == ["email", "email", "ip"]


def test_masks_identifiers_and_quasi_identifiers_with_edge_cases(spark):
    text_template = "😀 Zwicky of Marlowe wrote from zwicky@example.org, {}"
    documents = [
        *((doc_id, text_template.format(doc_id)) for doc_id in range(3)),
        *((doc_id, "Copies of Quimby at 192.0.2.1") for doc_id in range(3, 8)),
        (
            8,
            "card 4111-1111-1111-1111, not 4111-1111-1111-1112; +1 (202) 555-0100; 192.0.2.7@example.com",
        ),
        (9, "1 " * 200_000),
        *(
            (
                doc_id,
                f"of markets wrote from example org 0 1 2 {generate_text(doc_id, 5)}",
            )
            for doc_id in range(10, 60)
        ),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = sanitise(
        with_conflicting_columns(table(spark, documents), "spans")
    ).collect()
    masked_texts = {
        **{
            doc_id: f"😀 [REMOVED] of Mar* wrote from [EMAIL], {doc_id}"
            for doc_id in range(3)
        },
        **dict.fromkeys(range(3, 8), "[REMOVED] of [REMOVED] [REMOVED] [IP]"),
        8: "[REMOVED] [CARD], [REMOVED] [REMOVED]-[REMOVED]-[REMOVED]-[REMOVED]; [PHONE]; [EMAIL]",
    }
    expected = [
        (doc_id, masked_texts.get(doc_id, text or "")) for doc_id, text in documents
    ]
    assert to_multiset((row.doc_id, row.sanitised_text) for row in rows) == to_multiset(
        expected
    )
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in rows}
    assert spans[0] == [("removed", 2, 8), ("generalised", 12, 19), ("email", 31, 49)]
    assert spans[8] == [
        ("removed", 0, 4),
        ("card", 5, 24),
        ("removed", 26, 29),
        *(("removed", start, start + 4) for start in (30, 35, 40, 45)),
        ("phone", 51, 68),
        ("email", 70, 91),
        ("ip", 70, 79),
    ]
    assert passthrough_columns_preserved(rows)


def test_masks_entities_that_occur_in_only_one_or_two_documents(spark):
    # The names and addresses are synthetic test data.
    masked_texts = {
        "Quimby wrote from q@example.org": "[REMOVED] wrote from [EMAIL]",
        "Zwicky wrote from z@example.org": "[REMOVED] wrote from [EMAIL]",
        "from Zwicky: z@example.org": "from [REMOVED]: [EMAIL]",
    }
    texts = [
        *masked_texts,
        *(f"wrote from {generate_text(seed, 5)}" for seed in range(30)),
    ]
    rows = sanitise(table(spark, enumerate(texts))).collect()
    assert {row.text: row.sanitised_text for row in rows} == {
        text: masked_texts.get(text, text) for text in texts
    }


@pytest.mark.parametrize("options", [{}, {"min_support": 3}])
def test_masks_exactly_the_terms_meeting_disclosure_threshold(spark, options):
    rng, texts = random.Random(4), []
    for _ in range(300):
        people = rng.sample(range(8), rng.choice([0, 0, 1, 1, 2]))
        correlated_terms = [
            f"t{person}{index}"
            for person in people
            for index in range(4)
            if rng.random() < 0.5
        ]
        noise_terms = [
            f"t{rng.randrange(8)}{rng.choice([1, 2, 2, 3, 3, 3])}" for _ in range(2)
        ]
        texts.append(
            " ".join(
                [
                    *correlated_terms,
                    *noise_terms,
                    *(f"person{person}@example.org" for person in people),
                ]
            )
        )
    texts += [*texts[:40], *["t90 person9@example.org"] * 5]

    def find_texts_with(*tokens: str) -> list[str]:
        return [text for text in texts if set(tokens) <= set(text.split())]

    def discloses_entity(term: str, entity: str) -> bool:
        information_content = -math.log(len(find_texts_with(entity)) / len(texts))
        pmi = (
            math.log(len(find_texts_with(entity, term)) / len(find_texts_with(term)))
            + information_content
        )
        return pmi >= 0.6 * information_content and len(
            set(find_texts_with(entity, term))
        ) >= options.get("min_support", 1)

    rows = sanitise(
        table(spark, enumerate(texts)), max_disclosure=0.6, **options
    ).collect()
    num_masked = 0
    for row in rows:
        entities = [token for token in row.text.split() if "@" in token]
        terms = [token for token in row.text.split() if "@" not in token]
        expected_terms = [
            term
            for term in terms
            if any(discloses_entity(term, entity) for entity in entities)
        ]
        assert [
            row.text[span.start : span.end]
            for span in row.spans
            if span.kind != "email"
        ] == expected_terms
        num_masked += len(expected_terms)
    assert num_masked > 100


def test_empty_input_returns_no_rows(spark):
    assert sanitise(table(spark, [])).collect() == []
