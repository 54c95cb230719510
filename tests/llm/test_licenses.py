"""Test licence detection against brute-force scoring of every template without pruning."""

from __future__ import annotations

import random
import re
import textwrap
from itertools import pairwise

from ingot.llm.license_templates import DEFAULT_TEMPLATES, Template
from ingot.llm.licenses import scan_licenses
from tests.comparison import to_multiset
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    passthrough_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def test_detects_notices_in_lines_sentences_and_paragraphs_with_edge_cases(spark):
    header = next(
        template.text
        for template in DEFAULT_TEMPLATES
        if "either version 2.1" in template.text
    )
    commented_header = textwrap.indent(textwrap.fill(header, 40), "# ")
    expected = {
        f"{generate_text(1, 40)}\nRELEASED  under the MIT license\n{generate_text(2, 40)}": [
            "MIT"
        ],
        f"{generate_text(1, 40)}. All rights reserved. {generate_text(2, 40)}": [
            "All-Rights-Reserved"
        ],
        f"# {generate_text(1, 40)}\n#\n{commented_header}\n\n{generate_text(2, 40)}": [
            "LGPL-2.1"
        ],
        "Licensed under CC BY-NC 4.0.\nAlso under the Apache License, Version 2.0": [
            "CC-BY-NC-4.0",
            "Apache-2.0",
        ],
        f"{LONG_TEXT}\nLicensed under CC BY 4.0\nLicensed under CC BY 4.0.": [
            "CC-BY-4.0"
        ],
        "She studied at MIT and has a license to drive. Not all of her rights are reserved.": [],
    }
    documents = [*enumerate(expected), *EDGE_CASE_DOCUMENTS]
    rows = scan_licenses(
        with_conflicting_columns(table(spark, documents), "license", "findings")
    ).collect()
    actual = [
        (row.doc_id, [finding.license for finding in row.findings]) for row in rows
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, expected.get(text, [])) for doc_id, text in documents
    )
    assert all(
        (row.dice, row.license, row.family) == (row.findings or [(None,) * 3])[0][:3]
        for row in rows
    )
    assert passthrough_columns_preserved(rows)


def test_notices_embedded_in_sentences_match_only_their_own_license(spark):
    # The notices and company name are synthetic test data.
    expected = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Copyright 2020 Acme Corp, all rights reserved.": ["All-Rights-Reserved"],
        "Our code is released under the MIT License, all rights reserved by Acme": [
            "MIT",
            "All-Rights-Reserved",
        ],
        "This work is hereby licensed under the GNU General Public License, version 2": [
            "GPL-2.0"
        ],
        **{
            " ".join(
                [generate_text(1, 90), *tokenize(template.text), generate_text(2, 90)]
            ): [template.license]
            for template in DEFAULT_TEMPLATES
        },
    }
    rows = scan_licenses(table(spark, enumerate(expected))).collect()
    assert {
        row.text: [finding.license for finding in row.findings] for row in rows
    } == expected
    assert all(row.dice == 1 for row in rows if "hereby licensed" not in row.text)


def test_length_and_keyword_pruning_drops_no_matches(spark):
    # The notices are deliberately corrupted for the test.
    rng, texts = random.Random(5), []
    for template in DEFAULT_TEMPLATES * 8:
        words = [
            word for word in tokenize(template.text) if rng.random() > 0.02 * len(word)
        ]
        texts.append(
            " ".join([*words, *generate_text(len(texts), rng.randrange(5)).split()])
        )
    for words in (tokenize(template.text) for template in DEFAULT_TEMPLATES):
        texts.append(
            " ".join(
                [generate_text(1, 5), *words[: len(words) // 2], generate_text(2, 5)]
            )
        )
    rows = scan_licenses(table(spark, enumerate(texts)), threshold=0.7).collect()
    for row in rows:
        words, scores = tokenize(row.text), []
        for template in DEFAULT_TEMPLATES:
            template_bigrams, size = set(pairwise(tokenize(template.text))), len(
                tokenize(template.text)
            )
            for passage in [
                words,
                *(
                    words[start : start + size]
                    for start in range(len(words) - size + 1)
                ),
            ]:
                bigrams = set(pairwise(passage))
                scores.append(
                    (
                        2
                        * len(bigrams & template_bigrams)
                        / (len(bigrams) + len(template_bigrams)),
                        template.license,
                    )
                )
        assert (row.dice, row.license) == (
            max(scores) if max(scores)[0] >= 0.7 else (None, None)
        )
    assert 50 < sum(row.license is None for row in rows) < len(rows) - 50


def test_handles_empty_input_and_templates_without_bigrams(spark):
    assert scan_licenses(table(spark, [])).collect() == []
    for templates in ([], [Template("X", "permissive", "free")]):
        assert (
            scan_licenses(table(spark, [(1, "free")]), templates).first().findings == []
        )
