"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from ingot.llm.near_duplicates import (
    CirculantMinHash,
    band_count,
    group_near_duplicates,
)
from ingot.llm.words import mix64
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


def shingle_set(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(documents: list[tuple], threshold_percent: int) -> list[tuple]:
    nodes = sorted(
        set(documents), key=lambda row: math.inf if row[0] is None else row[0]
    )
    shingle_sets, roots = [shingle_set(text) for _, text in nodes], list(
        range(len(nodes))
    )
    for i, j in combinations(range(len(nodes)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            roots_to_merge = roots[i], roots[j]
            roots = [
                min(roots_to_merge) if root in roots_to_merge else root
                for root in roots
            ]
    node_indices = map(nodes.index, documents)
    return [
        (
            nodes[index][0],
            len(shingle_sets[index]),
            nodes[roots[index]][0],
            roots[index] == index,
        )
        for index in node_indices
    ]


def to_result_tuples(rows: list) -> list[tuple]:
    return [(row.doc_id, row.n_shingles, row.component_id, row.kept) for row in rows]


@pytest.mark.parametrize("percent", [80, 85])
def test_matches_brute_force_for_clusters_chains_boilerplate_and_edge_cases(
    spark, percent
):
    cluster_base = generate_text("centred", 150)
    outlier_base = generate_text("centreless", 150)
    boilerplate = generate_text("boilerplate", 100)
    chain = [generate_text("chain", 100)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 1))
    outliers = [
        replace_random_words(outlier_base, seed, 2 + seed % 3) for seed in range(80)
    ]
    texts = [
        *(replace_random_words(cluster_base, seed, seed % 6) for seed in range(90)),
        *outliers,
        *(replace_random_words(text, "again", 1) for text in outliers[:15]),
        *chain,
        *(f"{boilerplate} {generate_text(seed, seed % 30)}" for seed in range(60)),
        *["few words", "FEW  words", "few words more", "É", "é"],
        replace_random_words(LONG_TEXT, 0, 500),
    ]
    random.Random(percent).shuffle(texts)
    documents = [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        (None, cluster_base),
        (9006, chain[3]),
    ]
    rows = group_near_duplicates(
        with_conflicting_columns(table(spark, documents), "kept"), percent / 100
    ).collect()
    assert to_multiset(to_result_tuples(rows)) == to_multiset(
        brute_force_clusters(documents, percent)
    )
    assert passthrough_columns_preserved(rows)


def test_clusters_pair_at_threshold_but_not_below(spark):
    words_at = generate_text("at", 104).split()
    words_below = generate_text("below", 104).split()
    documents = list(
        enumerate(
            map(" ".join, [words_at, words_at[:89], words_below, words_below[:88]])
        )
    )
    rows = group_near_duplicates(table(spark, documents), 0.85).collect()
    assert sorted(to_result_tuples(rows)) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []


def test_signature_holds_minimum_for_each_circular_shift_of_second_permutation():
    minhash = CirculantMinHash(40)
    shingles = mix64(np.arange(3000, dtype=np.uint64))
    permuted_indices = minhash.first[shingles >> 44]
    minima = [
        np.roll(minhash.second, -shift)[permuted_indices].min() for shift in range(40)
    ]
    assert minhash.signature(shingles).tolist() == minima


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = CirculantMinHash(2000)
    shingles = mix64(np.arange(1000, dtype=np.uint64))
    agreement = np.mean(
        minhash.signature(shingles[:900]) == minhash.signature(shingles[100:])
    )
    assert agreement == pytest.approx(0.8, abs=0.03)


def test_band_count_is_minimal_for_target_false_negative_rate():
    num_bands = band_count(0.8, 1e-8)
    assert (1 - 0.8**5) ** num_bands <= 1e-8 < (1 - 0.8**5) ** (num_bands - 1)
