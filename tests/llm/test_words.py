"""The array helpers that run inside tasks."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ingot.llm.recompression import find_anchors
from ingot.llm.words import (
    ALPHANUMERIC,
    NOT_SPACE,
    Fingerprints,
    Words,
    mix64,
    is_run_start,
    slice_batches,
)
from tests.llm.corpus import generate_text, split

TEXTS = st.lists(
    st.text("abAB09 \t\n\x00é\u00a0😀.-", max_size=60), min_size=1, max_size=5
)
PHRASES = st.lists(
    st.lists(st.integers(1, 4), min_size=1, max_size=25), min_size=1, max_size=5
)


def to_word_lists(words: Words) -> list[list[str]]:
    flat = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    return [
        flat[first : first + count] for first, count in zip(words.firsts, words.counts)
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_are_those_of_the_regular_expressions(texts):
    assert to_word_lists(Words(pa.array(texts), NOT_SPACE)) == [
        split(text) for text in texts
    ]
    alphanumeric = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) for text in texts
    ]
    assert (
        to_word_lists(Words(pa.array(texts), ALPHANUMERIC, lower=True)) == alphanumeric
    )


@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=26), max_size=40), st.integers(1, 4)
)
@settings(deadline=None, database=None)
def test_stretches_have_equal_fingerprints_exactly_if_they_have_equal_words(
    spelled, length
):
    words = Words(pa.array([" ".join(spelled)] * 2), NOT_SPACE)
    _, starts = words.windows(length)
    stretches = [tuple((spelled * 2)[start : start + length]) for start in starts]
    prints = Fingerprints(words.hashes()).of(starts, length).tolist()
    assert len(set(stretches)) == len(set(prints)) == len(set(zip(stretches, prints)))


def test_slices_keep_every_row_whole_and_in_order():
    texts = ["", "a" * 2_000_000, "b", *["c" * 100_000] * 20]
    parts = list(slice_batches([pa.record_batch({"text": texts})]))
    assert (
        len(parts) > 3
        and [text for part in parts for text in part["text"].to_pylist()] == texts
    )


@given(PHRASES, st.randoms(), st.integers(1, 20))
@settings(deadline=None, database=None, max_examples=200)
def test_equal_windows_have_the_same_anchor_whatever_surrounds_them(
    phrases, random, window
):
    tokens = [token for phrase in random.choices(phrases, k=30) for token in phrase]
    starts, lengths = find_anchors(mix64(np.array(tokens, np.uint64)), window)
    chosen = defaultdict(set)
    for first, (start, length) in enumerate(zip(starts, lengths)):
        assert first <= start < start + length <= first + window
        chosen[tuple(tokens[first : first + window])].add((start - first, length))
    assert len(starts) == len(tokens) - window + 1 and all(
        len(choices) == 1 for choices in chosen.values()
    )


def test_in_prose_an_anchor_is_long_and_serves_many_windows():
    starts, lengths = find_anchors(
        Words(pa.array([generate_text(1, 20_000)]), NOT_SPACE).hashes(), 20
    )
    assert np.mean(lengths >= 8) > 0.99 and is_run_start(starts).mean() < 1 / 6
