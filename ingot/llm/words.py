"""Vectorised tokenisation and fingerprinting of Arrow text batches, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables of the UTF-8 bytes that belong to words. NOT_SPACE accepts everything except ASCII whitespace;
# ALPHANUMERIC accepts ASCII letters, digits and all non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_SLICE_BYTES = 1 << 19
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For short arrays this is several times faster than `np.unique`."""
    values = np.sort(values)
    return values[is_run_start(values)]


def expand_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges `start, start + step, ...`, each with `count` elements."""
    return np.repeat(
        starts - step * (np.cumsum(counts) - counts), counts
    ) + step * np.arange(counts.sum())


def to_long_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Convert arrays of fingerprints to a column of type array<long>."""
    return pa.array([array.view(np.int64) for array in arrays], pa.list_(pa.int64()))


class Words:
    """Word boundaries for a batch of texts, with words indexed consecutively across the batch.

    Word i is `data[starts[i]:ends[i]]`. Text t begins at byte `offsets[t]` and has `counts[t]` words, starting
    at word index `firsts[t]`.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes, lower: bool = False):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Spaces separate the texts, and the padding allows an 8-byte read from the start of any word.
        joined = b" ".join([b"", *encoded, b" " * 7])
        self.data = joined.lower() if lower else joined
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        word_bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_bounds[0::2]
        self.ends = word_bounds[1::2]
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        text_bounds = np.searchsorted(self.starts, self.offsets)
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    def hashes(self, ends: np.ndarray | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its bytes up to `ends`."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunk(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            content = uint64_view[start] & _BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(
                content + remaining.astype(np.uint64) * np.uint64(_GOLDEN_RATIO)
            )

        ends = self.ends if ends is None else ends
        lengths = ends - self.starts
        hashes = hash_chunk(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        chunk_starts = expand_ranges(self.starts[long_words] + 8, extra_chunks, 8)
        tail_hashes = np.add.reduceat(
            hash_chunk(
                chunk_starts, np.repeat(ends[long_words], extra_chunks) - chunk_starts
            ),
            np.cumsum(extra_chunks) - extra_chunks,
        )
        hashes[long_words] = mix64(hashes[long_words] + tail_hashes)
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of `length` words within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), expand_ranges(
            self.firsts, counts
        )

    def shingles(self, length: int) -> list[np.ndarray]:
        """Fingerprint each text's shingles of `length` words. A shorter, non-empty text yields one shingle."""
        counts = np.maximum(self.counts - length + 1, self.counts > 0)
        lengths = np.repeat(np.minimum(self.counts, length), counts)
        return np.split(
            Fingerprints(self.hashes()).of(expand_ranges(self.firsts, counts), lengths),
            np.cumsum(counts)[:-1],
        )


class Fingerprints:
    """Polynomial rolling hash that computes a 64-bit fingerprint of any slice of `hashes` from prefix sums."""

    def __init__(self, hashes: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(hashes), base, np.uint64))

        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * compute_powers(_GOLDEN_RATIO), out=self._sums[1:])
        self._inverses = compute_powers(pow(_GOLDEN_RATIO, -1, 1 << 64))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about 512 KiB of `text`, to bound intermediate array sizes."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // _SLICE_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(slice_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)
