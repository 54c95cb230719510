"""Recompression of word sequences (Jeż, "Recompression: a simple and powerful technique for word equations").

Each round first replaces every run of equal symbols with one symbol. It then partitions the symbols into left and
right sets, and replaces each adjacent left-right pair with one symbol. A new symbol's id is a hash of its parts
and determines its side, so all tasks assign the same ids without a shared dictionary.

Identical passages therefore compress identically except near their boundaries. To bound that effect, each symbol
tracks its context: the range of words that guarantees the symbol is produced, regardless of the surrounding text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ingot.llm.words import mix64, is_run_start

_PLACE_BITS, _LOT_BITS = 32, 20


class Symbols(NamedTuple):
    """One compression level. Symbol i covers words `bounds[i]:bounds[i + 1]`; its context is `left[i]:right[i]`."""

    names: np.ndarray
    bounds: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _extend_context(
    symbols: Symbols, depends_on_prev: np.ndarray, depends_on_next: np.ndarray
) -> Symbols:
    """Extend each symbol's context with those of the neighbours it depends on. Out-of-bounds contexts fit no window."""
    symbol_ids, bounds, left, right = symbols
    padded_left = np.r_[-1, left, bounds[-1]]
    padded_right = np.r_[0, right, bounds[-1] + 1]
    indices = np.arange(1, len(symbol_ids) + 1)
    prev_indices = indices - depends_on_prev
    next_indices = indices + depends_on_next
    left = np.minimum(
        left, np.minimum(padded_left[prev_indices], padded_left[next_indices])
    )
    return Symbols(
        symbol_ids,
        bounds,
        left,
        np.maximum(
            right, np.maximum(padded_right[prev_indices], padded_right[next_indices])
        ),
    )


def _merge_symbols(
    symbols: Symbols, starts: np.ndarray, symbol_ids: np.ndarray
) -> Symbols:
    """Merge the groups beginning at `starts` into new symbols with the given ids."""
    bounds = np.r_[symbols.bounds[starts], symbols.bounds[-1]]
    return Symbols(
        symbol_ids,
        bounds,
        np.minimum.reduceat(symbols.left, starts),
        np.maximum.reduceat(symbols.right, starts),
    )


def compress_runs(symbols: Symbols, words: np.ndarray) -> Symbols:
    symbol_ids, bounds = symbols.names, symbols.bounds
    # A neighbour can equal a symbol only if the adjacent word matches, so the context usually grows by just that word.
    before = words.take(bounds - 1, mode="clip")
    after = words.take(bounds, mode="clip")
    _, _, left, right = _extend_context(
        symbols, before[:-1] == before[1:], after[:-1] == after[1:]
    )
    symbols = Symbols(
        symbol_ids,
        bounds,
        np.minimum(left, bounds[:-1] - 1),
        np.maximum(right, bounds[1:] + 1),
    )
    starts = np.flatnonzero(is_run_start(symbol_ids))
    lengths = np.diff(starts, append=len(symbol_ids))
    merged_ids = symbol_ids[starts]
    runs = np.flatnonzero(lengths > 1)
    merged_ids[runs] = mix64(merged_ids[runs] + lengths[runs].astype(np.uint64))
    return _merge_symbols(symbols, starts, merged_ids)


def compress_pairs(symbols: Symbols, level: int) -> Symbols:
    symbol_ids = symbols.names
    is_left = (symbol_ids >> level % 64 & 1).astype(bool)
    is_pair_start = is_left & np.r_[~is_left[1:], False]
    merged_ids = symbol_ids.copy()
    pair_starts = np.flatnonzero(is_pair_start)
    merged_ids[pair_starts] = mix64(
        mix64(symbol_ids[pair_starts]) + symbol_ids[pair_starts + 1]
    )
    starts = np.flatnonzero(np.r_[True, ~is_pair_start[:-1]])
    return _merge_symbols(
        _extend_context(symbols, ~is_left, is_left), starts, merged_ids[starts]
    )


def find_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each sliding window's anchor, the context of its highest-scoring symbol.

    Only symbols whose context lies inside the window are candidates, so identical windows select the same anchor
    at the same offset. The preferred context length is two fifths of the window: long enough to be rare, and short
    enough to be shared by many consecutive windows. Longer contexts rank next, then shorter ones, down to one word.
    """
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.arange(len(words) + 1)
    target_length = max(1, 2 * window // 5)
    length_by_rank = np.r_[0:target_length, window : target_length - 1 : -1]
    rank_by_length = np.argsort(length_by_rank)

    def score_symbols(candidates: Symbols, indices: np.ndarray | slice) -> np.ndarray:
        left = candidates.left[indices]
        tiebreakers = (candidates.names[indices] >> 64 - _LOT_BITS).astype(np.int64)
        return (
            rank_by_length[candidates.right[indices] - left] << _LOT_BITS | tiebreakers
        ) << _PLACE_BITS | left

    symbols = Symbols(words, positions, positions[:-1], positions[1:])
    best_scores = score_symbols(symbols, slice(None))
    scores = []
    for level in range(window.bit_length()):
        symbols = compress_pairs(compress_runs(symbols, words), level)
        fits_window = (symbols.left >= 0) & (
            symbols.right <= np.minimum(symbols.left + window, len(words))
        )
        scores.append(score_symbols(symbols, np.flatnonzero(fits_window)))

    # Grow all windows one word at a time, tracking each window's maximum score in `best_scores`.
    scores = np.sort(np.concatenate(scores))
    scores_by_rank = np.split(
        scores,
        np.searchsorted(scores, np.arange(1, window + 1) << _LOT_BITS + _PLACE_BITS),
    )
    position_mask = (1 << _PLACE_BITS) - 1
    for length in range(2, window + 1):
        best_scores = np.maximum(best_scores[:-1], best_scores[1:])
        new_scores = scores_by_rank[rank_by_length[length]]
        np.maximum.at(best_scores, new_scores & position_mask, new_scores)
    return (
        best_scores & position_mask,
        length_by_rank[best_scores >> _LOT_BITS + _PLACE_BITS],
    )
