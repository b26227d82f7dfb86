"""Recompression of word sequences (Jeż, 2016) and anchor selection for sliding windows.

Each round replaces every run of equal symbols with a new symbol, then partitions the alphabet into
left and right symbols and replaces every left-right pair. A symbol's name is the hash of what it
replaces, so names are consistent across tasks without a shared dictionary, and identical passages
produce identical symbols except near their boundaries.

Each symbol also tracks its *context*: the range of words that determines whether it is formed.
A symbol whose context lies inside a window is therefore formed in every occurrence of that window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from chainwright.llm.arrays import run_start_mask, mix64

# A symbol with this many words is a selective enough anchor; longer ones would cover fewer windows.
MIN_RARE_WORDS = 6

# Each round shortens the sequence by a quarter. The round count affects speed, never the result.
ROUNDS = 7


class Symbols(NamedTuple):
    """Symbols in text order: their hashes, half-open word spans and half-open context ranges."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


def choose_anchors(
    word_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor index of each ``width``-word window and the symbol hashes by index.

    The anchor is the longest symbol fully determined by the window, falling back to its first word.
    Identical windows therefore have anchors with the same hash but different indices.
    """
    num_windows = len(word_hashes) - width + 1
    levels = list(_iter_new_symbols(word_hashes, width))
    hashes, start, end, low, high = map(np.concatenate, zip(*levels))
    first = np.maximum(high - width, 0)
    last = np.minimum(low, num_windows - 1)
    scores = (
        np.minimum(end - start, MIN_RARE_WORDS).astype(np.int64) * width
        + width
        - (high - low)
    )
    packed_scores = scores << 32 | np.arange(num_windows, num_windows + len(hashes))
    is_valid = first <= last
    best = _range_maxima(
        num_windows, first[is_valid], last[is_valid], packed_scores[is_valid]
    )
    return np.maximum(best, np.arange(num_windows)) & 0xFFFFFFFF, np.concatenate(
        (word_hashes[:num_windows], hashes)
    )


def _iter_new_symbols(word_hashes: np.ndarray, width: int) -> Iterator[Symbols]:
    """Yield each compression step's new symbols whose context spans at most ``width`` words."""
    positions = np.arange(len(word_hashes) + 1, dtype=np.int32)
    symbols = Symbols(
        word_hashes, positions[:-1], positions[1:], positions[:-1], positions[1:]
    )
    for step in range(2 * ROUNDS):
        symbols, is_new = (
            _compress_pairs(symbols, step)
            if step % 2
            else _compress_runs(symbols, word_hashes)
        )
        selected = np.flatnonzero(is_new & (symbols.high - symbols.low <= width))
        yield Symbols(*(column[selected] for column in symbols))


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge each run of equal symbols. One mismatched word suffices to rule out a neighbour."""
    prev_low, next_high = _neighbour_context_bounds(symbols)
    ends_differ = run_start_mask(word_hashes[symbols.end - 1])
    starts_differ = np.roll(run_start_mask(word_hashes[symbols.start]), -1)
    low = np.where(ends_differ, np.minimum(symbols.low, symbols.start - 1), prev_low)
    high = np.where(starts_differ, np.maximum(symbols.high, symbols.end + 1), next_high)
    return _merge_symbols(
        symbols._replace(low=low, high=high), run_start_mask(symbols.name)
    )


def _compress_pairs(symbols: Symbols, bit: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs, using one bit of each symbol's hash to assign its side."""
    prev_low, next_high = _neighbour_context_bounds(symbols)
    is_left = symbols.name & np.uint64(1 << bit) != 0
    low = np.where(is_left, symbols.low, prev_low)
    high = np.where(is_left, next_high, symbols.high)
    is_group_start = np.concatenate(([True], is_left[1:] | ~is_left[:-1]))
    return _merge_symbols(symbols._replace(low=low, high=high), is_group_start)


def _neighbour_context_bounds(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous symbol's context start and the next one's end; out of bounds at the edges."""
    prev_low = np.concatenate((symbols.start[:1] - 1, symbols.low[:-1]))
    return prev_low, np.concatenate((symbols.high[1:], symbols.end[-1:] + 1))


def _merge_symbols(
    symbols: Symbols, is_group_start: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge each group into one symbol. Return the symbols and a mask of the newly created ones."""
    group_first = np.flatnonzero(is_group_start)
    group_last = np.append(group_first[1:], len(is_group_start)) - 1
    is_new = group_last > group_first
    hashes = symbols.name[group_first]
    new_idx = np.flatnonzero(is_new)
    repeats = (group_last[new_idx] - group_first[new_idx]).astype(np.uint64)
    hashes[new_idx] = mix64(
        mix64(hashes[new_idx] + repeats) + symbols.name[group_last[new_idx]]
    )
    spans = (
        symbols.start[group_first],
        symbols.end[group_last],
        symbols.low[group_first],
        symbols.high[group_last],
    )
    return Symbols(hashes, *spans), is_new


def _range_maxima(
    length: int, first: np.ndarray, last: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the maximum value among the closed ranges covering each position, or 0 if none do."""
    maxima = np.zeros(length, np.int64)
    levels = np.frexp(last - first + 1)[1] - 1
    for level in range(levels.max(initial=0), -1, -1):
        size = 1 << level
        range_idx = np.flatnonzero(levels == level)
        maxima[size:] = np.maximum(maxima[size:], maxima[:-size])
        np.maximum.at(maxima, first[range_idx], values[range_idx])
        np.maximum.at(maxima, last[range_idx] - size + 1, values[range_idx])
    return maxima
