"""Subword segmentation: build a lattice with a suffix array and find its best path by relaxation."""

import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from chainwright.llm.arrays import (
    GOLDEN,
    run_start_mask,
    range_coverage_mask,
    concat_ranges,
)
from chainwright.llm.piece_model import NO_MERGE

# Boundary checks for adjacent pieces are memoized in a hash table with 2**MEMO_BITS slots.
MEMO_BITS = 20


class Edges(NamedTuple):
    """Occurrences of pieces, as half-open ranges of code points."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` symbols (generalized prefix doubling)."""
    ranks = np.cumsum(np.bincount(text) > 0)[text]
    prefix_len = 1
    while True:
        bits = int(ranks.max()).bit_length()
        keys = np.zeros(len(text), np.int64)
        n_parts = min(63 // bits, -(-depth // prefix_len))
        for part in range(n_parts):
            shifted_ranks = ranks[part * prefix_len :]
            keys <<= bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_len = prefix_len * n_parts
        if prefix_len >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order]))


def find_edges(model: dict, text: np.ndarray, offsets: np.ndarray) -> Edges:
    """Find all piece occurrences within words, using the unknown piece where no piece starts."""
    patterns = model["patterns"]
    depth = patterns.itemsize // 4
    order = build_suffix_array(text, depth)
    suffixes = np.ndarray(
        len(text), patterns.dtype, np.pad(text, (0, depth)), strides=4
    )[order]
    low = np.searchsorted(suffixes, patterns, "left")
    high = np.searchsorted(
        suffixes, np.char.ljust(patterns, depth, chr(sys.maxunicode)), "right"
    )
    start = order[concat_ranges(low, high - low)]
    piece = np.repeat(model["pattern_ids"], high - low)

    unmatched = np.flatnonzero(np.bincount(start, minlength=len(text)) == 0)
    start = np.append(start, unmatched)
    piece = np.append(piece, np.full_like(unmatched, model["unknown"]))
    end = start + model["lengths"][piece]
    within_word = end <= np.repeat(offsets[1:], np.diff(offsets))[start]
    return Edges(start[within_word], end[within_word], piece[within_word])


def find_best_path(
    model: dict, text: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Segment the words at ``offsets`` and return the start positions and ids of their pieces.

    The lattice splits into independent segments at positions that no edge crosses. Edges are sorted
    by end position within their segment, and all segments are relaxed together, one position at a time.
    """
    edges = find_edges(model, text, offsets)
    bounds = np.flatnonzero(
        ~range_coverage_mask(len(text) + 1, edges.start + 1, edges.end)
    )
    segment_start = np.repeat(bounds[:-1], np.diff(bounds))
    position = edges.end - segment_start[edges.start]
    order = np.argsort(
        position.astype(np.min_scalar_type(position.max())), kind="stable"
    )
    edges = Edges(*(column[order] for column in edges))
    steps = (
        Edges(*(column[a:b] for column in edges))
        for a, b in pairwise(np.cumsum(np.bincount(position)).tolist())
    )

    last_piece = np.full(len(text) + 1, model["unknown"])
    if model["is_bpe"]:
        _relax_merges(_Boundaries(model, edges, len(text)), steps, last_piece)
    else:
        _relax_scores(model["scores"], steps, last_piece)

    ends, path_ends = bounds[1:], []
    while len(ends):
        path_ends.append(ends)
        starts = ends - model["lengths"][last_piece[ends]]
        ends = starts[starts > segment_start[starts]]
    ends = np.sort(np.concatenate(path_ends))
    return ends - model["lengths"][last_piece[ends]], last_piece[ends]


def _relax_scores(
    scores: np.ndarray, steps: Iterator[Edges], last_piece: np.ndarray
) -> None:
    """Record the last piece of the highest-scoring unigram path to each position (Viterbi)."""
    best_scores = np.full(len(last_piece), -np.inf)
    for position, (start, end, piece) in enumerate(steps, 1):
        path_scores = (
            np.where(end - start == position, 0, best_scores[start]) + scores[piece]
        )
        np.maximum.at(best_scores, end, path_scores)
        is_best = path_scores == best_scores[end]
        last_piece[end[is_best]] = piece[is_best]


def _relax_merges(
    boundaries: "_Boundaries", steps: Iterator[Edges], last_piece: np.ndarray
) -> None:
    """Record the unique piece ending at each position that BPE would not merge with its predecessor.

    A sequence of pieces is a valid BPE encoding if and only if every adjacent pair in it is.
    """
    for position, (start, end, piece) in enumerate(steps, 1):
        is_valid = boundaries.model["is_reachable"][piece]
        non_initial = np.flatnonzero(end - start < position)
        is_valid[non_initial] &= boundaries.hold(
            last_piece[start[non_initial]], piece[non_initial], start[non_initial]
        )
        last_piece[end[is_valid]] = piece[is_valid]


class _Boundaries:
    """Memoized check of whether BPE preserves the boundary between two adjacent pieces."""

    def __init__(self, model: dict, edges: Edges, size: int):
        self.model = model
        self.depth = model["history"].shape[1]
        self.rank_at = np.full((size, self.depth + 2), NO_MERGE, np.int32)
        self.rank_at[edges.start, edges.end - edges.start] = model["ranks"][edges.piece]
        self.memo = np.full(2**MEMO_BITS, -1)

    def hold(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the piece pairs whose boundary at ``positions`` no merge crosses."""
        pair_keys = left * len(self.model["ranks"]) + right
        slots = (pair_keys.view(np.uint64) * np.uint64(GOLDEN) >> 64 - MEMO_BITS).view(
            np.int64
        )
        entries = self.memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            _, first, inverse = np.unique(
                pair_keys[misses], return_index=True, return_inverse=True
            )
            is_valid = self._replay(
                left[misses[first]], right[misses[first]], positions[misses[first]]
            )
            self.memo[slots[misses]] = entries[misses] = (
                pair_keys[misses] << 1 | is_valid[inverse]
            )
        return entries & 1 == 1

    def _replay(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Replay both pieces' merges by rank, leftmost first, checking for a cross-boundary merge."""
        is_valid = np.ones(len(positions), bool)
        active = np.arange(len(positions))
        left_step, right_step = np.zeros((2, len(positions)), int)
        while len(active):
            left_rank, _, tail_len = self.model["history"][
                left[active], left_step[active]
            ].T
            right_rank, head_len, _ = self.model["history"][
                right[active], right_step[active]
            ].T
            cross_rank = self.rank_at[
                positions[active] - tail_len,
                np.minimum(tail_len + head_len, self.depth + 1),
            ]
            is_valid[active] = (cross_rank >= left_rank) | (cross_rank > right_rank)
            left_step[active] += left_rank <= right_rank
            right_step[active] += left_rank > right_rank
            active = active[
                is_valid[active] & (np.minimum(left_rank, right_rank) < NO_MERGE)
            ]
        return is_valid
