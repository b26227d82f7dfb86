"""Shingling, MinHash signatures, LSH banding and task-local similarity checks."""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainwright.llm.arrays import (
    run_start_mask,
    distinct_per_segment,
    find_words,
    hash_ranges,
    hash_words,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    get_text_buffers,
)

# Probability that a pair exactly at the similarity threshold fails signature verification.
FALSE_NEGATIVE_RATE = 1e-7

# Approximate number of elements per chunk when building a matrix within a task.
MAX_MATRIX_CELLS = 2**22


class MinHash(NamedTuple):
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. With 32 bands of 5 rows, a pair at 80% similarity shares no band with a
    probability of about 3e-6.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct 64-bit shingle hashes, plus per-text offsets."""
        words = find_words(pc.ascii_lower(texts))
        n_words = np.diff(words.offsets)
        width = np.clip(n_words, 1, self.shingle_words)
        counts = n_words - width + 1
        starts = concat_ranges(words.offsets[:-1], counts)
        shingles = hash_ranges(hash_words(words), starts, np.repeat(width, counts))
        return distinct_per_segment(shingles, sizes_to_offsets(counts))

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's signature using multiply-add-shift hashing. Empty sets get zeros."""
        n_hashes = self.bands * self.band_rows
        multipliers, addends = mix64(
            np.arange(1, 2 * n_hashes + 1, dtype=np.uint64)
        ).reshape(2, n_hashes)
        nonempty = np.flatnonzero(np.diff(offsets))
        keys = shingles >> 32
        minima = np.zeros((len(offsets) - 1, n_hashes), np.uint64)
        hashed = np.empty_like(keys)
        for i, (multiplier, addend) in enumerate(zip(multipliers, addends)):
            np.add(np.multiply(keys, multiplier, out=hashed), addend, out=hashed)
            minima[nonempty, i] = np.minimum.reduceat(hashed, offsets[nonempty])
        return minima >> 32

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's LSH bucket keys by hashing each band's index and values."""
        buckets = mix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.band_rows):
            buckets = mix64(buckets + signatures[:, row :: self.band_rows])
        return buckets.view(np.int64)

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature positions needed to pass verification.

        A linked pair falls below this number with probability at most ``FALSE_NEGATIVE_RATE``.
        """
        n = self.bands * self.band_rows
        threshold = self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n)
        )
        return sum(tail <= FALSE_NEGATIVE_RATE for tail in accumulate(binomial_pmf))

    def are_linked(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of the pairs whose exact Jaccard similarity meets the threshold.

        Intended for a small number of sets.
        """
        sizes = np.diff(offsets)
        intersection_sizes = np.zeros((len(sizes), len(sizes)))
        for incidence in _iter_incidence_blocks(shingles, sizes):
            intersection_sizes += incidence @ incidence.T
        return 100 * intersection_sizes >= self.percent * (
            sizes[:, None] + sizes - intersection_sizes
        )


def signatures_agree(left: pa.Array, right: pa.Array, min_matches: int) -> np.ndarray:
    """Return a boolean matrix of the left/right pairs matching in at least ``min_matches`` positions.

    Signatures are encoded as one byte per MinHash value.
    """
    left, right = (
        get_text_buffers(side)[0].reshape(len(side), -1) for side in (left, right)
    )
    chunks = np.array_split(left, len(left) * right.size // MAX_MATRIX_CELLS + 1)
    match_counts = [
        (chunk[:, None] == right).view(np.uint8).sum(2, np.uint16) for chunk in chunks
    ]
    return np.concatenate(match_counts) >= min_matches


def _iter_incidence_blocks(
    shingles: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column blocks of the set-by-shingle incidence matrix, skipping unshared shingles."""
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    block_starts = np.flatnonzero(
        run_start_mask(columns // (MAX_MATRIX_CELLS // len(sizes)))
    ).tolist()
    for start, end in pairwise([*block_starts, len(columns)]):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        yield incidence
