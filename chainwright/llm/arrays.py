"""NumPy views of Arrow batches, for the steps that run inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

# Tasks work on about this much text at a time, which bounds their memory and suits the caches.
SLICE_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB


class WordSpans(NamedTuple):
    """The words of some texts: where they lie in ``data``, and at which word each text begins."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(MIX_2)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes begin, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of all the ranges, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def range_coverage_mask(count: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``count`` positions lie in any of the half-open ranges."""
    change = np.bincount(starts, minlength=count + 1) - np.bincount(
        ends, minlength=count + 1
    )
    return np.cumsum(change[:count]) > 0


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before; the first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values between each two offsets, and their new offsets. Sorts in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_new = run_start_mask(values)
    is_new[offsets[offsets < len(values)]] = True
    return values[is_new], sizes_to_offsets(is_new)[offsets]


def iter_chunk_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Runs of whole items, each exceeding ``size`` by no more than its last item."""
    firsts = np.flatnonzero(run_start_mask(offsets[:-1] // size)).tolist()
    return map(slice, firsts, [*firsts[1:], len(offsets) - 1])


def label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the smallest one that the edges connect it with."""
    roots = np.arange(count)
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and the offsets of the texts in them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes between the offsets as an Arrow array, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """The values between the offsets as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_sizes(lists: pa.Array) -> np.ndarray:
    """The lengths of Arrow lists; 0 for a null one."""
    return lists.value_lengths().fill_null(0).to_numpy()


def find_words(texts: pa.Array) -> WordSpans:
    """Locate the words of all the texts."""
    data, offsets = get_text_buffers(texts)
    solid = np.pad((data != 32) & (data - 9 > 4), 1)
    joined = solid[1:] & solid[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(solid[1:] & ~joined)
    ends = np.flatnonzero(solid[:-1] & ~joined)
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: WordSpans) -> np.ndarray:
    """A 64-bit hash of each word, from all of its bytes, eight at a time."""
    lengths = words.ends - words.starts
    eights = np.ndarray(len(words.data), "<u8", np.pad(words.data, (0, 8)), strides=1)

    def part(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        beyond = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        return mix64(
            mix64(eights[at] << beyond) + left.astype(np.uint64) * np.uint64(GOLDEN)
        )

    hashes = part(words.starts, lengths)
    long = np.flatnonzero(lengths > 8)
    more = (lengths[long] - 1) // 8
    owner = np.repeat(long, more)
    skipped = 8 * concat_ranges(np.ones_like(more), more)
    np.add.at(
        hashes, owner, part(words.starts[owner] + skipped, lengths[owner] - skipped)
    )
    return hashes


def hash_ranges(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """A 64-bit hash of each range of the hashes, the same wherever that sequence stands."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (GOLDEN, pow(GOLDEN, -1, 2**64))
    )
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=sums[1:])
    return mix64((sums[starts + sizes] - sums[starts]) * inverses[starts])


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut between rows to about ``SLICE_BYTES`` of their ``text`` column."""
    for batch in batches:
        for rows in iter_chunk_slices(get_text_buffers(batch["text"])[1], SLICE_BYTES):
            yield batch[rows]


def apply_in_slices(
    function: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    size: int = SLICE_BYTES,
) -> Column:
    """``function`` of the columns as Arrow arrays, cut to about ``size`` items of the first."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first = batch.field(0)
            is_list = pa.types.is_list(first.type)
            offsets = (
                sizes_to_offsets(list_sizes(first))
                if is_list
                else get_text_buffers(first)[1]
            )
            for rows in iter_chunk_slices(offsets, size):
                yield function(*batch[rows].flatten())

    fields = (column.alias(f"argument_{place}") for place, column in enumerate(columns))
    return arrow_udf(apply, result_type)(struct(*fields))
