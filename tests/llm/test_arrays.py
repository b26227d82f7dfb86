"""Test the array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chainwright.llm.arrays import (
    iter_chunk_slices,
    find_words,
    hash_ranges,
    hash_words,
    sizes_to_offsets,
)
from chainwright.llm.byte_grams import BITS_PER_SYMBOL, BOUNDARY, extract_byte_ngrams
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x0c\r\x00\x1cé😀", max_size=30), min_size=1
)
property_test = settings(deadline=None, database=None, derandomize=True)


@property_test
@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    texts += [
        "abcdefgh" * 3
        + " "
        + "abcdefgh" * 2
        + "abcdefgi 12345678abcdefgh abcdefgh12345678"
    ]
    words = find_words(pa.array(["skipped", *texts], pa.string())[1:])
    decoded = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    assert [decoded[a:b] for a, b in zip(words.offsets, words.offsets[1:])] == [
        *map(words_of, texts)
    ]
    hashes = hash_words(words).tolist()
    assert len(set(decoded)) == len(set(hashes)) == len(set(zip(decoded, hashes)))


def test_range_hashes_match_iff_ranges_match():
    values = np.random.default_rng(0).choice(np.array([3**39, 5**27], np.uint64), 500)
    starts = np.arange(480)
    sizes = np.arange(480) % 7 + 1
    ranges = [tuple(values[start : start + size]) for start, size in zip(starts, sizes)]
    hashes = hash_ranges(values, starts, sizes).tolist()
    assert len(set(ranges)) == len(set(hashes)) == len(set(zip(ranges, hashes)))


def test_chunk_slices_cover_all_items_without_splitting():
    offsets = sizes_to_offsets([0, 4, 50, 0, 3, 3, 0])
    assert list(iter_chunk_slices(offsets, 10)) == [
        slice(0, 3),
        slice(3, 6),
        slice(6, 7),
    ]
    assert list(iter_chunk_slices(sizes_to_offsets([]), 10)) == []


@property_test
@given(TEXTS, st.integers(0, 5))
def test_byte_ngrams_pad_and_terminate_each_text(texts, order):
    keys, offsets = extract_byte_ngrams(pa.array(texts, pa.string()), order)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        symbols = (
            [BOUNDARY] * order
            + [byte + 1 for byte in (text or "").encode()]
            + [BOUNDARY]
        )
        assert keys[start:end].tolist() == [
            sum(
                symbols[position - lag] << BITS_PER_SYMBOL * lag
                for lag in range(order + 1)
            )
            for position in range(order, len(symbols))
        ]
    assert len(keys) == offsets[-1]
