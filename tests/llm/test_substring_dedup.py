"""Test exact detection of repeated passages, regardless of the surrounding text."""

import hashlib

import numpy as np
import pytest

from chainwright.llm.arrays import mix64
from chainwright.llm.recompression import choose_anchors
from chainwright.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    to_multiset,
    documents,
    prose,
    run_reference_sql,
    add_colliding_columns,
    check_and_drop_colliding_columns,
    words_of,
)


@pytest.mark.parametrize("alphabet", [1, 2, 3, 10, 1000])
@pytest.mark.parametrize("width", [1, 2, 7, 35])
def test_identical_windows_get_matching_anchors_at_distinct_positions(alphabet, width):
    rng = np.random.default_rng(alphabet * width)
    runs = zip(rng.integers(alphabet, size=(4, 50)), rng.choice([1, 1, 1, 5], (4, 50)))
    passages = [np.repeat(*passage) for passage in runs]
    parts = [
        passages[n][a:b] for n, a, b in rng.integers((0, 0, 40), (4, 30, 120), (200, 3))
    ]
    word_hashes = mix64(np.concatenate(parts).astype(np.uint64) + 1)
    anchors, fingerprints = choose_anchors(word_hashes, width)
    windows = [
        word_hashes[start : start + width].tobytes() for start in range(len(anchors))
    ]
    assert (
        len(set(zip(windows, fingerprints[anchors])))
        == len(set(windows))
        < len(windows)
    )
    assert len(set(zip(windows, anchors))) == len(windows)


def test_anchor_density_is_low():
    anchors, _ = choose_anchors(mix64(np.arange(1, 20_000, dtype=np.uint64)), 35)
    assert len(set(anchors)) < 20_000 / 8


def test_passage_removal_matches_reference_sql(spark):
    passage = words_of(prose(1, 90))
    excerpts = [" ".join(passage[n : n + 33 + n % 5]) for n in range(50)]
    texts = [
        *(
            f"{prose(n, n)}\t{excerpt}\n{prose(-n, 9)}"
            for n, excerpt in enumerate(excerpts)
        ),
        f"{prose(60, 34)} one {prose(60, 34)}",
        f"{prose(61, 35)} one {prose(61, 35)}",
        f"{prose(62, 40)} One {prose(63, 20)}",
        f"{prose(62, 40)} one {prose(63, 20)}",
        *(f"w{count} " * count for count in (34, 35, 36, 100)),
        *("a b c " * count for count in (12, 13)),
        *(prose(seed, 3000, "01") for seed in (64, 65)),
        *[prose(66, 200)] * 30,
        prose(66, 200).replace("x ", "z ", 2),
    ]
    docs = documents(spark, texts)
    rows = check_and_drop_colliding_columns(
        remove_repeated_passages(add_colliding_columns(docs, "kept_text", "n_words"))
    )
    for row in rows:
        kept_words = words_of(row["kept_text"])
        removed_indices = {
            n
            for span in row["removed_spans"]
            for n in range(span["start"], span["end"])
        }
        assert kept_words == [
            word
            for n, word in enumerate(words_of(row["text"]))
            if n not in removed_indices
        ]
        assert removed_indices or row["kept_text"] == (row["text"] or "")
        row["kept_sha256"] = hashlib.sha256(" ".join(kept_words).encode()).hexdigest()
    expected = run_reference_sql("substring_dedup", documents=docs)
    assert to_multiset(rows, *expected.column_names) == to_multiset(
        expected, *expected.column_names
    )
