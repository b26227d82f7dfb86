"""Test MinHash clusters against an exact pairwise comparison of shingle sets."""

import random

import numpy as np
import pyarrow as pa

from chainwright.llm.minhash import MinHash
from chainwright.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    to_multiset,
    documents,
    prose,
    run_reference_sql,
    add_colliding_columns,
    check_and_drop_colliding_columns,
    words_of,
)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = words_of(text), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = MinHash(shingle_words=3, bands=200)
    text = prose(0, 600)
    shingles, offsets = minhash.shingle_sets(
        pa.array([text, apply_random_edits(text, 1, 40), ""])
    )
    a, b, empty = (set(part) for part in np.split(shingles, offsets[1:-1]))
    signature_a, signature_b, _ = minhash.signatures(shingles, offsets)
    assert not empty
    assert abs((signature_a == signature_b).mean() - len(a & b) / len(a | b)) < 0.05


def test_clusters_match_reference_sql_with_small_blocks(spark):
    edit_chain = [prose(1, 200)]
    for seed in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 4))
    distinct_words = [f"w{n}" for n in range(102)]
    texts = [
        *edit_chain,
        *(apply_random_edits(prose(2, 150), seed, 1 + seed % 4) for seed in range(90)),
        *(f"{prose(3, 80)} {prose(seed, 4 + seed % 9)}" for seed in range(100, 140)),
        *[prose(4, 50)] * 40,
        *(" ".join(distinct_words[:count]) for count in (102, 87)),
        *(" ".join(distinct_words[::-1][:count]) for count in (102, 86)),
        *("Two words", "two\nWORDS ", "two", "É b c", "é b c"),
    ]
    random.Random(0).shuffle(texts)
    docs = documents(spark, texts)
    minhash = MinHash(shingle_words=3, percent=85)
    clusters_df = cluster_near_duplicates(
        add_colliding_columns(docs, "kept"), minhash, block_documents=3
    )
    expected = run_reference_sql("minhash_near_dedup", documents=docs)
    columns = expected.column_names
    assert to_multiset(
        check_and_drop_colliding_columns(clusters_df), *columns
    ) == to_multiset(expected, *columns)


def test_keeps_exactly_one_row_per_cluster(spark):
    original = prose(1, 300)
    texts = [
        original,
        apply_random_edits(original, 1, 2),
        apply_random_edits(original, 2, 30),
        prose(9006, 70),
    ]
    deduplicated = check_and_drop_colliding_columns(
        drop_near_duplicates(add_colliding_columns(documents(spark, texts)))
    )
    expected_ids = [
        0,
        2,
        3,
        9001,
        9002,
        9003,
        9004,
        9005,
        None,
        None,
        9008,
        9009,
        9009,
        -9011,
        9012,
    ]
    assert to_multiset(deduplicated, "doc_id") == to_multiset(
        [{"doc_id": doc_id} for doc_id in expected_ids], "doc_id"
    )
