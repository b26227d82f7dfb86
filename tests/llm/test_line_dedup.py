"""Test common-line detection across batches, compactions and restarts."""

import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from chainwright.llm.line_dedup import LineIndex, hash_lines, with_line_dedup_results
from tests.helpers import get_physical_plan, crash_before_commit
from tests.llm.corpus import (
    assert_native_plan,
    to_multiset,
    documents,
    prose,
    run_reference_sql,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)


def test_line_dedup_matches_reference_sql(spark):
    texts = [
        *(f"{prose(n, 5)}\n{' ' * n}Ten {'Tt'[n % 2]}imes\r\n\n \n" for n in range(10)),
        *(f"nine times\n{prose(n, 6)}\nnine times" for n in range(9)),
        *(
            f"{'É' if n % 2 else 'é'}cole\n\u00a0ten times" + " x" * (n % 2)
            for n in range(12)
        ),
        *["all of it\nis common"] * 40,
    ]
    docs = documents(spark, texts)
    cleaned = with_line_dedup_results(
        add_colliding_columns(docs, "n_lines", "kept_text"), min_documents=10
    )
    assert_native_plan(cleaned)
    rows = check_and_drop_colliding_columns(cleaned)
    for row in rows:
        row["kept_sha256"] = hashlib.sha256(row["kept_text"].encode()).hexdigest()
    expected = run_reference_sql("line_dedup", documents=docs)
    assert to_multiset(rows, *expected.column_names) == to_multiset(
        expected, *expected.column_names
    )
    assert sum(row["n_dropped"] for row in rows) == 90


def test_runs_per_level_match_batch_count_digits_in_base_fan_in(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_documents=2, fan_in=3)
    runs = [index.live_runs(batch_count) for batch_count in (0, 2, 3, 8, 9, 13)]
    assert runs == [[], [1, 0], [2], [7, 6, 5, 2], [8], [12, 11, 8]]


def test_index_is_consistent_after_crashes_replays_and_restarts(spark, tmp_path):
    doc_counts = Counter()
    for batch_id, texts in enumerate(
        (["a\nb", "a"], ["a\nc\nc"], ["a\nb"], [], ["b\nc", "d"])
    ):
        index = LineIndex(
            spark, str(tmp_path), min_documents=3, fan_in=2, buckets=3 + batch_id
        )
        lines = hash_lines(documents(spark, texts, odd=False))
        if batch_id == 1:
            with crash_before_commit():
                index.add(lines, batch_id)
        index.add(lines, batch_id)
        index.add(lines, batch_id)
        doc_counts.update(line for text in texts for line in set(text.split()))
        expected_hashes = {
            hashlib.md5(line.encode()).digest()
            for line in doc_counts
            if doc_counts[line] >= 3
        }
        assert {bytes(row.hash) for row in index.common().collect()} == expected_hashes

    assert re.search(
        "SortMergeJoin.*LeftAnti", get_physical_plan(index.kept_lines(lines))
    )
    with pytest.raises(ValueError, match="batch 5 must come before"):
        index.add(lines, 6)


def test_bucketed_runs_merge_without_shuffle(spark, tmp_path):
    index_dir = tmp_path / "it's an index"
    tables_before = spark.catalog.listTables()
    index = LineIndex(spark, str(index_dir), min_documents=4, fan_in=3, buckets=5)
    for batch_id in range(5):
        texts = [f"line {n}" for n in range(20 * batch_id, 20 * batch_id + 100)]
        index.add(hash_lines(documents(spark, texts, odd=False)), batch_id)

    assert "Exchange" not in get_physical_plan(index.common())
    expected_hashes = [
        hashlib.md5(f"line {n}".encode()).digest() for n in range(60, 120)
    ]
    assert sorted(bytes(row.hash) for row in index.common().collect()) == sorted(
        expected_hashes
    )
    for run_dir in index_dir.glob("runs/*"):
        hashes_per_file = [
            pq.ParquetFile(path).read()["hash"].to_pylist()
            for path in run_dir.glob("*.parquet")
        ]
        assert len(hashes_per_file) == 5 and all(
            hashes == sorted(hashes) for hashes in hashes_per_file
        )
    assert spark.catalog.listTables() == tables_before
