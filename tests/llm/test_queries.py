"""Test the reports and corpus pipeline on sample tables, edge-case rows and empty tables."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import concat
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from chainwright.llm import queries
from chainwright.llm.piece_model import default_model_path
from chainwright.llm.quality_rules import STANDARD_RULES
from chainwright.sources.tables import read_table
from chainwright.sources.workspace import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    to_multiset,
    documents,
    ascii_lower,
    run_reference_sql,
    add_colliding_columns,
    words_of,
)
from tests.llm.test_quality_rules import compute_expected_metrics

REPORTS = (
    queries.url_verdicts,
    queries.substring_dedup,
    queries.embedding_near_dedup,
    queries.minhash_near_dedup,
    queries.source_mix,
    queries.sentencepiece_round_trip,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.line_dedup,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "embeddings", "labels", "pages"):
        read_table(spark, sample_dir, table).limit(0).write.parquet(
            f"{corpus_dir}/{table}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "name", ["substring_dedup", "minhash_near_dedup", "line_dedup"]
)
def test_report_matches_reference_sql(spark, sample_dir, name):
    expected = run_reference_sql(
        name, documents=read_table(spark, sample_dir, "documents")
    )
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


@pytest.mark.parametrize("report", REPORTS)
def test_report_returns_no_rows_for_empty_tables(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []


def test_language_model_training_excludes_held_out_fold(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    train_rows = [row for row in rows if not row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert {row.held_out for row in rows if row.n_known < row.n_tokens} == {True}


def test_each_stage_processes_full_output_of_previous_stage(spark, sample_dir):
    sample_df = read_table(spark, sample_dir, "documents")
    docs = add_colliding_columns(
        sample_df.unionByName(documents(spark), True), "kept", "size", "n_lines"
    )
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert [df.dtypes for df in stage_dfs[1:-1]] == [docs.dtypes] * 4
    assert (
        stage_dfs[-2].filter(concat("kept", "size", "n_lines") != "mine" * 3).isEmpty()
    )
    raw, filtered, cleaned, deduplicated, mixed, encoded = (
        df.toArrow().to_pylist() for df in stage_dfs
    )

    row_metrics = ((row, compute_expected_metrics(row["text"])) for row in raw)
    passing = [
        row
        for row, m in row_metrics
        if not any(rule.fails(m) for rule in STANDARD_RULES)
    ]
    assert to_multiset(filtered, *docs.columns) == to_multiset(
        passing, *docs.columns
    ) and len(filtered) < len(raw)

    line_keys = [
        {line: ascii_lower(line).strip() for line in row["text"].split("\n")}
        for row in filtered
    ]
    doc_freqs = Counter(key for keys in line_keys for key in set(keys.values()) - {""})
    expected_texts = (
        "\n".join(
            line for line in row["text"].split("\n") if doc_freqs[keys[line]] < 10
        )
        for row, keys in zip(filtered, line_keys)
    )
    assert Counter(row["text"] for row in cleaned) == Counter(
        filter(words_of, expected_texts)
    )
    assert all(row["n_chars"] == len(row["text"]) for row in cleaned)

    assert to_multiset(deduplicated, *docs.columns) < to_multiset(
        cleaned, *docs.columns
    )
    assert (
        len(deduplicated)
        == count_near_duplicate_clusters(cleaned)
        == count_near_duplicate_clusters(deduplicated)
    )

    assert max(to_multiset(mixed, "doc_id", "text").values()) == 2
    words_before, words_after = (
        sum(len(words_of(row["text"])) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert words_after / words_before == pytest.approx(1.5, abs=0.1)

    reference_tokenizer = SentencePieceProcessor(model_file=default_model_path())
    assert Counter((row["doc_id"], *row["ids"]) for row in encoded) == Counter(
        (row["doc_id"], *reference_tokenizer.encode(row["text"])) for row in mixed
    )
    assert all(row["round_trip"] for row in encoded)


def count_near_duplicate_clusters(rows: list[dict]) -> int:
    """Count connected components, linking rows with five-word shingle Jaccard similarity >= 0.8."""
    clusters = []
    for words in (words_of(ascii_lower(row["text"])) for row in rows):
        shingles = {
            " ".join(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
        is_linked = [
            any(
                shingles
                and 9 * len(shingles & other) >= 4 * (len(shingles) + len(other))
                for other in cluster
            )
            for cluster in clusters
        ]
        merged = [
            shingles,
            *(
                s
                for cluster, linked in zip(clusters, is_linked)
                if linked
                for s in cluster
            ),
        ]
        clusters = [
            merged,
            *(cluster for cluster, linked in zip(clusters, is_linked) if not linked),
        ]
    return len(clusters)
