"""Compact reports that run the corpus operators on full tables with production settings.

Each report takes a session and a directory with the tables ``documents`` (doc_id, text, source),
``labels`` (doc_id, toxic), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding, label).
"""

from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    trim,
)

from chainwright.llm.documents import WHITESPACE_CHARS
from chainwright.llm.embedding_dedup import cluster_embeddings
from chainwright.llm.line_dedup import with_line_dedup_results
from chainwright.llm.lm_scoring import score_documents, train_ppm, train_word_model
from chainwright.llm.minhash import MinHash
from chainwright.llm.mixing import assign_cyclic_weights, plan_copies
from chainwright.llm.near_dedup import cluster_near_duplicates
from chainwright.llm.pieces import PieceTokenizer
from chainwright.llm.quality_rules import BASE_RULES, evaluate_quality
from chainwright.llm.substring_dedup import remove_repeated_passages
from chainwright.llm.toxicity import score_toxicity, train_toxicity
from chainwright.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from chainwright.sources.tables import read_table

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Weights assigned to sources round-robin, and the upsampling limits for the mix.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_OPTIONS = {"total_ratio": 1.5, "max_repeats": 2}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using rules or models trained on their labels."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in repeated 35-word windows, and hash the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), width=35
    )
    space_separated = reduce(
        lambda text, char: replace(text, lit(char), lit(" ")),
        WHITESPACE_CHARS.replace(" ", ""),
        col("kept_text"),
    )
    normalized_text = trim(regexp_replace(space_separated, "  +", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", _digest(normalized_text))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vectors within each label, linking pairs with cosine similarity >= 0.93."""
    clusters = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs that share at least 85% of their three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    clusters = cluster_near_duplicates(docs, MinHash(shingle_words=3, percent=85))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of the sources."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_copies(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS)
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document and report whether its ids decode to the original text."""
    return tokenize(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality measures for each document and apply the standard rule cascade."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), report=report
    )
    base_failed = reduce(or_, (rule.fails(evaluated) for rule in BASE_RULES))
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with byte-level and word-count models trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=5)
    train_docs = docs.filter(~held_out)
    baseline = train_word_model(train_docs)
    return score_documents(docs, train_ppm(train_docs), baseline).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(baseline.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that appear in ten or more documents, and hash the text without them."""
    cleaned = with_line_dedup_results(
        read_table(spark, data_dir, "documents"), min_documents=10
    )
    return cleaned.select("doc_id", "n_lines", "n_dropped", _digest(col("kept_text")))


def tokenize(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``."""
    pieces = PieceTokenizer(docs.sparkSession, model_path).encode_checked(col("text"))
    encoded = docs.select("doc_id", pieces.alias("pieces"))
    return encoded.select(
        "doc_id", size("pieces.ids").cast("long").alias("n_tokens"), "pieces.*"
    )


def render_sql(name: str) -> str:
    """Return the DuckDB SQL for the named report, which expects a view for each table."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the document is in the given holdout fold. Always false for a null id."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _digest(text: Column) -> Column:
    return sha2(text, 256).alias("kept_sha256")
