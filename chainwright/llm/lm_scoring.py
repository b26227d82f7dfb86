"""Language model scoring with prediction by partial matching (PPM) and a unigram baseline.

Both models are stored as tables in the shared directory and grow with the corpus. Both lowercase
ASCII letters. Training counts every row, including duplicates. Null or empty text consists of only
the end-of-text token.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, log10

from chainwright.llm.arrays import find_words, hash_words
from chainwright.llm.byte_grams import (
    ALPHABET,
    BackoffModel,
    explode_suffixes,
    extract_byte_ngrams,
    escape_key,
    validate_order,
)
from chainwright.llm.counts import MAX_BROADCAST_KEYS, count_keys, sum_lookup_values
from chainwright.llm.documents import DOC_KEY, left_join_lookup, text_or_empty
from chainwright.llm.scratch import working_tables
from chainwright.sources.workspace import materialize

# Key of the end-of-text token appended to every text.
END_TOKEN = 0


class WordModel(NamedTuple):
    """Smoothed unigram language model.

    ``table`` holds each token's ``count`` and log10 probability (``value``). ``train_tokens`` is
    the total token count, and ``unseen_value`` is the log10 probability of an out-of-vocabulary
    (OOV) token.
    """

    table: DataFrame
    train_tokens: int
    unseen_value: float


def train_ppm(docs: DataFrame, order: int = 4) -> BackoffModel:
    """Train a PPM model on contexts of up to ``order`` bytes, with method C escapes and exclusion.

    A context with d distinct symbols and n total occurrences has escape probability d / (n + d).
    The shorter context then excludes the counts of those d symbols, and escapes with probability 1
    if none remain. The root backs off to a uniform distribution over unseen symbols. Exclusions
    depend only on the context being escaped, so they are included in that context's escape weight.
    """
    validate_order(order)
    texts = docs.select(text_or_empty().alias("text"))
    ngram_counts = count_keys(texts, lambda batch: _ppm_keys(order, batch["text"])[0])
    edges = ngram_counts.select("count", explode_suffixes(order)).groupBy(
        "key", "shorter"
    )
    edges = edges.agg(F.sum("count").alias("count")).withColumn(
        "context", escape_key(col("key"))
    )
    context_window = Window.partitionBy("context")
    with working_tables(docs.sparkSession) as store:
        trie = store(
            edges.withColumn("mass", F.sum(col("count") + 1).over(context_window))
        )
        lower_order = trie.select("key", "count", "mass").toDF(
            "shorter", "excluded", "shorter_mass"
        )
        contexts = trie.join(lower_order, "shorter", "left").groupBy("context")
        n_symbols = count("*")
        mass = F.max("mass")
        shorter_mass = F.max("shorter_mass")
        uniform_prob = 1 / greatest(ALPHABET - n_symbols, lit(1))
        exclusion_factor = coalesce(
            shorter_mass / (shorter_mass - F.sum("excluded")), uniform_prob
        )
        escapes = contexts.agg(n_symbols, log10(n_symbols / mass * exclusion_factor))
        log_probs = trie.select(
            "key", "count", log10(trie["count"] / trie.mass).alias("value")
        )
        if trie.isEmpty():
            escapes = docs.sparkSession.range(1).select(
                "id", lit(1), -log10(lit(ALPHABET))
            )
        return BackoffModel(materialize(log_probs.union(escapes)), order)


def compute_ppm_scores(
    docs: DataFrame, model: BackoffModel, head_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the log10 probability (``score``) and ``bits_per_byte`` for each document key.

    The end-of-text token counts as one byte. ``head_keys`` limits the broadcast size and does not
    affect the result.
    """
    totals = model.totals(docs, partial(_ppm_keys, model.order), head_keys)
    bits_per_byte = -totals.total / math.log10(2) / totals.n_keys
    return totals.select(
        *DOC_KEY, totals.total.alias("score"), bits_per_byte.alias("bits_per_byte")
    )


def train_word_model(docs: DataFrame, smoothing: float = 0.5) -> WordModel:
    """Train a unigram model over words and end-of-text tokens, with additive smoothing.

    ``smoothing`` is added to the count of every token, including one shared OOV token.
    """
    texts = docs.select(text_or_empty().alias("text"))
    with working_tables(docs.sparkSession):
        counts = materialize(
            count_keys(texts, lambda batch: _word_keys(batch["text"])[0])
        )
    n_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    smoothed_total = n_tokens + smoothing * (vocab_size + 1)
    log_probs = counts.withColumn(
        "value", log10((col("count") + smoothing) / smoothed_total)
    )
    return WordModel(log_probs, n_tokens, math.log10(smoothing / smoothed_total))


def compute_word_scores(
    docs: DataFrame, model: WordModel, head_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return unigram scores for each document key.

    The output has ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score`` (the log10
    probability).
    """

    def with_oov_log_prob(df: DataFrame) -> DataFrame:
        return df.withColumn("value", lit(model.unseen_value))

    totals = sum_lookup_values(
        docs, _word_keys, model.table, with_oov_log_prob, head_keys
    )
    return totals.withColumnsRenamed({"n_keys": "n_tokens", "total": "base_score"})


def score_documents(
    docs: DataFrame,
    ppm_model: BackoffModel,
    baseline: WordModel | None = None,
    head_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Add the columns from ``compute_ppm_scores`` and, given a baseline, ``compute_word_scores``."""
    scores = compute_ppm_scores(docs, ppm_model, head_keys)
    if baseline is not None:
        scores = scores.join(compute_word_scores(docs, baseline, head_keys), DOC_KEY)
    return left_join_lookup(docs, scores)


def _ppm_keys(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return extract_byte_ngrams(pc.ascii_lower(texts), order)


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(pc.ascii_lower(texts))
    keys = np.insert(hash_words(words).view(np.int64), words.offsets[1:], END_TOKEN)
    return keys, words.offsets + np.arange(len(words.offsets))
