"""Toxicity scoring from the log-likelihood ratio of toxic and non-toxic Kneser-Ney models.

The models use byte n-grams within words, so they generalize to other inflections and to any
script. At every backoff level, both models use the same pooled count for an n-gram unless it is
significantly overrepresented in toxic texts. Rare expressions are therefore scored by their
lower-order n-grams, and topic and language, which vary far more than toxicity, cancel out.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    log,
    median,
    pmod,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chainwright.llm.arrays import (
    apply_in_slices,
    to_binary_array,
    to_list_array,
    mix64,
    concat_ranges,
    get_text_buffers,
)
from chainwright.llm.byte_grams import (
    ALPHABET,
    BITS_PER_SYMBOL,
    BOUNDARY,
    BackoffModel,
    explode_suffixes,
    extract_byte_ngrams,
    escape_key,
    validate_order,
)
from chainwright.llm.calibration import Calibration, calibrate
from chainwright.llm.counts import count_keys
from chainwright.llm.documents import DOC_KEY, left_join_lookup, select_keyed_texts
from chainwright.llm.minhash import MinHash
from chainwright.llm.scratch import Materializer, working_tables
from chainwright.sources.workspace import materialize

CLASSES = "toxic", "ordinary"

DISCOUNT = 0.75

# An n-gram is typical of toxic texts if its toxic to non-toxic rate ratio and its likelihood-ratio
# statistic exceed these thresholds. About 1 in 10,000 n-grams reaches this statistic by chance.
TYPICAL_RATIO = 4
TYPICAL_STATISTIC = 15

# One fold is held out from a preliminary pair of models and used to calibrate their margins.
CALIBRATION_FOLDS = 5

# Margin, in nats per byte, at which calibration starts to compress values.
MARGIN_SCALE = 0.002

# Before calibration, each text is padded with this many bytes (about ten words) of non-toxic text,
# so that one unusual spelling does not flag a very short text as toxic.
PADDING_BYTES = 60

# Examples that share any of these few MinHash values are treated as duplicates.
DEDUP_MINHASH = MinHash(shingle_words=5, bands=4, band_rows=1)

# Maps every non-alphanumeric ASCII character to a space.
BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)
SPACE = ord(" ") + 1


class ToxicityModel(NamedTuple):
    """Log-ratios in backoff form, the median non-toxic margin, and the calibration curve."""

    contrast: BackoffModel
    usual_margin: float
    calibration: Calibration


def train_toxicity(
    docs: DataFrame, labels: DataFrame, order: int = 5, max_examples: int = 50_000
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash. An id with both labels is treated as
    toxic, and null ids and labels are ignored. Exact and near duplicates are removed, because a
    heavily duplicated toxic text would bias all its words. Without usable examples, every text
    scores 0.5.
    """
    validate_order(order)
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("is_toxic")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    with working_tables(docs.sparkSession) as checkpoint:
        labelled = select_keyed_texts(docs, "doc_id").join(
            broadcast(checkpoint(sampled_labels)), "doc_id"
        )
        deduped_keys = checkpoint(_deduplicate_examples(labelled))
        examples = checkpoint(
            labelled.join(broadcast(deduped_keys), DOC_KEY).dropDuplicates(DOC_KEY)
        )
        initial_model = BackoffModel(
            checkpoint(
                _compute_log_ratios(examples.filter(~is_holdout), order, checkpoint)
            ),
            order,
        )
        holdout = examples.filter(is_holdout)
        margins = checkpoint(
            _compute_margins(holdout, initial_model).join(
                holdout.select(*DOC_KEY, "is_toxic"), DOC_KEY
            )
        )
        baseline_margin = (
            margins.filter("NOT is_toxic").agg(median("margin")).first()[0] or 0.0
        )
        calibration = calibrate(
            margins, _excess_margin(baseline_margin), col("is_toxic"), MARGIN_SCALE
        )
        final_model = BackoffModel(
            materialize(_compute_log_ratios(examples, order, checkpoint)), order
        )
    return ToxicityModel(final_model, baseline_margin, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``margin``, ``score`` and ``predicted``, based only on each document's full text.

    The margin is the toxic minus the non-toxic log-likelihood, per byte. The score is the
    probability that the text is toxic, and ``predicted`` is 1 if it is at least ``threshold``,
    otherwise 0. Null and empty texts score like non-toxic ones.
    """
    score = model.calibration.probability(_excess_margin(model.usual_margin)).alias(
        "score"
    )
    scored = left_join_lookup(
        docs, _compute_margins(docs, model.contrast).select(*DOC_KEY, "margin", score)
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _compute_margins(docs: DataFrame, model: BackoffModel) -> DataFrame:
    totals = model.totals(docs, partial(_extract_ngrams, model.order))
    return totals.select(
        *DOC_KEY, "n_keys", (totals.total / totals.n_keys).alias("margin")
    )


def _excess_margin(baseline_margin: float) -> Column:
    return (
        (col("margin") - baseline_margin)
        * col("n_keys")
        / (col("n_keys") + PADDING_BYTES)
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return the keys of examples that rank first in all their MinHash buckets, one per id."""
    buckets = apply_in_slices(_compute_dedup_buckets, "array<long>", col("text"))
    members = examples.select(
        struct(*DOC_KEY).alias("key"), explode(buckets).alias("bucket")
    )
    min_keys = members.groupBy("bucket").agg(F.min("key").alias("key"))
    canonical_keys = (
        min_keys.groupBy("key").count().filter(col("count") == DEDUP_MINHASH.bands)
    )
    return (
        canonical_keys.select("key.*")
        .groupBy(DOC_KEY[0])
        .agg(F.min(DOC_KEY[1]).alias(DOC_KEY[1]))
    )


def _compute_log_ratios(
    examples: DataFrame, order: int, checkpoint: Materializer
) -> DataFrame:
    """Compute the log-ratios of the two interpolated models' probabilities and backoff weights.

    The empty word between two separators is excluded from training and has a log-ratio of 0.
    """
    ngrams = checkpoint(_count_ngrams(examples, order))
    class_totals = ngrams.filter("shorter = 0").agg(*map(F.sum, CLASSES)).first()
    if not all(class_totals):
        return ngrams.limit(0).select("key", "count", lit(0.0).alias("value"))

    context_window = Window.partitionBy(escape_key(col("key")))
    class_terms = {}
    for label, count in _class_counts(class_totals[0] / sum(class_totals)).items():
        total = F.sum(count).over(context_window)
        discount = least(count, lit(DISCOUNT))
        discounted_prob = coalesce(try_divide(count - discount, total), lit(0.0))
        backoff_weight = coalesce(
            try_divide(F.sum(discount).over(context_window), total), lit(1.0)
        )
        class_terms[label] = struct(
            discounted_prob.alias("own"), backoff_weight.alias("weight")
        )
    frequency = col(CLASSES[0]) + col(CLASSES[1])
    levels = checkpoint(
        ngrams.withColumns(class_terms | {"count": frequency}).drop("shorter")
    )

    def probability(label: str) -> Column:
        return aggregate(
            "levels",
            lit(1 / ALPHABET),
            lambda acc, level: level[label].own + level[label].weight * acc,
        )

    backoff_chains = (
        levels.select(col("key").alias("gram"), "count", explode_suffixes(order))
        .filter("key != shorter")
        .join(levels.drop("count"), "key")
        .groupBy("gram", "count")
        .agg(sort_array(collect_list(struct("key", *CLASSES))).alias("levels"))
    )
    toxic, non_toxic = CLASSES
    ngram_ratios = backoff_chains.select(
        "gram", "count", log(probability(toxic) / probability(non_toxic))
    )
    backoff_ratios = levels.groupBy(escape_key(col("key"))).agg(
        F.count("*"), F.max(log(col(toxic).weight / col(non_toxic).weight))
    )
    empty_word = examples.sparkSession.range(1).select(
        lit(_all_spaces_key(order)), lit(sum(class_totals)), "id"
    )
    return (
        ngram_ratios.union(backoff_ratios)
        .union(empty_word)
        .toDF("key", "count", "value")
    )


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Return n-grams of every order with their per-class frequencies and Kneser-Ney ``count``.

    Each word is counted once per text. Below the highest order, ``count`` is the continuation
    count: the number of distinct symbols that precede the n-gram in either class.
    """
    signed_key_counts = count_keys(
        examples.select("text", "is_toxic"), partial(_extract_labelled_ngrams, order)
    )
    toxic_count = when(col("key") < 0, col("count")).otherwise(0)
    top_order = signed_key_counts.select(
        F.abs("key"), toxic_count, col("count") - toxic_count
    ).toDF("key", *CLASSES)
    ngrams = top_order.select(*CLASSES, explode_suffixes(order)).groupBy(
        "key", "shorter"
    )
    ngrams = ngrams.agg(*(F.sum(label).alias(label) for label in CLASSES))
    continuations = ngrams.groupBy(col("shorter").alias("key")).count()
    count = coalesce("count", col(CLASSES[0]) + col(CLASSES[1]))
    return ngrams.join(continuations, "key", "left").withColumn("count", count)


def _class_counts(toxic_prior: float) -> dict[str, Column]:
    """Return the pooled count per class, scaled by lift (observed / expected) for toxic n-grams."""
    observed = [col(label) for label in CLASSES]
    priors = toxic_prior, 1 - toxic_prior
    lifts = [
        freq / ((observed[0] + observed[1]) * prior)
        for freq, prior in zip(observed, priors)
    ]
    g_statistic = 2 * sum(
        coalesce(freq * log(lift), lit(0)) for freq, lift in zip(observed, lifts)
    )
    is_typical = (g_statistic > TYPICAL_STATISTIC) & (
        lifts[0] > TYPICAL_RATIO * lifts[1]
    )
    scaled_counts = (
        col("count") * when(is_typical, lift).otherwise(1) for lift in lifts
    )
    return dict(zip(CLASSES, scaled_counts))


def _extract_ngrams(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Extract byte n-grams, masking text boundaries and bytes before the current word with spaces."""
    data, offsets = get_text_buffers(pc.utf8_lower(texts))
    keys, offsets = extract_byte_ngrams(
        to_binary_array(BYTE_NORMALIZATION_TABLE[data], offsets), order
    )
    keys[offsets[1:] - 1] += SPACE - BOUNDARY
    starts, sizes = _word_ranges(keys)
    masks = (1 << BITS_PER_SYMBOL * np.arange(1, order + 2)) - 1
    word_masks = masks.take(concat_ranges(np.zeros_like(starts), sizes), mode="clip")
    return keys & word_masks | _all_spaces_key(order) & ~word_masks, offsets


def _all_spaces_key(order: int) -> int:
    return sum(SPACE << BITS_PER_SYMBOL * position for position in range(order + 1))


def _word_ranges(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and n-gram count, including its trailing space."""
    bounds = np.append(
        0, np.flatnonzero(keys & (1 << BITS_PER_SYMBOL) - 1 == SPACE) + 1
    )
    return bounds[:-1], np.diff(bounds)


def _extract_labelled_ngrams(order: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return the n-gram keys of each text's distinct words, negated for toxic texts."""
    keys, offsets = _extract_ngrams(order, batch["text"])
    starts, sizes = _word_ranges(keys)
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    word_hashes = np.add.reduceat(mix64(keys.view(np.uint64)), starts).view(np.int64)
    unique_idx = np.unique(word_hashes + doc_idx, return_index=True)[1]
    unique_idx = unique_idx[sizes[unique_idx] > 1]
    signs = np.where(batch["is_toxic"].to_numpy(zero_copy_only=False), -1, 1)[
        doc_idx[unique_idx]
    ]
    return keys[concat_ranges(starts[unique_idx], sizes[unique_idx])] * np.repeat(
        signs, sizes[unique_idx]
    )


def _compute_dedup_buckets(texts: pa.Array) -> pa.Array:
    buckets = DEDUP_MINHASH.buckets(
        DEDUP_MINHASH.signatures(*DEDUP_MINHASH.shingle_sets(texts))
    )
    return to_list_array(
        buckets.ravel(), np.arange(len(texts) + 1) * DEDUP_MINHASH.bands
    )
