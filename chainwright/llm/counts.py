"""Count keys extracted from texts (words, byte n-grams) and sum their lookup values per text."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, floor, lit, log2

from chainwright.llm.arrays import (
    apply_in_slices,
    to_list_array,
    run_start_mask,
    slice_text_batches,
)
from chainwright.llm.documents import DOC_KEY, select_keyed_texts
from chainwright.llm.scratch import working_tables
from chainwright.sources.workspace import materialize

# Approximate limit on the keys a task buffers in memory during partial aggregation.
MAX_PENDING_KEYS = 2**21

# Maximum number of a lookup table's most frequent keys to broadcast, at 16 bytes each.
MAX_BROADCAST_KEYS = 2**20

# Maps texts to a flat array of 64-bit keys and per-text offsets. Each text needs at least one key.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_keys(
    df: DataFrame, keys_in: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Count each ``key`` that ``keys_in`` extracts from ``df``, which needs a ``text`` column."""
    partial_counts = df.mapInArrow(
        partial(_count_partition_keys, keys_in), "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_lookup_values(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    lookup_df: DataFrame,
    score_unseen: Callable[[DataFrame], DataFrame],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Sum lookup values per document key, returning ``n_keys``, ``n_known`` and ``total``.

    ``lookup_df`` has ``key``, ``count`` and ``value`` columns and can be any size. Its most
    frequent keys are broadcast to avoid shuffling texts and hot keys; the rest are joined.
    ``score_unseen`` adds a ``value`` to rows whose ``key`` is missing from ``lookup_df``.
    """
    spark = docs.sparkSession
    top_keys_broadcast = spark.sparkContext.broadcast(
        _collect_top_keys(lookup_df, max_broadcast_keys)
    )
    lookup_result = apply_in_slices(
        _BroadcastLookup(top_keys_broadcast, extract_keys),
        "n_keys long, total double, rare array<long>",
        col("text"),
    )
    with working_tables(spark) as store:
        partial_sums = (
            select_keyed_texts(docs)
            .withColumn("sums", lookup_result)
            .select(*DOC_KEY, "sums.*")
        )
        partial_sums = store(partial_sums.dropDuplicates(DOC_KEY))
        top_keys_broadcast.destroy()
        rare_keys = partial_sums.select(*DOC_KEY, explode("rare").alias("key"))
        rare_keys = store(
            rare_keys.join(lookup_df.select("key", "value"), "key", "left")
        )
        matched = rare_keys.filter("value IS NOT NULL").withColumn(
            "is_unseen", lit(False)
        )
        unmatched = score_unseen(rare_keys.filter("value IS NULL").drop("value"))
        rare_sums = (
            matched.unionByName(unmatched.withColumn("is_unseen", lit(True)))
            .groupBy(*DOC_KEY)
            .agg(F.sum("value").alias("rest"), count_if("is_unseen").alias("n_unseen"))
        )
        joined = partial_sums.join(rare_sums, DOC_KEY, "left").fillna(0)
        output_exprs = "n_keys", "n_keys - n_unseen AS n_known", "total + rest AS total"
        return materialize(joined.selectExpr(*DOC_KEY, *output_exprs))


def _collect_top_keys(lookup_df: DataFrame, max_keys: int) -> list[np.ndarray]:
    """Collect up to ``max_keys`` most frequent keys and values, in whole log2(count) buckets."""
    count_bucket = floor(log2("count"))
    min_bucket, capacity = float("inf"), max_keys
    for bucket, n_keys in sorted(
        lookup_df.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if n_keys > capacity:
            break
        min_bucket, capacity = bucket, capacity - n_keys
    top_keys = (
        lookup_df.filter(count_bucket >= min_bucket).select("key", "value").toArrow()
    )
    return [column.to_numpy() for column in top_keys.columns]


class _BroadcastLookup:
    """Sum the broadcast values for each text and list the keys missing from the broadcast."""

    def __init__(self, top_keys_broadcast: Broadcast, extract_keys: KeyExtractor):
        self.head = top_keys_broadcast
        self.keys_of = extract_keys
        self.index = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.index is None:
            self.index, self.values = pd.Index(self.head.value[0]), np.append(
                self.head.value[1], 0
            )
        keys, offsets = self.keys_of(texts)
        lookup_idx = self.index.get_indexer(keys)
        rare_idx = np.flatnonzero(lookup_idx < 0)
        columns = [
            np.diff(offsets),
            np.add.reduceat(self.values[lookup_idx], offsets[:-1]),
            to_list_array(keys[rare_idx], np.searchsorted(rare_idx, offsets)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_keys", "total", "rare"])


def _count_partition_keys(
    keys_in: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in slice_text_batches(batches):
        pending.append(np.unique(keys_in(batch), return_counts=True))
        if sum(len(keys) for keys, _ in pending) > MAX_PENDING_KEYS:
            pending = [_merge_counts(pending)]
            if len(pending[0][0]) > MAX_PENDING_KEYS // 2:
                yield pa.record_batch(pending.pop(), ["key", "count"])
    if pending:
        yield pa.record_batch(_merge_counts(pending), ["key", "count"])


def _merge_counts(partial_counts: list) -> list[np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return [keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)]
