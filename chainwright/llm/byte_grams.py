"""Byte n-grams packed into 64-bit keys, and backoff models over them.

A key uses nine bits per symbol, with the predicted symbol in the lowest bits and the oldest in the
highest. Symbols are nonzero, so masking off the oldest gives a shorter n-gram and the keys form a
trie. A model is a table of ``key``, ``count`` and ``value``. For an n-gram, the value is the
log-probability of its last symbol. For a context followed by the escape symbol 0, it is the log
backoff weight applied when an unseen symbol falls back to the next shorter context.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from chainwright.llm.arrays import concat_ranges, get_text_buffers
from chainwright.llm.counts import MAX_BROADCAST_KEYS, KeyExtractor, sum_lookup_values
from chainwright.llm.scratch import prepare_for_skew_join

BITS_PER_SYMBOL = 9
MAX_ORDER = 5

# Bytes map to symbols 1 to 256. The boundary symbol pads the start of a text and marks its end.
BOUNDARY = ALPHABET = 257


class BackoffModel(NamedTuple):
    """An n-gram backoff model: its lookup table and maximum context length."""

    table: DataFrame
    order: int

    def totals(
        self,
        docs: DataFrame,
        extract_keys: KeyExtractor,
        max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    ) -> DataFrame:
        """Return the symbol count ``n_keys`` and log-probability ``total`` per document key."""
        is_highest_order = col("key") >= 1 << BITS_PER_SYMBOL * self.order
        ngrams = self.table.filter(
            is_highest_order & (ngram_suffix(col("key"), 1) != 0)
        )
        return sum_lookup_values(
            docs, extract_keys, ngrams, self._back_off, max_broadcast_keys
        )

    def _back_off(self, df: DataFrame) -> DataFrame:
        """Add ``value``: the longest known suffix's log-probability plus log backoff weights."""
        ngram = col("key")
        suffixes = [ngram_suffix(ngram, size) for size in range(self.order + 1, 0, -1)]
        backoff_path = array(
            *(key for suffix in suffixes for key in (suffix, escape_key(suffix)))
        )
        ngrams = df.select("key").distinct()
        probes = ngrams.select("key", posexplode(backoff_path).alias("step", "probe"))
        matched = probes.join(self.table.select(ngram.alias("probe"), "value"), "probe")
        paths = matched.groupBy("key").agg(
            sort_array(collect_list(struct("step", "value"))).alias("steps"),
            F.min(when(col("step") % 2 == 0, col("step"))).alias("hit"),
        )
        applied_steps = F.filter(
            "steps", lambda entry: paths.hit.isNull() | (entry.step <= paths.hit)
        )
        log_prob = aggregate(
            applied_steps, lit(0.0), lambda acc, entry: acc + entry.value
        )
        log_probs = prepare_for_skew_join(paths.select("key", log_prob.alias("value")))
        return df.join(log_probs, "key", "left").fillna(0, "value")


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram keys and per-text offsets.

    Each byte and end-of-text marker gets one key, with the preceding ``order`` symbols as context.
    """
    data, offsets = get_text_buffers(texts)
    symbols = np.insert(
        data.astype(np.uint16) + 1, np.repeat(offsets, order + 1), BOUNDARY
    )
    keys = np.zeros(len(symbols) - order, np.int64)
    for position in range(order + 1):
        keys <<= BITS_PER_SYMBOL
        keys |= symbols[position : position + len(keys)]
    row_idx = np.arange(len(offsets))
    padding_starts = offsets[1:] + row_idx[:-1] * (order + 1) + 1
    return (
        np.delete(
            keys[1:], concat_ranges(padding_starts, np.full_like(padding_starts, order))
        ),
        offsets + row_idx,
    )


def validate_order(order: int) -> None:
    """Raise ``ValueError`` unless a context of length ``order`` fits in a key."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")


def ngram_suffix(key: Column, size: int) -> Column:
    """Return the key of the n-gram's last ``size`` symbols."""
    return key.bitwiseAND((1 << BITS_PER_SYMBOL * size) - 1)


def escape_key(key: Column) -> Column:
    """Replace the last symbol with the escape symbol. The result also identifies the context."""
    return key - ngram_suffix(key, 1)


def explode_suffixes(order: int) -> Column:
    """Explode ``key`` into one row per suffix, with its ``key`` and next ``shorter`` key or 0."""
    key = col("key")
    pairs = (
        struct(
            ngram_suffix(key, size + 1).alias("key"),
            ngram_suffix(key, size).alias("shorter"),
        )
        for size in range(order + 1)
    )
    return inline(array(*pairs))
