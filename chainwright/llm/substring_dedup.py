"""Substring deduplication: find and remove long repeated passages using recompression symbols."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, collect_set, lit, struct

from chainwright.llm.arrays import (
    WordSpans,
    apply_in_slices,
    to_binary_array,
    to_list_array,
    run_start_mask,
    range_coverage_mask,
    find_words,
    hash_ranges,
    hash_words,
    list_sizes,
    sizes_to_offsets,
    concat_ranges,
    get_text_buffers,
    slice_text_batches,
)
from chainwright.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    left_join_lookup,
    select_keyed_texts,
    text_or_empty,
    temp_column_name,
)
from chainwright.llm.recompression import choose_anchors
from chainwright.llm.scratch import prepare_for_skew_join, working_tables
from chainwright.sources.workspace import materialize, staged

# A segment is ``count`` consecutive windows starting at word ``first``, with its anchor and hash.
SEGMENT_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, symbol long, fingerprint long, first int, count int"
)

RESULT_TYPES = {
    "n_words": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<start: int, end: int>>",
    "kept_text": "string",
}


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove every word covered by a ``width``-word window that also occurs at another position.

    All occurrences are removed, including those within one document, and duplicates are detected on
    the original input. Adds ``n_words``, ``n_removed``, ``removed_spans`` (half-open ranges of
    zero-based word indices) and ``kept_text``, with whitespace preserved. Texts shorter than
    ``width`` words are unchanged, and null texts become empty. Windows in duplicate rows count as
    duplicates of each other.

    Consecutive windows with the same anchor symbol form a segment, and only segments are shuffled.
    If a symbol anchors a single segment, its windows are unique. If all its segments are identical,
    they are duplicates. Only the remaining segments are compared window by window. Word sequences
    are considered equal when both their 64-bit symbol and their 64-bit fingerprint match.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    texts = select_keyed_texts(docs)
    with working_tables(docs.sparkSession) as checkpoint:
        with staged(
            texts.mapInArrow(partial(_iter_segments, width), SEGMENT_SCHEMA)
        ) as segments:
            candidates = checkpoint(
                segments.join(_find_shared_symbols(segments), "symbol")
            )
        windows = checkpoint(
            _extract_variant_windows(
                texts, checkpoint(_deduplicate_variants(candidates)), width
            )
        )
        unique_by_doc = _collect_by_document(_find_unique_windows(windows), "unique")
        matches = materialize(
            _collect_by_document(candidates, "suspect").join(
                unique_by_doc, DOC_KEY, "left"
            )
        )

    matches_col = temp_column_name()
    result_col = temp_column_name()
    dedup_result = apply_in_slices(
        partial(_remove_spans, width),
        ", ".join(map(" ".join, RESULT_TYPES.items())),
        text_or_empty(),
        col(matches_col).suspect,
        col(matches_col).unique,
    )
    return (
        left_join_lookup(
            docs,
            matches.select(*DOC_KEY, struct("suspect", "unique").alias(matches_col)),
        )
        .withColumn(result_col, dedup_result)
        .withColumns({name: col(result_col)[name] for name in RESULT_TYPES})
        .drop(matches_col, result_col)
    )


def _find_shared_symbols(segments: DataFrame) -> DataFrame:
    """Return symbols anchoring multiple segments, flagged ``contested`` if the fingerprints differ."""
    has_variants = F.min("fingerprint") != F.max("fingerprint")
    symbols = segments.groupBy("symbol").agg(
        F.count("*").alias("n"), has_variants.alias("contested")
    )
    return prepare_for_skew_join(symbols.filter("n > 1").drop("n"))


def _deduplicate_variants(candidates: DataFrame) -> DataFrame:
    """Keep one arbitrary copy of each ``contested`` segment.

    A retried task may pick a different copy, so the result must be checkpointed.
    """
    grouped = candidates.filter("contested").groupBy("symbol", "fingerprint")
    return grouped.agg(
        F.count("*").alias("copies"), *_first_aggregates(*DOC_KEY, "first", "count")
    )


def _extract_variant_windows(
    texts: DataFrame, variants: DataFrame, width: int
) -> DataFrame:
    """Expand the variants into windows, flagging those whose segment has duplicates."""
    segment = struct("symbol", "first", "count", (col("copies") > 1).alias("is_copied"))
    variant_docs = texts.join(
        variants.groupBy(*DOC_KEY).agg(collect_list(segment).alias("wanted")), DOC_KEY
    )
    schema = (
        f"{DOC_KEY_SCHEMA}, symbol long, fingerprint long, first int, is_copied boolean"
    )
    return variant_docs.mapInArrow(partial(_iter_windows, width), schema)


def _find_unique_windows(windows: DataFrame) -> DataFrame:
    is_unique = (F.count("*") == 1) & ~bool_or("is_copied")
    distinct_windows = windows.groupBy("symbol", "fingerprint").agg(
        is_unique.alias("is_unique"), *_first_aggregates(*DOC_KEY, "first")
    )
    return distinct_windows.filter("is_unique").withColumn("count", lit(1))


def _first_aggregates(*columns: str) -> list:
    return [F.first(name).alias(name) for name in columns]


def _collect_by_document(segments: DataFrame, output_col: str) -> DataFrame:
    return segments.groupBy(*DOC_KEY).agg(
        collect_set(struct("first", "count")).alias(output_col)
    )


def _iter_segments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = find_words(batch["text"])
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - width + 1, 0)
        )
        if not len(window_starts):
            continue
        word_hashes = hash_words(words)
        anchors, symbol_hashes = choose_anchors(word_hashes, width)
        run_starts = np.flatnonzero(run_start_mask(anchors[window_starts]))
        first = window_starts[run_starts]
        count = np.diff(run_starts, append=len(window_starts))
        doc_idx = np.searchsorted(words.offsets, first, "right") - 1
        columns = {
            "symbol": symbol_hashes[anchors[first]].view(np.int64),
            "fingerprint": hash_ranges(word_hashes, first, count + width - 1).view(
                np.int64
            ),
            "first": (first - words.offsets[doc_idx]).astype(np.int32),
            "count": count.astype(np.int32),
        }
        yield pa.record_batch(
            {name: batch[name].take(doc_idx) for name in DOC_KEY} | columns
        )


def _iter_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = find_words(batch["text"])
        segments = batch["wanted"].flatten()
        first, count = _locate_segments(words, batch["wanted"])
        window_starts = concat_ranges(first, count)
        segment_idx = np.repeat(np.arange(len(count)), count)
        doc_idx = np.searchsorted(words.offsets, window_starts, "right") - 1
        columns = {
            "symbol": segments.field("symbol").take(segment_idx),
            "fingerprint": hash_ranges(hash_words(words), window_starts, width).view(
                np.int64
            ),
            "first": (window_starts - words.offsets[doc_idx]).astype(np.int32),
            "is_copied": segments.field("is_copied").take(segment_idx),
        }
        yield pa.record_batch(
            {name: batch[name].take(doc_idx) for name in DOC_KEY} | columns
        )


def _locate_segments(
    words: WordSpans, segments: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's starting word index within the batch and its window count."""
    first, count = (
        segments.flatten().field(name).to_numpy() for name in ("first", "count")
    )
    return np.repeat(words.offsets[:-1], list_sizes(segments)) + first, count


def _remove_spans(
    width: int, texts: pa.Array, suspect: pa.Array, unique: pa.Array
) -> pa.Array:
    words = find_words(texts)
    first, count = _locate_segments(words, suspect)
    is_duplicate = range_coverage_mask(len(words.starts), first, first + count)
    is_duplicate[_locate_segments(words, unique)[0]] = False
    duplicate_starts = np.flatnonzero(is_duplicate)
    is_removed = np.pad(
        range_coverage_mask(
            len(words.starts), duplicate_starts, duplicate_starts + width
        ),
        1,
    )

    inside_span = is_removed[1:] & is_removed[:-1]
    inside_span[words.offsets] = False
    starts = np.flatnonzero(is_removed[1:] & ~inside_span)
    ends = np.flatnonzero(is_removed[:-1] & ~inside_span)
    span_offsets = np.searchsorted(starts, words.offsets)
    doc_starts = np.repeat(words.offsets[:-1], np.diff(span_offsets))
    spans = [(bounds - doc_starts).astype(np.int32) for bounds in (starts, ends)]

    removed_sizes = words.ends[ends - 1] - words.starts[starts]
    output_bytes = np.delete(
        words.data, concat_ranges(words.starts[starts], removed_sizes)
    )
    output_offsets = (
        get_text_buffers(texts)[1] - sizes_to_offsets(removed_sizes)[span_offsets]
    )
    results = [
        np.diff(words.offsets),
        np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
        to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
        ),
        to_binary_array(output_bytes, output_offsets)
        .cast(pa.binary())
        .view(pa.string()),
    ]
    return pa.StructArray.from_arrays(results, list(RESULT_TYPES))
