"""SentencePiece encoding and decoding as column functions, without a shuffle."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8

from chainwright.llm.arrays import (
    apply_in_slices,
    to_binary_array,
    to_list_array,
    iter_chunk_slices,
    list_sizes,
    sizes_to_offsets,
    concat_ranges,
    get_text_buffers,
)
from chainwright.llm.piece_lattice import find_best_path
from chainwright.llm.piece_model import SPACE_MARK, default_model_path, load_model

# Words are deduplicated per BATCH_BYTES of text, then encoded in lattices of LATTICE_BYTES each.
BATCH_BYTES = 2**22
LATTICE_BYTES = 2**18

# Python's ``surrogateescape`` maps each invalid byte to a surrogate; replace those with U+FFFD.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


class PieceTokenizer:
    """Spark tokenizer that matches the SentencePiece library's output for a given model file.

    No BOS or EOS token is added, and their literal strings are treated as ordinary text. Null or
    empty text encodes to no ids, and null or empty id arrays decode to an empty string. Round trips
    are lossless, except that U+2581 decodes to a space and invalid UTF-8 bytes are replaced with
    U+FFFD.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        self._model = spark.sparkContext.broadcast(
            load_model(model_path or default_model_path())
        )

    def encode(self, text: Column) -> Column:
        """Encode text as an array of piece ids."""
        return self._apply(encode_texts, "array<int>", make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode ids to text. Control ids emit nothing; null and out-of-range ids decode as unknown."""
        return self._apply(decode_ids, "string", ids)

    def encode_checked(self, text: Column) -> Column:
        """Return a struct of ``ids`` and ``round_trip``, which is true if they decode to the text."""
        result_type = "ids array<int>, round_trip boolean"
        return self._apply(_encode_checked, result_type, make_valid_utf8(text))

    def _apply(self, function, result_type: str, column: Column) -> Column:
        model = self._model
        return apply_in_slices(
            lambda values: function(model.value, values),
            result_type,
            column,
            size=BATCH_BYTES,
        )


def encode_texts(model: dict, texts: pa.Array) -> pa.Array:
    """Encode each text as piece ids. Pieces never span words, so each distinct word is encoded once."""
    texts = pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ")
    prefixed = pc.utf8_replace_slice(texts, 0, 0, model["prefix"])
    data, offsets = get_text_buffers(pc.if_else(pc.equal(texts, ""), texts, prefixed))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1], is_word_start[offsets] = (data[1:] == 32) & (
        data[:-1] != 32
    ), True
    word_offsets = np.flatnonzero(is_word_start)
    words = to_binary_array(data, word_offsets).dictionary_encode()

    chunks = iter_chunk_slices(get_text_buffers(words.dictionary)[1], LATTICE_BYTES)
    encoded = [_encode_words(model, words.dictionary[chunk]) for chunk in chunks]
    ids = (
        pa.chunked_array(encoded, pa.list_(pa.int32()))
        .combine_chunks()
        .take(words.indices)
    )
    return to_list_array(
        ids.flatten(),
        sizes_to_offsets(list_sizes(ids))[np.searchsorted(word_offsets, offsets)],
    )


def decode_ids(model: dict, lists: pa.Array) -> pa.Array:
    """Decode each list of piece ids to text."""
    ids = lists.flatten().fill_null(-1).to_numpy()
    offsets = sizes_to_offsets(list_sizes(lists))
    ids = np.where((ids >= 0) & (ids < len(model["surfaces"])), ids, model["unknown"])
    data, piece_offsets = get_text_buffers(
        pa.array(model["surfaces"], pa.large_binary()).take(ids)
    )
    starts = piece_offsets[offsets[:-1]]
    ends = piece_offsets[offsets[1:]]
    non_empty = np.flatnonzero(starts < ends)
    leading_ids = ids[np.searchsorted(piece_offsets, starts[non_empty], "right") - 1]
    starts[non_empty] += model["is_spaced"][leading_ids] * len(model["prefix"])

    # Control ids emit no bytes, but the bytes on either side must not combine into one character.
    control_offsets = piece_offsets[:-1][np.diff(piece_offsets) == 0]
    spans = zip(
        starts,
        ends,
        np.searchsorted(control_offsets, starts),
        np.searchsorted(control_offsets, ends),
    )
    ranges_per_text = (
        pairwise([start, *control_offsets[first:last], end])
        for start, end, first, last in spans
    )
    texts = [
        "".join(_decode_utf8(data[a:b].tobytes()) for a, b in ranges)
        for ranges in ranges_per_text
    ]
    return pa.array(texts, pa.string())


def _encode_checked(model: dict, texts: pa.Array) -> pa.Array:
    ids = encode_texts(model, texts)
    round_trip = pc.equal(decode_ids(model, ids), texts.fill_null(""))
    return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])


def _encode_words(model: dict, words: pa.Array) -> pa.Array:
    """Encode each word as piece ids, using byte fallback for unknown characters."""
    data, byte_offsets = get_text_buffers(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_to_byte = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    offsets = np.searchsorted(char_to_byte, byte_offsets)
    starts, pieces = find_best_path(model, code_points, offsets)

    is_unknown = pieces == model["unknown"]
    counts = np.where(is_unknown, np.diff(char_to_byte)[starts], 1)
    ids = np.repeat(pieces, counts).astype(np.int32)
    fallback_bytes = data[
        concat_ranges(char_to_byte[starts[is_unknown]], counts[is_unknown])
    ]
    ids[ids == model["unknown"]] = model["byte_ids"][fallback_bytes]
    return to_list_array(
        ids, sizes_to_offsets(counts)[np.searchsorted(starts, offsets)]
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            INVALID_BYTE_REPLACEMENTS
        )
