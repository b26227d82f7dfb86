"""Load a SentencePiece model file into the arrays used for encoding and decoding."""

import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece escapes spaces with this character. It is converted back to a space on load.
SPACE_MARK = "▁"

NO_MERGE = np.iinfo(np.int32).max

PieceType = ModelProto.SentencePiece


def default_model_path() -> str:
    """Return the default model's path, using the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def load_model(path: str) -> dict:
    """Load a BPE or unigram model with byte fallback and no text normalization.

    The result contains only plain values and arrays, and its size is bounded by the vocabulary.
    """
    proto = ModelProto.FromString(Path(path).read_bytes())
    texts = [piece.piece.replace(SPACE_MARK, " ") for piece in proto.pieces]
    piece_types = np.array([piece.type for piece in proto.pieces])
    vocab = {
        texts[piece_id]: piece_id
        for piece_id in np.flatnonzero(piece_types == PieceType.NORMAL).tolist()
    }
    _validate_model(proto, piece_types, vocab)

    surfaces = [
        text.encode() if piece_type == PieceType.NORMAL else b""
        for text, piece_type in zip(texts, piece_types)
    ]
    unk_id = int(np.argmax(piece_types == PieceType.UNKNOWN))
    surfaces[unk_id] = proto.trainer_spec.unk_surface.encode()
    byte_ids = np.zeros(256, np.int32)
    for piece_id in np.flatnonzero(piece_types == PieceType.BYTE):
        byte_value = int(texts[piece_id][1:-1], 16)
        byte_ids[byte_value], surfaces[piece_id] = piece_id, bytes([byte_value])

    scores = np.array([piece.score for piece in proto.pieces])
    model = {
        "is_bpe": proto.trainer_spec.model_type == TrainerSpec.BPE,
        "prefix": " " if proto.normalizer_spec.add_dummy_prefix else "",
        "patterns": np.array(sorted(vocab)),
        "pattern_ids": np.array([vocab[text] for text in sorted(vocab)]),
        "lengths": np.where(
            piece_types == PieceType.NORMAL, [len(text) for text in texts], 1
        ),
        "scores": scores,
        "unknown": unk_id,
        "byte_ids": byte_ids,
        "surfaces": surfaces,
        "is_spaced": (piece_types == PieceType.NORMAL)
        & [text.startswith(" ") for text in texts],
    }
    return model | _build_merge_histories(vocab, scores) if model["is_bpe"] else model


def _validate_model(
    proto: ModelProto, piece_types: np.ndarray, vocab: dict[str, int]
) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    unsupported = {
        "a word or character model": trainer.model_type
        not in (trainer.BPE, trainer.UNIGRAM),
        "no byte fallback": not trainer.byte_fallback,
        "normalization rules": bool(normalizer.precompiled_charsmap),
        "removal of white space": normalizer.remove_extra_whitespaces,
        "user-defined or unused pieces": np.isin(
            piece_types, (PieceType.USER_DEFINED, PieceType.UNUSED)
        ).any(),
        "pieces that span words": any(re.search("[^ ] ", text) for text in vocab),
        "pieces of unknown characters": not vocab.keys() >= set("".join(vocab)),
    }
    if violations := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"cannot use a SentencePiece model with {', '.join(violations)}"
        )


def _build_merge_histories(vocab: dict[str, int], scores: np.ndarray) -> dict:
    """Run BPE on each piece's characters, recording the merges and whether they produce the piece.

    For each intermediate state, ``history`` stores the rank of the next merge and the lengths of
    the state's first and last symbols.
    """
    ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
    rank_by_text = dict(zip(vocab, ranks[list(vocab.values())].tolist()))
    history = np.full(
        (len(scores), max(map(len, vocab)), 3), (NO_MERGE, 1, 1), np.int32
    )
    is_reachable = np.ones(len(scores), bool)
    for text, piece_id in vocab.items():
        symbols, states, rank = list(text), [], 0
        while rank != NO_MERGE:
            merge_ranks = [
                rank_by_text.get(a + b, NO_MERGE) for a, b in pairwise(symbols)
            ]
            rank = min(merge_ranks, default=NO_MERGE)
            states.append((rank, len(symbols[0]), len(symbols[-1])))
            if rank != NO_MERGE:
                index = merge_ranks.index(rank)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        history[piece_id, : len(states)], is_reachable[piece_id] = (
            states,
            len(symbols) == 1,
        )
    return {"ranks": ranks, "history": history, "is_reachable": is_reachable}
