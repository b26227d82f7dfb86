"""Test encoding and decoding against the SentencePiece library."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from chainwright.llm.piece_lattice import build_suffix_array
from chainwright.llm.piece_model import default_model_path, load_model
from chainwright.llm.pieces import PieceTokenizer, decode_ids, encode_texts
from tests.llm.corpus import (
    documents,
    prose,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "  a  ",
        "\n",
        "a\tb\r\n",
        "<s></s><unk><0x41>",
        "▁",
        "a▁b",
        "\x00",
        "a\x00\x00b",
    ),
    *(
        "日本語のテキスト、中文。",
        "Ünïcödé e\u0301 👩‍👩‍👧 \U0010ffff \ufffd",
        "3.14159 1000000",
    ),
    *(" " * count + "x" + " " * count for count in range(40)),
    *(letter * count for letter in "a=-." for count in (2, 3, 7, 33, 100)),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture(scope="module")
def model():
    return load_model(default_model_path())


def write_modified_model(output_dir: Path, modify) -> str:
    proto = ModelProto.FromString(Path(default_model_path()).read_bytes())
    modify(proto)
    (output_dir / "changed.model").write_bytes(proto.SerializeToString())
    return str(output_dir / "changed.model")


def test_suffix_array_is_sorted():
    text = np.random.default_rng(0).choice(
        [0, 97, 98, 70_000], 500, p=[0.02, 0.9, 0.04, 0.04]
    )
    prefixes = [
        text[start : start + 40].tolist() for start in build_suffix_array(text, 40)
    ]
    assert prefixes == sorted(text[start : start + 40].tolist() for start in range(500))


def test_bpe_ids_match_sentencepiece(model, library):
    rng = random.Random(0)
    pieces = model["patterns"].tolist()
    concatenated = ["".join(rng.choices(pieces, k=30)) for _ in range(500)]
    texts = [
        *EDGE_CASE_TEXTS,
        *pieces,
        *concatenated,
        *(text.replace(" ", "") for text in concatenated),
    ]
    assert encode_texts(model, pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_path_scores_match_sentencepiece(tmp_path):
    def convert_to_unigram(proto):
        proto.trainer_spec.model_type, rng = TrainerSpec.UNIGRAM, random.Random(0)
        for piece in proto.pieces:
            piece.score = -rng.randrange(64, 1024) / 64

    path = write_modified_model(tmp_path, convert_to_unigram)
    model = load_model(path)
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 30) for seed in range(50))]
    library = SentencePieceProcessor(model_file=path)
    encoded = encode_texts(model, pa.array(texts)).to_pylist()
    for actual_ids, expected_ids in zip(encoded, library.encode(texts)):
        assert model["scores"][actual_ids].sum() == model["scores"][expected_ids].sum()
        assert library.decode(actual_ids) == library.decode(expected_ids)


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(0)
    candidate_ids = [0, 1, 2, *range(130, 300), *range(28700, 28710)]
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(1, 8)) for _ in range(3000)]
    decoded = decode_ids(
        model, pa.array([*id_lists, [], None, [None], [10**6]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        *library.decode(id_lists),
        "",
        "",
        *library.decode([[0], [0]]),
    ]


def test_rejects_model_that_normalizes_text(tmp_path):
    def enable_whitespace_removal(proto):
        proto.normalizer_spec.remove_extra_whitespaces = True

    with pytest.raises(ValueError, match="removal of white space"):
        load_model(write_modified_model(tmp_path, enable_whitespace_removal))


def test_columns_round_trip_in_spark(spark, library):
    tokenizer = PieceTokenizer(spark)
    text = col("text")
    encoded_df = add_colliding_columns(
        documents(spark, EDGE_CASE_TEXTS), "ids"
    ).withColumn("ids", tokenizer.encode(text))
    result_columns = {
        "back": tokenizer.decode(col("ids")),
        "checked": tokenizer.encode_checked(text),
    }
    for row in check_and_drop_colliding_columns(encoded_df.withColumns(result_columns)):
        original = row["text"] or ""
        assert row["ids"] == library.encode(original)
        assert row["back"] == original.replace("▁", " ")
        assert row["checked"] == {"ids": row["ids"], "round_trip": "▁" not in original}


def test_invalid_utf8_is_encoded_as_replacement_character(spark, library):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    ids = PieceTokenizer(spark).encode(lit(b"caf\xe9 au lait").cast("string"))
    assert spark.range(1).select(ids).first()[0] == library.encode("caf\ufffd au lait")
