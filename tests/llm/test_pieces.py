import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from natledger.llm.piece_model import load_piece_model
from natledger.llm.pieces import _Encoder, decode, encode
from natledger.llm.queries import PIECE_MODEL
from tests.llm.corpus import BLANK_TEXTS, collect_and_check, make_documents_df, prose

FRAGMENTS = st.sampled_from(
    [" ", "    ", "\n", "a", "aa", "the", "ing", "=", "-", "▁", "é", "<s>"]
)
TEXTS = st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=40).map("".join)


@pytest.fixture(scope="module")
def model_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL


@pytest.fixture(scope="module")
def model(model_path):
    return load_piece_model(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_path))


def write_unigram_model(
    path: Path, scores: dict[str, float], n_bytes: int = 256
) -> Path:
    """Write a SentencePiece unigram model with a synthetic vocabulary and return its path."""

    def encode_field(field_number: int, value: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(value)]) + value

    vocab = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(n_bytes))]
    vocab += [(text, score, 1) for text, score in scores.items()]
    pieces = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in vocab
    )
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    path.write_bytes(b"".join(pieces) + unigram_with_byte_fallback)
    return path


def test_bpe_ids_match_sentencepiece(model, library):
    encoder = _Encoder(model)

    @settings(max_examples=60, deadline=None)
    @given(st.lists(TEXTS, min_size=1, max_size=20))
    def assert_ids_match(texts):
        assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)

    assert_ids_match()
    edge_cases = [
        *model.pieces,
        *(char * count + "x" for char in " =a" for count in range(70)),
    ]
    assert encoder.encode(pa.array(edge_cases)).to_pylist() == library.encode(
        edge_cases
    )


def test_unigram_ids_match_sentencepiece(tmp_path):
    char_scores = {char: -4 - ord(char) / 1024 for char in "▁kalomitrunes"}
    subword_scores = {
        "▁ka": -3.1,
        "lo": -5.3,
        "alo": -2.7,
        "omi": -3.9,
        "mita": -6.2,
        "▁so": -9.9,
    }
    path = write_unigram_model(tmp_path / "unigram.model", char_scores | subword_scores)
    texts = [prose(seed) for seed in range(20)] + ["  kalo   é\nmita ", "", " "]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert (
        _Encoder(load_piece_model(path)).encode(pa.array(texts)).to_pylist() == expected
    )


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="no byte fallback"):
        load_piece_model(
            write_unigram_model(tmp_path / "plain.model", {"a": -1}, n_bytes=0)
        )


def test_edge_case_rows_round_trip(spark, model, library):
    texts = [
        *BLANK_TEXTS,
        "\0 😀 梦 <s>",
        "twice",
        "twice",
        prose(1, 200_000),
        "ab" * 5_000,
    ]
    encoded_df = encode(
        make_documents_df(spark, [(None, text) for text in texts]), model
    )
    actual = collect_and_check(decode(encoded_df, model))
    texts = [text or "" for text in texts]
    assert [row["ids"] for row in actual] == library.encode(texts)
    assert [row["text"] for row in actual] == texts
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ids"]) for row in actual
    )


def test_literal_whitespace_marker_fails_round_trip(spark, model):
    assert not encode(make_documents_df(spark, [(1, "a▁b")]), model).first().round_trips
    assert collect_and_check(encode(make_documents_df(spark, []), model)) == []


def test_decodes_edge_case_ids(spark, model):
    rows = [
        (None,),
        ([],),
        ([1, model.pieces[" the"], 2],),
        ([None, -1, 10**6],),
        ([258],),
    ]
    actual = decode(spark.createDataFrame(rows, "ids array<int>"), model).collect()
    assert [row.text for row in actual] == ["", "", "the", "⁇  ⁇  ⁇ ", "�"]
