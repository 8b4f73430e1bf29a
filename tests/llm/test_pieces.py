"""Tests for SentencePiece encoding: parity with the `sentencepiece` library and round-trip decoding."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lanewise.llm.corpus import PIECE_VOCABULARY, vocabulary_path
from lanewise.llm.piece_model import PieceModel
from lanewise.llm.pieces import PieceDecoder, PieceEncoder, decode_pieces, encode_pieces
from lanewise.llm.queries import sentence_pieces
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_input_columns_preserved,
    documents,
    random_text,
    read_sample_rows,
    table,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(path):
    model = PieceModel(path)
    return PieceEncoder(model), PieceDecoder(model)


def unigram_model(piece_scores: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram model with default settings: no byte fallback, repeated spaces collapsed."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, 1) for text, score in piece_scores.items()
    )


@settings(deadline=None, database=None, max_examples=150)
@given(
    texts=st.lists(
        st.text() | st.text("  \nthereinga.=-é", max_size=60), min_size=1, max_size=6
    )
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    encoder, decoder = codec
    token_ids = encoder.encode(pa.array(texts))
    assert token_ids.to_pylist() == library.encode(texts)
    assert decoder.decode(token_ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_encodes_repeated_characters_long_words_and_full_vocabulary(codec, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(library.vocab_size())]
    texts = [symbol * count + "x" for symbol in " a-=" for count in range(1, 100, 3)]
    texts += [
        " ".join(pieces),
        "".join(rng.sample(pieces, 3000)),
        "".join(rng.choices("aeinrst", k=20_000)),
    ]
    assert codec[0].encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path):
    rng = random.Random(1)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 5)))
        for _ in range(150)
    }
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        unigram_model(
            {text: -rng.randint(64, 999) / 64 for text in sorted(pieces | set("abc▁"))}
        )
    )
    texts = ["".join(rng.choices("aaabbbccc  ?é", k=80)) for _ in range(100)]
    texts += ["".join(rng.choices("abc", k=500)), ""]
    expected = SentencePieceProcessor(model_file=str(model_path)).encode(texts)
    assert (
        PieceEncoder(PieceModel(str(model_path))).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_round_trip_handles_edge_cases(spark, path, library):
    rows = [
        (1, random_text(1, 100_000)),
        (2, "a" * 100_000),
        (3, "one▁block"),
        *EDGE_CASE_DOCUMENTS,
    ]
    encoded_df = encode_pieces(with_colliding_columns(documents(spark, rows)), path)
    decoded_rows = decode_pieces(encoded_df.drop("text"), path).collect()
    expected = [
        (
            doc_id,
            library.encode(text or ""),
            (text or "").replace("▁", " "),
            doc_id != 3,
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.ids, row.text, row.lossless) for row in decoded_rows],
        expected,
    )
    assert_input_columns_preserved(decoded_rows[0], "ids")
    assert (
        decode_pieces(encode_pieces(documents(spark, []), path), path).collect() == []
    )


def test_decodes_null_special_and_invalid_token_ids(spark, path, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_sequences = [
        None,
        [],
        [library.bos_id(), word_id, library.eos_id()],
        [word_id, None, -1, 99_999],
        [lead_byte_id],
    ]
    encoded_df = table(
        spark,
        list(enumerate(id_sequences)),
        doc_id=pa.int64(),
        ids=pa.list_(pa.int32()),
    )
    texts = [
        row.text for row in decode_pieces(encoded_df, path).orderBy("doc_id").collect()
    ]
    assert texts == ["", "", "word", "word" + " ⁇ " * 3, "\N{REPLACEMENT CHARACTER}"]


def test_sentence_pieces_on_sample_data(spark, sample_dir, library):
    token_ids_by_doc = {
        doc_id: library.encode(text)
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, len(token_ids), token_ids, True)
        for doc_id, token_ids in sorted(token_ids_by_doc.items())
    ]
    assert sorted(map(tuple, sentence_pieces(spark, sample_dir).collect())) == expected
