"""Tests that token files match the reference tokenizer's IDs for the full text."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanewise.llm.byte_pairs import TextEncoder
from lanewise.llm.corpus import BYTE_VOCABULARY, vocabulary_path
from lanewise.llm.files import open_file
from lanewise.llm.queries import packed_tokens
from lanewise.llm.sequence_files import SequenceReader, SequenceWriter
from lanewise.llm.token_output import PackingConfig, read_tokens, write_tokens
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)

EDGE_CASE_FRAGMENTS = [*"  \n\t\xa0\x85 aé漢😀7'!.", "'s", "'re", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(vocabulary_path(BYTE_VOCABULARY))


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = vocabulary_path("word_bpe_49k.json")
    text = "Two  Words,\nand more"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert TextEncoder(path).encode(pa.array([text])).to_pylist() == [expected]


def test_sequence_reader_supports_zero_copy_random_access(tmp_path):
    path = str(tmp_path / "part.arrows")
    with pa.output_stream(path) as sink:
        writer = SequenceWriter(sink, np.dtype(np.uint16), length=5, batch_rows=3)
        writer.append(np.arange(20), np.array([0, 17]))
        writer.append(np.arange(20, 37), np.array([0]))
        writer.close()
    with open_file(path) as source:
        reader = SequenceReader(source)
        mmap_buffer = source.get_stream(0, source.size()).read_buffer(source.size())
        assert reader[7]["input_ids"].to_pylist() == [35, 36, 0, 0, 0]
        assert reader[7]["attention_mask"].to_pylist() == [
            True,
            True,
            False,
            False,
            False,
        ]
        assert reader[3]["document_start"].to_pylist() == [
            False,
            False,
            True,
            False,
            False,
        ]
        assert reader.ids(13, 32).tolist() == list(range(13, 32))
        for column in reader[4].values():
            assert (
                mmap_buffer.address
                <= column.buffers()[1].address
                < mmap_buffer.address + mmap_buffer.size
            )
        assert len(list(reader)) == 8
    assert pa.ipc.open_stream(path).read_all().schema.field(
        "input_ids"
    ).type == pa.list_(pa.uint16(), 5)


@pytest.mark.usefixtures("like_a_cluster")
def test_multi_file_round_trip_with_edge_case_rows(spark, tmp_path, library_ids):
    rows = [
        *((doc_id, random_text(doc_id, doc_id % 30)) for doc_id in range(60, 0, -1)),
        (30, "x" * 200_000),
        *EDGE_CASE_DOCUMENTS,
    ]
    config = PackingConfig(end_id=2, length=16, batch_rows=4)
    write_tokens(
        with_colliding_columns(documents(spark, rows)),
        str(tmp_path),
        vocabulary_path(BYTE_VOCABULARY),
        config,
    )
    actual = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    assert len(list(tmp_path.rglob("*.index.arrows"))) > 1
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id),
    ]
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(len(row.ids) for row in actual[:-1]),
    ]
    expected = sorted((doc_id or 0, [*library_ids(text), 2]) for doc_id, text in rows)
    assert sorted((row.doc_id or 0, row.ids) for row in actual) == expected


def test_empty_table_round_trip(spark, tmp_path):
    write_tokens(
        documents(spark, []),
        str(tmp_path),
        vocabulary_path(BYTE_VOCABULARY),
        PackingConfig(end_id=2),
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_packed_tokens_matches_reference_on_sample_tables(
    spark, sample_dir, library_ids
):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*library_ids(text), 2], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, packed_tokens(spark, sample_dir).collect())) == expected
