"""Integration tests for the corpus pipeline stages. The email address in the corpus is synthetic."""

import pyarrow as pa
import pytest

import corpus_pipeline
from lanewise.llm.corpus import PIECE_VOCABULARY, vocabulary_path
from lanewise.llm.pieces import decode_pieces
from lanewise.workspace import store
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_input_columns_preserved,
    table,
    with_colliding_columns,
)
from tests.llm.test_language import generate_language_text

BENCHMARK_QUESTION = generate_language_text("aa", 14, seed=-1)
CLEAN_DOCUMENTS = [
    (doc_id, generate_language_text(language, 80, doc_id), language)
    for doc_id, language in enumerate(["aa", "bb", "cc"] * 12)
]
DIRTY_DOCUMENTS = [
    (100, None, "aa"),
    (101, "12345 !!!", None),
    (
        102,
        " ".join(
            generate_language_text(language, 30, -2) for language in ("aa", "bb", "cc")
        ),
        None,
    ),
    (103, CLEAN_DOCUMENTS[0][1] + " katari", "aa"),
    CLEAN_DOCUMENTS[1],
    (104, f"{generate_language_text('aa', 40, -3)} {BENCHMARK_QUESTION}", "aa"),
    (105, f"{generate_language_text('bb', 30_000, -4)} jo@example.org", None),
]


def write_tables(spark, data_dir, rows):
    rows = [(*row, None, len(row[1] or "")) for row in rows]
    string_type, int_type = pa.string(), pa.int64()
    docs_df = table(
        spark,
        rows,
        doc_id=int_type,
        text=string_type,
        lang=string_type,
        source=string_type,
        n_chars=int_type,
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(
        spark, [(1, BENCHMARK_QUESTION)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    docs_df, dropped_ids_by_stage = (
        with_colliding_columns(
            write_tables(spark, tmp_path, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS)
        ),
        {},
    )
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        cleaned_df = store(stage(spark, docs_df, str(tmp_path)))
        assert cleaned_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage[name] = sorted(
            row.doc_id
            for row in docs_df.select("doc_id")
            .exceptAll(cleaned_df.select("doc_id"))
            .collect()
        )
        docs_df = cleaned_df
    assert dropped_ids_by_stage == {
        "language_id": [100, 101, 102],
        "near_dedup": [1, 103],
        "decontamination": [104],
        "pii": [],
    }

    decoded_rows = decode_pieces(
        encode(spark, docs_df, str(tmp_path)), vocabulary_path(PIECE_VOCABULARY)
    ).collect()
    expected_texts = {doc_id: text for doc_id, text, _ in CLEAN_DOCUMENTS} | {
        105: DIRTY_DOCUMENTS[-1][1].replace("jo@example.org", "[EMAIL]")
    }
    assert {row.doc_id: row.text for row in decoded_rows} == expected_texts
    assert all(row.n_chars == len(row.text) for row in decoded_rows)
    assert_input_columns_preserved(decoded_rows[0], "ids")


def test_language_filter_keeps_text_in_unlabelled_corpus(spark, tmp_path):
    docs_df = with_colliding_columns(
        write_tables(
            spark,
            tmp_path,
            [(*row, None) for row in [(1, "12 + 3"), *EDGE_CASE_DOCUMENTS]],
        )
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path))
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_DOCUMENTS if row[0] not in (900, 901, 902)],
    )


@pytest.mark.parametrize("name", ["near_dedup", "decontamination", "pii"])
def test_downstream_stage_handles_edge_cases_in_isolation(spark, tmp_path, name):
    docs_df = with_colliding_columns(
        write_tables(spark, tmp_path, [(*row, None) for row in EDGE_CASE_DOCUMENTS])
    )
    actual = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path)).collect()
    expected = set(EDGE_CASE_DOCUMENTS) if name == "near_dedup" else EDGE_CASE_DOCUMENTS
    assert_same_rows([(row.doc_id, row.text) for row in actual], expected)
    assert_input_columns_preserved(actual[0])


def test_encoding_preserves_edge_case_rows(spark, tmp_path):
    docs_df = write_tables(
        spark, tmp_path, [(*row, None) for row in EDGE_CASE_DOCUMENTS]
    )
    encoded_rows = corpus_pipeline.encode(spark, docs_df, str(tmp_path)).collect()
    expected = [(doc_id, bool(text), True) for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert_same_rows(
        [(row.doc_id, bool(row.ids), row.lossless) for row in encoded_rows], expected
    )


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
