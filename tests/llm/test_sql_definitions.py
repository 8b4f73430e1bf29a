"""Tests for the document comparison queries against their reference SQL."""

import pyarrow as pa
import pytest

from lanewise.llm.queries import (
    benchmark_overlap,
    near_duplicate_documents,
    repeated_passages,
)
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_sample_rows,
    table,
)

EDGE_CASE_TEXTS = [
    "é" * 101,
    "ONE",
    "one",
    "Ä b",
    "ä b",
    random_text(1, 90),
    f"{random_text(2, 9)} {random_text(1, 90)} ü",
]
SHORT_ITEMS = [("short", "One ID"), (None, "no id"), ("blank", "?!"), ("null", None)]


@pytest.fixture(scope="module")
def corpus_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Return a directory of sample tables extended with edge-case rows, short texts and short benchmark items."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCUMENTS,
        *enumerate(EDGE_CASE_TEXTS, -20),
    ]
    items = [
        (str(item_id), text)
        for item_id, text in read_sample_rows(
            sample_dir, "benchmark", "item_id", "text"
        )
    ]
    benchmark_df = table(
        spark, items + SHORT_ITEMS, item_id=pa.string(), text=pa.string()
    )
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [benchmark_overlap, near_duplicate_documents, repeated_passages]
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_matches_sql(query(spark, corpus_dir), query.__name__, corpus_dir)
