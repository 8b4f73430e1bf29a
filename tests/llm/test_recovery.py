"""Tests that files written directly by Spark tasks are correct after each task fails once and is retried."""

from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from lanewise.llm import token_output, warc
from lanewise.llm.corpus import BYTE_VOCABULARY, vocabulary_path
from lanewise.llm.files import new_file
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, pages, random_text


@pytest.fixture(params=["while writing", "after renaming"])
def failing_once(request, tmp_path):
    """Yield a `new_file` wrapper that fails each task's first attempt. Assert on teardown that a failure occurred."""
    failure_point = request.param
    marker_file = tmp_path / "failed"

    def inject_failure(current_point: str) -> None:
        if current_point == failure_point and TaskContext.get().attemptNumber() == 0:
            marker_file.touch()
            raise OSError("a failure made up for the test")

    def open_failing_file(directory: str, filename: str):
        with new_file(directory, filename) as sink:
            yield sink
            inject_failure("while writing")
        inject_failure("after renaming")

    yield lambda directory, filename: contextmanager(open_failing_file)(
        directory, filename
    )
    assert marker_file.exists()


def test_pages_are_archived_exactly_once_after_task_retry(
    spark, tmp_path, monkeypatch, failing_once
):
    monkeypatch.setattr(warc, "new_file", failing_once)
    rows = [
        (page_id, f"http://a.example/{page_id}", random_text(page_id, 20))
        for page_id in range(30)
    ]
    assert warc.write_archives(pages(spark, rows), f"{tmp_path}/archives") == len(rows)
    records_df = warc.read_archives(spark, f"{tmp_path}/archives").filter(
        "status = 'ok'"
    )
    assert_same_rows(records_df.selectExpr("page_id", "url", "string(payload)"), rows)


def test_token_output_matches_baseline_after_task_retry(
    spark, tmp_path, monkeypatch, failing_once
):
    def write_and_read_tokens(name: str):
        output_dir = f"{tmp_path}/{name}"
        packing_config = token_output.PackingConfig(end_id=2, length=16)
        token_output.write_tokens(
            docs_df, output_dir, vocabulary_path(BYTE_VOCABULARY), packing_config
        )
        return token_output.read_tokens(spark, output_dir)

    docs_df = documents(
        spark, [(doc_id, random_text(doc_id, 20)) for doc_id in range(30)]
    )
    baseline_df = write_and_read_tokens("smooth")
    monkeypatch.setattr(token_output, "new_file", failing_once)
    assert_same_rows(write_and_read_tokens("rough"), baseline_df)
