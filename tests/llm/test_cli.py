"""End-to-end tests that chain the corpus CLI commands. The email address in the pages is synthetic."""

import pyarrow as pa
import pytest

from lanewise.folders import resolve_latest_version
from lanewise.llm.cli import main
from lanewise.llm.corpus import BYTE_VOCABULARY, PIECE_VOCABULARY, vocabulary_path
from lanewise.llm.maxscore import quantize_embedding
from lanewise.llm.token_output import read_tokens
from tests.compare import assert_same_rows
from tests.llm.corpora import pages, table
from tests.llm.test_language import generate_language_text


@pytest.fixture
def run(tmp_path):
    """Return a function that runs a CLI command with paths relative to `tmp_path`."""
    return lambda command, *paths: main(
        [*command.split(), *(str(tmp_path / path) for path in paths)]
    )


@pytest.fixture
def output(spark, tmp_path):
    """Return a function that reads the latest version of a command's output."""
    return lambda name: spark.read.parquet(
        resolve_latest_version(spark, str(tmp_path / name))
    )


def test_commands_process_pages_to_token_ids_and_decode(spark, tmp_path, run, output):
    first_text, second_text, question, license_text = (
        generate_language_text("aa", 60, seed) for seed in range(4)
    )
    texts = [
        f"{first_text} jo@example.org",
        f"{first_text} jo@example.org",
        f"{second_text}.{license_text}",
        f"{question}?{license_text}",
    ]
    page_rows = [
        (page_id, f"http://a.example/{page_id}", f"<nav>Home</nav><p>{text}")
        for page_id, text in enumerate(texts)
    ]
    pages(spark, page_rows).write.parquet(f"{tmp_path}/pages")
    reference_df = table(
        spark,
        [(1, question, "aa")],
        item_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
    )
    reference_df.write.parquet(f"{tmp_path}/known")

    run("extract", "pages", "texts")
    run("languages", "texts", "known", "identified")
    run("deduplicate", "identified", "unique")
    run("cut-repeats", "unique", "cut")
    run("decontaminate", "cut", "known", "clean")
    run("redact", "clean", "redacted")
    run("encode", "redacted", vocabulary_path(PIECE_VOCABULARY), "ids")
    run("decode", "ids", vocabulary_path(PIECE_VOCABULARY), "decoded")
    expected = [
        (doc_id, "aa", text, len(text))
        for doc_id, text in [(0, f"{first_text} [EMAIL]"), (2, f"{second_text}.")]
    ]
    assert_same_rows(
        output("decoded").select("doc_id", "lang_pred", "text", "n_chars"), expected
    )

    run("pack --end-id 2", "redacted", vocabulary_path(BYTE_VOCABULARY), "tokens")
    packed_df = read_tokens(spark, f"{tmp_path}/tokens")
    assert_same_rows(
        packed_df.selectExpr("doc_id", "element_at(ids, -1)"), [(0, 2), (2, 2)]
    )


def test_archive_unarchive_and_search_commands(spark, tmp_path, run, output):
    pages(spark, [(7, "http://a.example", "<p>text")]).write.parquet(
        f"{tmp_path}/pages"
    )
    run("archive", "pages", "archives")
    run("unarchive", "archives", "records")
    assert_same_rows(output("records").select("page_id", "status"), [(7, "ok")])

    embeddings_df = spark.range(1, 3).selectExpr("id", "array(float(id)) AS embedding")
    embeddings_df.select(
        "id", quantize_embedding(embeddings_df.embedding, 1).alias("vector")
    ).write.parquet(f"{tmp_path}/vectors")
    run("search --top 1", "vectors", "vectors", "matches")
    assert_same_rows(output("matches"), [(1, 1, 2, 2), (2, 1, 2, 4)])


def test_rejects_percentage_threshold(run):
    with pytest.raises(SystemExit):
        run("deduplicate --threshold 80", "texts", "unique")
