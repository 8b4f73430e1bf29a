"""Prepare a text corpus step by step. Each command reads Parquet, or the output folder of another command."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.cli.commands import Commands, positive, run_command
from lanewise.folders import resolve_latest_version
from lanewise.llm.decontamination import drop_contaminated
from lanewise.llm.language import fit_language_model, identify_languages
from lanewise.llm.main_text import extract_main_text
from lanewise.llm.maxscore import find_top_k_matches
from lanewise.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from lanewise.llm.pieces import decode_pieces, encode_pieces
from lanewise.llm.pii.detector import fit_detector
from lanewise.llm.pii.examples import generate_synthetic_examples
from lanewise.llm.pii.redaction import redact_personal_data
from lanewise.llm.repeats import remove_repeats
from lanewise.llm.token_output import PackingConfig, write_tokens
from lanewise.llm.warc import read_archives, write_archives
from lanewise.sinks.tables import replace_table


def _read_latest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(resolve_latest_version(spark, path))


def _write_edited_docs(docs: DataFrame, output: str) -> None:
    replace_table(docs.withColumn("n_chars", F.length("text").cast("long")), output)


def archive(spark: SparkSession, pages: str, output: str) -> None:
    """Write pages (page_id, url, html) as WARC files."""
    print(f"{write_archives(_read_latest(spark, pages), output):,} records")


def unarchive(spark: SparkSession, archives: str, output: str) -> None:
    """Read WARC files into a table of records. The `status` column flags corrupt records."""
    replace_table(read_archives(spark, archives), output)


def extract(spark: SparkSession, pages: str, output: str) -> None:
    """Extract the main text of pages (page_id, url, html) into documents (doc_id, url, text, n_chars)."""
    articles = extract_main_text(_read_latest(spark, pages))
    replace_table(
        articles.select(F.col("page_id").alias("doc_id"), "url", "text", "n_chars"),
        output,
    )


def languages(spark: SparkSession, docs: str, labelled: str, output: str) -> None:
    """Predict each document's language with a model trained on a labelled table (text, lang)."""
    replace_table(
        identify_languages(
            _read_latest(spark, docs), fit_language_model(_read_latest(spark, labelled))
        ),
        output,
    )


def deduplicate(
    spark: SparkSession, docs: str, output: str, shingle_words: int, threshold: float
) -> None:
    """Keep the first document of each group of near duplicates."""
    replace_table(
        drop_near_duplicates(
            _read_latest(spark, docs), SimilarityConfig(shingle_words, threshold)
        ),
        output,
    )


def cut_repeats(spark: SparkSession, docs: str, output: str, length: int) -> None:
    """Remove all long passages that occur more than once. Partially removed characters become U+FFFD."""
    deduplicated = remove_repeats(_read_latest(spark, docs), length)
    _write_edited_docs(
        deduplicated.withColumn(
            "text", F.make_valid_utf8(F.col("kept").cast("string"))
        ).drop("kept"),
        output,
    )


def decontaminate(
    spark: SparkSession, docs: str, benchmark: str, output: str, window: int
) -> None:
    """Drop documents that have n-gram overlap with a benchmark (item_id, text)."""
    replace_table(
        drop_contaminated(
            _read_latest(spark, docs), _read_latest(spark, benchmark), window
        ),
        output,
    )


def redact(spark: SparkSession, docs: str, output: str, labelled: str | None) -> None:
    """Replace PII and secrets with placeholder tags."""
    detector = fit_detector(
        _read_latest(spark, labelled)
        if labelled
        else generate_synthetic_examples(spark)
    )
    _write_edited_docs(
        redact_personal_data(_read_latest(spark, docs), detector), output
    )


def encode(spark: SparkSession, docs: str, model: str, output: str) -> None:
    """Replace each text with its token ids from a SentencePiece model."""
    replace_table(encode_pieces(_read_latest(spark, docs), model).drop("text"), output)


def decode(spark: SparkSession, docs: str, model: str, output: str) -> None:
    """Replace SentencePiece token ids with the decoded text."""
    replace_table(decode_pieces(_read_latest(spark, docs), model).drop("ids"), output)


def pack(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    output: str,
    end_id: int,
    length: int,
) -> None:
    """Pack all documents into fixed-length sequences of token ids and write them as Arrow files."""
    write_tokens(
        _read_latest(spark, docs), output, tokenizer, PackingConfig(end_id, length)
    )


def search(spark: SparkSession, queries: str, rows: str, output: str, top: int) -> None:
    """Find the rows (id, vector) with the highest inner product with each query (id, vector)."""
    replace_table(
        find_top_k_matches(
            _read_latest(spark, queries), _read_latest(spark, rows), top
        ),
        output,
    )


def share(text: str) -> float:
    """Parse a command-line argument as a fraction in the range (0, 1]."""
    if not 0 < float(text) <= 1:
        raise ArgumentTypeError("must be above 0 and at most 1")
    return float(text)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all corpus commands."""
    parser = ArgumentParser(prog="lanewise.llm", description=__doc__)
    commands = Commands(parser)
    commands.add("archive", archive, "pages", "output")
    commands.add("unarchive", unarchive, "archives", "output")
    commands.add("extract", extract, "pages", "output")
    commands.add("languages", languages, "docs", "labelled", "output")

    command = commands.add("deduplicate", deduplicate, "docs", "output")
    command.add_argument(
        "--shingle-words", type=positive, default=SimilarityConfig.shingle_words
    )
    command.add_argument(
        "--threshold",
        type=share,
        default=SimilarityConfig.threshold,
        help="least Jaccard similarity",
    )

    command = commands.add("cut-repeats", cut_repeats, "docs", "output")
    command.add_argument(
        "--length",
        type=positive,
        default=200,
        help="bytes of the shortest passage to cut",
    )

    command = commands.add(
        "decontaminate", decontaminate, "docs", "benchmark", "output"
    )
    command.add_argument(
        "--window",
        type=positive,
        default=10,
        help="consecutive words that make a quote",
    )

    command = commands.add("redact", redact, "docs", "output")
    command.add_argument(
        "--labelled",
        help="learn from this table (text, spans) and not from invented sentences",
    )

    commands.add("encode", encode, "docs", "model", "output")
    commands.add("decode", decode, "docs", "model", "output")

    command = commands.add("pack", pack, "docs", "tokenizer", "output")
    command.add_argument(
        "--end-id", type=int, required=True, help="the id that ends each document"
    )
    command.add_argument(
        "--length", type=positive, default=PackingConfig.length, help="ids per sequence"
    )

    command = commands.add("search", search, "queries", "rows", "output")
    command.add_argument("--top", type=positive, default=5, help="rows per query")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    run_command(build_parser(), argv)
