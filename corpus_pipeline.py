"""Corpus pipeline: language filtering, near-duplicate removal, decontamination, PII redaction and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All but the last
preserve the schema of `docs`. Every stage processes texts without truncation, passes extra columns
through, accepts null ids, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.columns import nest_row_with_text
from lanewise.llm.corpus import PIECE_VOCABULARY, read_corpus_table, vocabulary_path
from lanewise.llm.decontamination import drop_contaminated
from lanewise.llm.language import fit_language_model, identify_languages
from lanewise.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from lanewise.llm.pieces import encode_pieces
from lanewise.llm.pii.detector import fit_detector
from lanewise.llm.pii.examples import generate_synthetic_examples
from lanewise.llm.pii.redaction import redact_personal_data
from lanewise.workspace import store

# Minimum fraction of a document's words that must be in a single language for it to be kept.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no dominant language, using a model trained on the `lang` labels.

    Null and empty texts are dropped. Unlabelled documents are classified too, and duplicate rows get the same
    result. If no document is labelled, there is nothing to train on, so every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(nest_row_with_text(docs), model)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, clustering matches transitively.

    Keeps the smallest id in each cluster (nulls last), and one copy of a duplicate row. Texts without words
    never match, so they are all kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Null and empty texts are kept, and duplicate rows get the same result. An empty benchmark drops nothing.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark", "item_id", "text")
    return drop_contaminated(docs, benchmark, window=10)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with tags, and recompute `n_chars`.

    All rows are kept, including duplicates. A null text stays null and gets a null `n_chars`.
    """
    redacted_df = redact_personal_data(
        docs, fit_detector(generate_synthetic_examples(spark))
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, checked by a round-trip decode.

    All rows are kept, and a null or empty text has no ids. Existing `ids`, `n_tokens` and `lossless` columns
    are overwritten.
    """
    return encode_pieces(docs, vocabulary_path(PIECE_VOCABULARY)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(
        spark, sf_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
