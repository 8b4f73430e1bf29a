"""Queries that run each corpus operator on a full table in a data directory and return a per-row summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.corpus import (
    BYTE_VOCABULARY,
    PIECE_VOCABULARY,
    read_corpus_table,
    vocabulary_path,
)
from lanewise.llm.decontamination import mark_contamination
from lanewise.llm.language import fit_language_model, identify_languages
from lanewise.llm.main_text import extract_main_text
from lanewise.llm.maxscore import quantize_embedding, find_top_k_matches
from lanewise.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from lanewise.llm.pieces import encode_pieces
from lanewise.llm.pii.detector import fit_detector
from lanewise.llm.pii.examples import generate_synthetic_examples
from lanewise.llm.pii.redaction import find_personal_data
from lanewise.llm.repeats import remove_repeats
from lanewise.llm.token_output import PackingConfig, read_tokens, write_tokens
from lanewise.llm.warc import read_archives, write_archives
from lanewise.workspace import new_folder_path


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_corpus_table(
        spark, data_dir, "documents", "doc_id", "text", *extra_columns
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "pages", "page_id", "url", "html")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte passages that are duplicated in the corpus and report per-document removal statistics."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(_read_documents(spark, data_dir), length=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back. A corrupt record fails the query."""
    output_dir = new_folder_path(spark, "archives")
    write_archives(_read_pages(spark, data_dir), output_dir, revisit_bytes=1000)
    error_message = F.format_string(
        "%s is damaged at byte %d: %s", "file", "offset", "status"
    )
    valid_df = read_archives(spark, output_dir).filter(
        F.assert_true(F.col("status") == "ok", error_message).isNull()
    )
    return valid_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token sequences and return each document's offset, token count and checksum."""
    output_dir = new_folder_path(spark, "tokens")
    write_tokens(
        _read_documents(spark, data_dir),
        output_dir,
        vocabulary_path(BYTE_VOCABULARY),
        PackingConfig(end_id=2),
    )
    tokens_df = read_tokens(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by a benchmark 10-gram and the matching benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark", "item_id", "text")
    return mark_contamination(
        _read_documents(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=2, threshold=0.8),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by quantized inner product for each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = embeddings.select(
        F.col("vec_id").alias("id"),
        quantize_embedding(F.col("embedding"), 256).alias("vector"),
    )
    matches = find_top_k_matches(
        vectors.filter(F.col("id") % 50 == 0), vectors, k=5, exclude_own_id=True
    )
    return matches.withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter of the documents from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("segments").alias("n_segments"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded_df = encode_pieces(
        _read_documents(spark, data_dir), vocabulary_path(PIECE_VOCABULARY)
    )
    return encoded_df.select("doc_id", "n_tokens", "ids", "lossless")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(_read_pages(spark, data_dir)).select(
        "page_id", "url", "text", "n_chars"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the format-validated spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    validated_spans = F.filter("spans", lambda span: span.proven)
    return find_personal_data(
        _read_documents(spark, data_dir),
        fit_detector(generate_synthetic_examples(spark)),
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(validated_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
