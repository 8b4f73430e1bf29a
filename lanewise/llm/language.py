"""Word-level language identification, with support for mixed-language documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import parent_indices_at, run_offsets
from lanewise.llm.columns import TEXT_CHUNK_BYTES, add_arrow_columns, sanitize_text
from lanewise.llm.language_model import LanguageModel, split_alphabetic_words
from lanewise.operators.hot_keys import join_summary

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<lang: string, start: long, end: long>>"


def fit_language_model(
    labelled: DataFrame, max_passages: int = 3000, passage_chars: int = 1000
) -> LanguageModel:
    """Fit a model on a stratified sample of `(text, lang)` rows. Rows with no label or no letters are skipped.

    The sample has at most `max_passages` passages of `passage_chars` characters, taken from anywhere in their
    documents and roughly balanced across languages. Sampling is deterministic and independent of row order.
    """
    uniform_hash = F.pmod(F.xxhash64("text"), 1 << 52) / (1 << 52)
    valid_docs = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    candidates = valid_docs.select("lang", "text", uniform_hash.alias("draw"))
    lang_stats = candidates.groupBy("lang").agg(
        F.count("*").alias("documents"), F.min("draw").alias("least_draw")
    )

    # Estimate each document's rank by hash within its language. The first document of every language gets 0.
    approx_rank = (F.col("draw") - F.col("least_draw")) * F.col("documents")
    start = 1 + F.pmod(
        F.hash("text"), F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
    )
    passages = join_summary(
        candidates, lang_stats, "lang", "documents", ["draw"]
    ).filter(approx_rank < max_passages)
    passage = F.substring(sanitize_text(), start, passage_chars)
    passages = passages.select(approx_rank.alias("turn"), "lang", passage.alias("text"))
    sample = (
        passages.distinct()
        .orderBy("turn", "lang", "text")
        .limit(max_passages)
        .collect()
    )
    return LanguageModel([row.text for row in sample], [row.lang for row in sample])


def _predict_languages(model: LanguageModel, texts: pa.Array) -> tuple:
    if not model.languages:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)
    words = split_alphabetic_words(texts)
    lang_names = pa.array([*model.languages, UNDETERMINED])
    probabilities = model.word_probabilities(words)
    word_counts = np.diff(words.offsets)
    lang_fractions = np.zeros((len(texts), len(model.languages)))
    totals = np.add.reduceat(
        probabilities, words.offsets[:-1][word_counts > 0], dtype=np.float64
    )
    lang_fractions[word_counts > 0] = totals / totals.sum(axis=1, keepdims=True)
    text_labels = np.where(
        word_counts > 0, lang_fractions.argmax(axis=1), len(model.languages)
    )

    word_labels = probabilities.argmax(axis=1)
    boundaries = np.union1d(run_offsets(word_labels), words.offsets)
    text_starts = words.offsets[parent_indices_at(words.offsets, boundaries[:-1])]
    segment_fields = [
        lang_names.take(word_labels[boundaries[:-1]]),
        boundaries[:-1] - text_starts,
        boundaries[1:] - text_starts,
    ]
    segments = pa.StructArray.from_arrays(segment_fields, ["lang", "start", "end"])
    segments_by_text = pa.ListArray.from_arrays(
        np.searchsorted(boundaries, words.offsets), segments
    )
    return lang_names.take(text_labels), lang_fractions.max(axis=1), segments_by_text


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `segments`, using the full `text` and no other column.

    `lang_pred` is the language with the largest expected fraction of words, and `score` is that fraction. Ties go
    to the name that sorts first. `segments` are single-language spans, as half-open ranges of word indices. A text
    that is null or has no letters gets "und" with a score of 0, as does every text if the model has no languages.
    """
    chunk_bytes = 2 * TEXT_CHUNK_BYTES // max(len(model.languages), 2)
    return add_arrow_columns(
        docs,
        [sanitize_text()],
        lambda texts: _predict_languages(model, texts),
        PREDICTION_SCHEMA,
        chunk_bytes,
    )
