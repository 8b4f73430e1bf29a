"""Helpers for reading corpus tables and locating tokenizer vocabularies."""

import os

from pyspark.sql import DataFrame, SparkSession

from lanewise.sources.tables import repartition_if_small, table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read `columns` from `<data_dir>/<name>.parquet`, repartitioning small tables to use all cores."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path).select(*columns)
    repartitioned = repartition_if_small(df, path)
    # Row order after a shuffle is nondeterministic. Sort so that a retried task sees the same order on every attempt.
    return df if repartitioned is df else repartitioned.sortWithinPartitions(*columns)


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.

    The file is read on the driver and shipped to the executors with the tasks.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)
