"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMNS = """key spans computed found row node cell tile value shard start end kept removed hits ids score
    host paths pages digest payload original copies sketch head text_hash _salt _position a.b""".split()

EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (903, "Ünïcödé — 漢字 😀 and\xa0a\0nul"),
    (None, "a document that has no id at all"),
    (904, "this very row is in the table twice"),
    (904, "this very row is in the table twice"),
    (905, "one id with two texts"),
    (905, "the other text of that id"),
]


def random_text(seed: int, word_count: int, vocab_size: int = 5000) -> str:
    """Generate a string of random words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(word_count))


def table(
    spark: SparkSession, rows: Sequence[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame with three partitions from `rows`."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def pages(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from `(page_id, url, html)` tuples."""
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in `COLLIDING_COLUMNS` to `df`, set to the sentinel value "mine"."""
    return df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})


def assert_input_columns_preserved(row, *output_columns: str) -> None:
    """Assert that, of the columns from `with_colliding_columns`, exactly `output_columns` were overwritten."""
    assert {name for name in COLLIDING_COLUMNS if row[name] != "mine"} == set(
        output_columns
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
