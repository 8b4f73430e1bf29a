"""Helpers for adding computed columns to a document DataFrame while preserving the caller's columns."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.llm.arrays import slice_by_weight

# Bytes of text per kernel call. A kernel's working memory is tens of times this size.
TEXT_CHUNK_BYTES = 4 << 20

SPANS_TYPE = "array<struct<start: long, end: long>>"

Kernel = Callable[..., Sequence]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Return `(text, row)`, nesting the original columns in a struct so that added columns can't overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def row_key() -> Column:
    """Return a 96-bit key that distinguishes documents even with null or duplicate ids. Identical rows share a key."""
    return F.struct(
        F.hash("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash")
    )


def sanitize_text(column_name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column_name, F.lit("")))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def slice_texts_by_size(
    texts: pa.Array, chunk_bytes: int = TEXT_CHUNK_BYTES
) -> list[slice]:
    """Return slices of about `chunk_bytes` bytes each, without splitting any individual text."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def add_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    kernel: Kernel,
    schema: str,
    chunk_bytes: int = TEXT_CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to `inputs` as Arrow arrays.

    The first input must be a text column, which is passed to the kernel in chunks of about `chunk_bytes`. The
    kernel returns one array or list per output column. Only the input columns leave the JVM.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_schema))

    @F.arrow_udf(result_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_texts_by_size(batch.field(0), chunk_bytes):
                outputs = zip(kernel(*batch[chunk].flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in outputs]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # The explode blocks predicate pushdown, so a filter on the new columns can't evaluate the UDF a second time.
    result_col = unique_column_name(df, "computed")
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    computed = df.withColumn(result_col, F.explode(F.array(compute(input_struct))))
    return computed.withColumns(
        {column: F.col(result_col)[column] for column in result_schema.names}
    ).drop(result_col)
