"""Streaming readers for Kafka topics and Parquet directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise import folders, schemas
from lanewise.sources.kafka import Topic, records_as_messages, parse_address

EARLIEST, LATEST = "earliest", "latest"


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if folders.is_file(spark, path):
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path).select(*schema.names)


def next_offset(spark: SparkSession, path: str) -> int:
    """Return the highest message offset in a directory plus one, or 0 if there are no messages."""
    if folders.first_data_file(spark, path) is None:
        return 0
    max_offset = (
        spark.read.schema(schemas.MESSAGES)
        .parquet(path)
        .agg(F.max("msg_offset"))
        .first()[0]
    )
    return 0 if max_offset is None else max_offset + 1


def _pinned_start_offset(spark: SparkSession, path: str, state_folder: str) -> int:
    """Return the directory's end offset as of the job's first run, persisted so restarts don't skip newer messages."""
    markers = folders.glob_paths(spark, f"{state_folder}/start_offset=*")
    if markers:
        return folders.parse_partition_number(markers[0], "start_offset")
    offset = next_offset(spark, path)
    folders.touch(spark, f"{state_folder}/start_offset={offset}")
    return offset


def stream_messages(
    spark: SparkSession,
    source: str | Topic,
    starting_offsets: str = EARLIEST,
    batch_limit: int | None = None,
    state_folder: str | None = None,
) -> DataFrame:
    """Read a topic or directory as a stream of `schemas.MESSAGES`.

    `starting_offsets` only applies to a job's first run; later runs resume from the checkpoint. Reading a
    directory from its latest offset requires a `state_folder` to persist that offset in. `batch_limit` splits
    a backlog across micro-batches by capping the records (for a topic) or files (for a directory) per trigger.
    """
    source = parse_address(source)
    if isinstance(source, Topic):
        options = {
            **source.connector_options(),
            "subscribe": source.name,
            "startingOffsets": starting_offsets,
        }
        if batch_limit:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return records_as_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    messages_df = stream_table(spark, source, schemas.MESSAGES, batch_limit)
    if starting_offsets == EARLIEST:
        return messages_df
    if starting_offsets != LATEST or state_folder is None:
        raise ValueError(
            f"a folder starts at {EARLIEST!r}, or at {LATEST!r} with a state folder"
        )
    return messages_df.filter(
        F.col("msg_offset") >= _pinned_start_offset(spark, source, state_folder)
    )
