"""Read delivered CSV files as numbered lines, so that each line can be validated and traced to its source."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.folders import first_data_file
from lanewise.schemas import DELIVERED_LINES
from lanewise.sources.tables import read_table, repartition_if_small
from lanewise.workspace import materialize


def _number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Number the lines of each file. Large files are read in blocks, so this uses a running total of lines per block."""
    lines_df = materialize(
        spark.read.text(path).select(
            F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
                "file_id"
            ),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("value").alias("line_text"),
        )
    )
    block_stats_df = lines_df.groupBy("file_id", "block").agg(
        F.count("*").alias("lines"), F.max("position").alias("last")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_id").orderBy("block"))
    joined_df = lines_df.join(
        block_stats_df.withColumn("shift", last_line_no - F.col("last")),
        ["file_id", "block"],
    )
    return joined_df.withColumn("line_no", F.col("position") + F.col("shift")).select(
        *DELIVERED_LINES.names
    )


def read_delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `schemas.DELIVERED_LINES` rows from a Parquet table or from the raw text files.

    A text file's arrival time is its modification time. If modified again, it is treated as a new file.
    """
    is_parquet = (first_data_file(spark, path) or "").endswith(".parquet")
    return repartition_if_small(
        (
            read_table(spark, path, DELIVERED_LINES)
            if is_parquet
            else _number_lines(spark, path)
        ),
        path,
    )
