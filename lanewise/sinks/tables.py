"""Writers for batch job output. Use `sources.tables.read_table` to read any of it back."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lanewise.folders import VersionedOutput, glob_paths, move, touch
from lanewise.functions.clock import HOUR_PARTITION, hour_index

# By default, Spark trims values and escapes quotes with a backslash.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and return a DataFrame over the written files."""
    spark = rows.sparkSession
    with VersionedOutput(spark, path).new() as version_dir:
        rows.write.parquet(version_dir)
    return spark.read.schema(rows.schema).parquet(version_dir)


def replace_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the output at `path` with `rows` as CSV files with a header."""
    with VersionedOutput(rows.sparkSession, path).new() as version_dir:
        rows.write.options(**CSV_WRITE_OPTIONS).csv(version_dir)


def write_by_hour(
    rows: DataFrame, folder: str, clock: str = "timestep_time", append: bool = False
) -> None:
    """Write `rows` partitioned by the hour of column `clock` to a new directory, or `append` to an existing one.

    Rows are sorted by time within each task, so a time range filter can also skip row groups within an hour.
    """
    sorted_df = rows.withColumn(HOUR_PARTITION, hour_index(clock)).sortWithinPartitions(
        HOUR_PARTITION, clock
    )
    sorted_df.write.partitionBy(HOUR_PARTITION).parquet(
        folder, mode="append" if append else "error"
    )


def replace_hours(
    rows: DataFrame, path: str, clock: str = "timestep_time", hours: Iterable[int] = ()
) -> None:
    """Overwrite the hourly partitions present in `rows`, leaving all other partitions unchanged.

    Partitions listed in `hours` are overwritten even if `rows` has no data for them.
    """
    spark = rows.sparkSession
    with VersionedOutput(spark, path).new() as version_dir:
        write_by_hour(rows, version_dir, clock)
        for hour in hours:
            touch(spark, f"{version_dir}/{HOUR_PARTITION}={hour}/_REPLACED")


def split_and_replace_hours(
    rows: DataFrame, flag_col: str, first_path: str, second_path: str
) -> None:
    """Split `rows` between two hour-partitioned tables in one write. Rows where `flag_col` is true go to the first.

    The second table holds the rows excluded from the first, so any hour overwritten in the first is overwritten in both.
    """
    spark = rows.sparkSession
    partition_cols = [flag_col, HOUR_PARTITION]
    with VersionedOutput(spark, first_path).new() as first_dir, VersionedOutput(
        spark, second_path
    ).new() as second_dir:
        with_hour_df = rows.withColumn(HOUR_PARTITION, hour_index())
        with_hour_df.sortWithinPartitions(
            *partition_cols, "timestep_time"
        ).write.partitionBy(*partition_cols).parquet(f"{first_dir}/_both")
        for partition_dir in glob_paths(
            spark, f"{first_dir}/_both/{flag_col}=false/*=*"
        ):
            move(spark, partition_dir, second_dir)
        for partition_dir in glob_paths(
            spark, f"{first_dir}/_both/{flag_col}=true/*=*"
        ):
            move(spark, partition_dir, first_dir)
            touch(spark, f"{second_dir}/{partition_dir.rpartition('/')[2]}/_REPLACED")
