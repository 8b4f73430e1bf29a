"""Read telemetry tables from Parquet or CSV using their declared schemas."""

from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from lanewise import folders, schemas
from lanewise.functions.clock import HOUR, HOUR_PARTITION, Period
from lanewise.functions.numbers import parse_number

# Quotes inside a quoted field are doubled. A null marker that never occurs in the data lets Spark distinguish
# an empty field (null) from a quoted empty field (empty string).
CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "nullValue": "\0",
}

# Maps table column names to the names used in CSV exports.
COLUMN_ALIASES = {"sim_hour": "hour"}

BYTES_PER_CORE = 8 << 20


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in `data_dir`: a Parquet file or directory named `<table_name>.parquet`."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` across all cores if its input at `path` has too few files and bytes to use them all.

    Useful before work that costs far more than the scan, such as parsing text. Large inputs are returned
    unchanged. The size is only measured once, so don't use this on a directory that is still growing.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = [
        file.size
        for file in islice(folders.iter_data_files(df.sparkSession, path), parallelism)
    ]
    is_small = (
        len(file_sizes) < parallelism and sum(file_sizes) < parallelism * BYTES_PER_CORE
    )
    return df.repartition(parallelism, *df.columns) if is_small else df


def load(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Load one of `schemas.TABLES` from `data_dir`, applying `repartition_if_small` if `spread` is set."""
    path = table_path(data_dir, table_name)
    df = spark.read.schema(schemas.TABLES[table_name]).parquet(path)
    return repartition_if_small(df, path) if spread else df


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` tells the optimizer it is empty, so joins and unions with it are pruned."""
    return spark.createDataFrame([], schema).limit(0)


def read_folders(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read zero or more Parquet directories into one DataFrame."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def read_csv(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Read a CSV file or directory as string columns named by the header, which must match across files.

    `options` are passed to Spark's reader: `inferSchema="true"` infers types at the cost of an extra pass, and
    `multiLine="true"` allows line breaks inside values at the cost of reading each file in one task.
    """
    return spark.read.options(**{**CSV_READ_OPTIONS, **options}).csv(path)


def _cast_if_needed(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    if source_type == schemas.TEXT and isinstance(target_type, NumericType):
        column = parse_number(column)
    return column if source_type == target_type else column.try_cast(target_type)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `schema`, matching names case-insensitively. Failed casts produce null."""
    source_fields = {field.name.lower(): field for field in df.schema}
    source_fields = {
        name: source_fields[alias]
        for name, alias in COLUMN_ALIASES.items()
        if alias in source_fields
    } | source_fields
    if missing_cols := [name for name in schema.names if name not in source_fields]:
        raise ValueError(f"the input lacks the columns {', '.join(missing_cols)}")
    field_pairs = ((source_fields[field.name], field) for field in schema)
    return df.select(
        *(
            _cast_if_needed(F.col(source.name), source.dataType, target.dataType).alias(
                target.name
            )
            for source, target in field_pairs
        )
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType, period: Period | None = None
) -> DataFrame:
    """Read a Parquet or CSV file, a directory of either, or another job's output, and conform it to `schema`.

    For hour-partitioned tables, only the partitions that overlap `period` are scanned.
    """
    output = folders.VersionedOutput(spark, path)
    committed_paths = output.current()
    if not committed_paths and output.begun():
        raise FileNotFoundError(f"no run has finished writing {path}")
    input_paths = committed_paths or [path]
    sample_file = next(
        filter(
            None,
            (folders.first_data_file(spark, input_path) for input_path in input_paths),
        ),
        None,
    )
    if sample_file is None:
        if not folders.exists(spark, path):
            raise FileNotFoundError(f"there is nothing at {path}")
        return empty_table(spark, schema)

    if sample_file.endswith(".parquet") or path.rstrip("/").endswith(".parquet"):
        df = spark.read.options(
            **{"basePath": path} if committed_paths else {}
        ).parquet(*input_paths)
    else:
        # Job output files are already task-sized, so reading them unsplit (multiLine) costs no parallelism.
        df = read_csv(spark, input_paths, multiLine=str(bool(committed_paths)).lower())
    if period and HOUR_PARTITION in df.columns:
        df = df.filter(
            F.col(HOUR_PARTITION).between(period.start // HOUR, period.end // HOUR)
        )
    return conform_to_schema(df, schema)


def read_text_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read a compact readings file as twelve string columns, partitioned for parsing on all cores."""
    return repartition_if_small(read_table(spark, path, schemas.READING_TEXT), path)
