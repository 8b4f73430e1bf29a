"""Ingest delivered CSV files into a typed table and quarantine invalid lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lanewise.folders import VersionedOutput, parse_partition_number
from lanewise.functions.csv_lines import field_text, split_fields
from lanewise.functions.nulls import all_not_null
from lanewise.functions.numbers import parse_integer, parse_number
from lanewise.schemas import (
    DELIVERED_LINES,
    DOUBLE,
    INT,
    OBSERVATIONS,
    READING_KEY,
    TEXT,
)
from lanewise.sinks.tables import write_by_hour
from lanewise.sources.tables import load, read_folders, read_table
from lanewise.workspace import cached, new_folder_path

HEADER_PREFIX = "timestep_time,"
OK = "ok"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
NO_KEY = "no_key"

ACCEPTED_SCHEMA = StructType(
    [DELIVERED_LINES["file_id"], DELIVERED_LINES["line_no"], *OBSERVATIONS]
)
REJECTED_SCHEMA = StructType([*DELIVERED_LINES, StructField("status", TEXT)])


def _parse_field(index: int, field: StructField) -> Column:
    if field.dataType == DOUBLE:
        return F.get("numbers", index)
    return (
        parse_integer(F.get("texts", index))
        if field.dataType == INT
        else F.get("texts", index)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into a `status` and the 27 typed observation columns, dropping empty lines and headers.

    The status is the first match among `field_count` (which includes malformed quoting), `bad_number`,
    `no_key` and `ok`. Typed columns are only valid for `ok` lines, and only rejected lines keep their raw text.
    """
    line = F.col("line_text")
    # An array transform is twice as fast as 27 separate expressions, which exceed the JVM compiler's size limit.
    raw_fields = F.transform(split_fields(line), field_text)
    parsed = (
        lines.filter((line != "") & ~line.startswith(HEADER_PREFIX))
        .withColumn("texts", raw_fields)
        .withColumn("numbers", F.transform("texts", parse_number))
        .withColumns(
            {
                field.name: _parse_field(index, field)
                for index, field in enumerate(OBSERVATIONS)
            }
        )
    )
    parsed_count = sum(F.isnotnull(name).cast("int") for name in OBSERVATIONS.names)
    status = (
        F.when(~F.size("texts").eqNullSafe(len(OBSERVATIONS)), FIELD_COUNT)
        .when(parsed_count < F.size(F.array_compact("texts")), BAD_NUMBER)
        .when(~all_not_null(*READING_KEY), NO_KEY)
        .otherwise(OK)
    )
    validated = parsed.select(
        *lines.columns, status.alias("status"), *OBSERVATIONS.names
    )
    return validated.withColumn("line_text", F.when(F.col("status") != OK, line))


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed `validate_lines`, with their raw text and rejection reason."""
    return validated.filter(F.col("status") != OK).select(*REJECTED_SCHEMA.names)


class DeliveryTable:
    """An observation table loaded incrementally from delivered files. Reports can read its `path` directly.

    Each load commits its rows, quarantined lines and file list atomically, so an interruption never
    leaves a file partially loaded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.loads = VersionedOutput(spark, path)

    def ingest(self, lines: DataFrame) -> None:
        """Ingest `lines`, skipping files that have already been loaded."""
        new_lines = lines.join(self.loaded_files(), "file_id", "anti")
        with self.loads.new() as folder, cached(validate_lines(new_lines)) as validated:
            accepted = validated.filter(F.col("status") == OK).select(
                *ACCEPTED_SCHEMA.names
            )
            write_by_hour(
                accepted, f"{folder}/load={parse_partition_number(folder, 'version')}"
            )
            get_rejected_lines(validated).write.parquet(f"{folder}/quarantine")
            new_lines.select("file_id").distinct().write.parquet(f"{folder}/files")

    def loaded_files(self) -> DataFrame:
        """Return the `file_id` of every loaded file."""
        return read_folders(
            self.spark,
            [f"{folder}/files" for folder in self.loads.committed()],
            "file_id long",
        )

    def accepted(self) -> DataFrame:
        """Return the typed observations with their source file and line number."""
        return read_table(self.spark, self.path, ACCEPTED_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the rejected lines with their raw text and status."""
        return read_folders(
            self.spark,
            [f"{folder}/quarantine" for folder in self.loads.committed()],
            REJECTED_SCHEMA,
        )


def ingest_observation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered files and return the accepted and rejected lines with their status."""
    table = DeliveryTable(spark, new_folder_path(spark, "deliveries"))
    table.ingest(load(spark, data_dir, "observation_lines", spread=True))
    accepted = table.accepted().withColumn("status", F.lit(OK))
    lines = accepted.unionByName(table.quarantined(), allowMissingColumns=True)
    return lines.select("file_id", "line_no", "status", *OBSERVATIONS.names)
