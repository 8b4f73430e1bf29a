"""Upsert new and revised readings from delivered files into a stored observation table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.folders import VersionedOutput, glob_paths
from lanewise.functions.clock import HOUR_PARTITION, hour_index
from lanewise.jobs.ingest import OK, REJECTED_SCHEMA, get_rejected_lines, validate_lines
from lanewise.operators.ranking import first_per_key
from lanewise.plans.seconds import vehicle_seconds
from lanewise.schemas import DELIVERED_LINES, OBSERVATIONS, READING_KEY
from lanewise.sinks.tables import write_by_hour
from lanewise.sources.tables import load, read_folders
from lanewise.workspace import cached, new_folder_path, observe_metrics

# Deduplication keeps the row that sorts highest on these columns for each vehicle and second.
PRECEDENCE_COLUMNS = ("arrived_at", "file_id", "line_no")

# Each row stores its source line's precedence columns and whether its key was in the initial load.
STORED_SCHEMA = StructType(
    [*OBSERVATIONS, *(DELIVERED_LINES[name] for name in PRECEDENCE_COLUMNS)]
).add("from_start", "boolean")
MEASURE_COLUMNS = tuple(name for name in OBSERVATIONS.names if name not in READING_KEY)

# Spark's null partition name, used for rows whose time is null or too large to convert to an hour.
NULL_HOUR_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _hour_partition_dir() -> Column:
    return F.concat(
        F.lit(f"{HOUR_PARTITION}="),
        F.coalesce(hour_index().cast("string"), F.lit(NULL_HOUR_PARTITION)),
    )


def _precedence_order(*tie_breakers: str) -> list[Column]:
    return [F.desc(name) for name in (*PRECEDENCE_COLUMNS, *tie_breakers)]


def _deduplicate_by_precedence(df: DataFrame, *tie_breakers: str) -> DataFrame:
    return first_per_key(df, READING_KEY, _precedence_order(*tie_breakers))


class ObservationUpsertTable:
    """An hour-partitioned observation table that supports upserts.

    A merge rewrites only the affected partitions. Each row tracks its source line, so merges are idempotent
    and order-independent, and reads are plain scans.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionedOutput(spark, path)

    def start_from(self, observations: DataFrame) -> None:
        """Seed the table with one observation per vehicle and second. Any delivered line takes precedence."""
        null_precedence = {
            name: F.lit(None).cast(DELIVERED_LINES[name].dataType)
            for name in PRECEDENCE_COLUMNS
        }
        seed_df = vehicle_seconds(observations, *MEASURE_COLUMNS).withColumns(
            {**null_precedence, "from_start": F.lit(True)}
        )
        affected_hours = (
            [
                hour
                for (hour,) in seed_df.select(_hour_partition_dir())
                .distinct()
                .collect()
            ]
            if self._hours()
            else []
        )
        with self.versions.new() as folder:
            self._fold_in(seed_df, affected_hours, folder)

    def merge(self, lines: DataFrame) -> None:
        """Atomically upsert a delivery's valid lines and quarantine the invalid ones."""
        is_valid = F.col("status") == OK
        with self.versions.new() as folder, cached(validate_lines(lines)) as validated:
            # Collect the affected partitions in the same pass that writes the rejected lines.
            observed, observation = observe_metrics(
                validated,
                touched=F.collect_set(F.when(is_valid, _hour_partition_dir())),
            )
            get_rejected_lines(observed).write.parquet(f"{folder}/_rejected/lines")
            valid_df = validated.filter(is_valid).withColumn("from_start", F.lit(False))
            self._fold_in(
                _deduplicate_by_precedence(valid_df.select(*STORED_SCHEMA.names)),
                observation.get["touched"],
                folder,
            )

    def read(self) -> DataFrame:
        """Return the table with each row's `action` (`kept`, `updated` or `inserted`) and `source_file_id`."""
        action = (
            F.when(F.isnull("file_id"), "kept")
            .when(F.col("from_start"), "updated")
            .otherwise("inserted")
        )
        df = read_folders(self.spark, list(self._hours().values()), STORED_SCHEMA)
        return df.select(
            *OBSERVATIONS.names,
            action.alias("action"),
            F.col("file_id").alias("source_file_id"),
        )

    def quarantined(self) -> DataFrame:
        """Return the distinct rejected lines from all merges, with their raw text and status."""
        rejected_paths = (
            glob_paths(self.spark, f"{version}/_rejected/lines")
            for version in self.versions.committed()
        )
        return read_folders(
            self.spark,
            [folder for folders in rejected_paths for folder in folders],
            REJECTED_SCHEMA,
        ).distinct()

    def _hours(self) -> dict[str, str]:
        return {folder.rpartition("/")[2]: folder for folder in self.versions.current()}

    def _fold_in(
        self, df: DataFrame, affected_hours: Sequence[str], folder: str
    ) -> None:
        """Merge `df` with the existing rows in `affected_hours` and write those partitions to `folder`."""
        if hour_paths := self._hours():
            existing = read_folders(
                self.spark,
                [hour_paths[hour] for hour in affected_hours if hour in hour_paths],
                STORED_SCHEMA,
            )
            combined = existing.withColumn("is_new", F.lit(False)).unionByName(
                df.withColumn("is_new", F.lit(True))
            )
            # Match the deduplication window's ordering so both windows share one sort.
            key_window = Window.partitionBy(*READING_KEY).orderBy(
                *_precedence_order("is_new")
            )
            unbounded_window = key_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            df = _deduplicate_by_precedence(
                combined.withColumn(
                    "from_start", F.max("from_start").over(unbounded_window)
                ),
                "is_new",
            )
        write_by_hour(df.select(*STORED_SCHEMA.names), folder, append=True)


def merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered files into a copy of the observations in two batches, split at the median arrival time."""
    table = ObservationUpsertTable(spark, new_folder_path(spark, "revised"))
    table.start_from(load(spark, data_dir, "observations"))
    lines = load(spark, data_dir, "observation_lines", spread=True)
    arrival = F.unix_micros("arrived_at")
    median_arrival = (
        load(spark, data_dir, "observation_lines")
        .agg(F.percentile_approx(arrival, 0.5))
        .first()[0]
    )
    table.merge(lines.filter(arrival <= median_arrival))
    table.merge(lines.filter(arrival > median_arrival))
    return table.read()
