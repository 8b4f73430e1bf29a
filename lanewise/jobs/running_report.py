"""A lane speed report that is updated incrementally, without rereading earlier loads."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.folders import VersionedOutput, exists, touch
from lanewise.sources.tables import load
from lanewise.workspace import new_folder_path


def compute_lane_moments(df: DataFrame) -> DataFrame:
    """Compute per-lane partial aggregates that can be merged across loads."""
    return df.groupBy("vehicle_lane").agg(
        F.count("*").alias("row_count"),
        F.count("*").alias("added_rows"),
        F.min("vehicle_speed").alias("min_speed"),
        F.max("vehicle_speed").alias("max_speed"),
        F.max("vehicle_pos").alias("street_length"),
        F.count("vehicle_speed").alias("speeds"),
        F.avg("vehicle_speed").alias("avg_speed"),
        (F.var_pop("vehicle_speed") * F.count("vehicle_speed")).alias(
            "squared_deviations"
        ),
    )


def merge_moments(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two `compute_lane_moments` results.

    Squared deviations are merged around the combined mean. A raw sum of squares would lose precision as
    loads accumulate.
    """
    lane_window = Window.partitionBy("vehicle_lane")
    speed_count = F.col("speeds")
    joint_mean = F.try_divide(
        F.sum(speed_count * F.col("avg_speed")).over(lane_window),
        F.sum(speed_count).over(lane_window),
    )
    delta = F.col("avg_speed") - F.col("joint_mean")
    return (
        existing.withColumn("added_rows", F.lit(0))
        .unionByName(incoming)
        .withColumn("joint_mean", joint_mean)
        .groupBy("vehicle_lane")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "added_rows", "speeds")
            ),
            F.min("min_speed").alias("min_speed"),
            F.max("max_speed").alias("max_speed"),
            F.max("street_length").alias("street_length"),
            F.max("joint_mean").alias("avg_speed"),
            F.sum(F.col("squared_deviations") + speed_count * delta * delta).alias(
                "squared_deviations"
            ),
        )
    )


class RunningLaneReport:
    """A persisted lane report. Updated aggregates and the load's marker file are committed atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionedOutput(spark, path)

    def add_load(self, load_name: str, df: DataFrame) -> bool:
        """Merge a load into the report unless `load_name` was already processed. Return whether it was merged."""
        marker = f"_load-{quote(load_name, safe='')}"
        committed = self.versions.committed()
        if any(exists(self.spark, f"{folder}/{marker}") for folder in committed):
            return False
        moments = compute_lane_moments(df)
        if committed:
            moments = merge_moments(
                self.spark.read.schema(moments.schema).parquet(committed[-1]), moments
            )
        with self.versions.new() as folder:
            moments.write.parquet(folder)
            touch(self.spark, f"{folder}/{marker}")
        return True

    def read(self) -> DataFrame:
        """Return the report across all loads. `added_rows` is the row count from the latest load."""
        latest = self.versions.latest()
        if latest is None:
            raise FileNotFoundError(f"no load has been added to {self.versions.root}")
        stddev = F.when(
            F.col("speeds") > 1,
            F.sqrt(F.col("squared_deviations") / (F.col("speeds") - 1)),
        )
        return self.spark.read.parquet(latest).select(
            "vehicle_lane",
            "row_count",
            "added_rows",
            "min_speed",
            "max_speed",
            "avg_speed",
            stddev.alias("std_speed"),
            "street_length",
        )


def refresh_lane_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the running lane report from the observations and the motion log, whose duplicate load is skipped."""
    report = RunningLaneReport(spark, new_folder_path(spark, "lane-report"))
    for name in ("observations", "motion_export", "motion_export"):
        report.add_load(name, load(spark, data_dir, name))
    return report.read()
