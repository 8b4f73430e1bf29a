"""Comparison of two runs on the same road network, such as before and after a traffic light change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.traffic import road_of
from lanewise.plans.seconds import vehicle_seconds
from lanewise.sources.tables import load

# Speed differences up to this value, in m/s, may be due to rounding error alone.
ROUNDING_TOLERANCE = 1e-6


def _road_speeds(observations: DataFrame, suffix: str) -> DataFrame:
    """Compute the vehicle count, mean speed and squared standard error for each road.

    A vehicle's per-second samples aren't independent, so each vehicle counts once, with its mean speed on the road.
    """
    road = road_of("vehicle_lane").alias("road")
    samples = vehicle_seconds(
        observations, road, "vehicle_speed", filled=["vehicle_lane", "vehicle_speed"]
    )
    vehicle_speeds = samples.groupBy("road", "vehicle_id").agg(
        F.avg("vehicle_speed").alias("speed")
    )
    return vehicle_speeds.groupBy("road").agg(
        F.count("*").alias(f"vehicles_{suffix}"),
        F.avg("speed").alias(f"speed_{suffix}"),
        (F.var_samp("speed") / F.count("*")).alias(f"squared_error_{suffix}"),
    )


def compare_road_speeds(
    run_a: DataFrame, run_b: DataFrame, min_vehicles: int = 5, z_threshold: float = 2.0
) -> DataFrame:
    """Return each road's mean speed in both runs, with the standard error of the difference and a `verdict`.

    `run_b` is `faster` or `slower` if both runs have at least `min_vehicles` on the road and their mean speeds
    differ by more than `z_threshold` standard errors. Otherwise the verdict is `unclear`.
    """
    count_cols = ["vehicles_a", "vehicles_b"]
    roads = (
        _road_speeds(run_a, "a")
        .join(_road_speeds(run_b, "b"), "road", "full")
        .fillna(0, count_cols)
    )
    std_error = F.sqrt(F.col("squared_error_a") + F.col("squared_error_b"))
    diff = F.col("speed_b") - F.col("speed_a")
    is_significant = (F.least(*count_cols) >= min_vehicles) & (
        F.abs(diff) > z_threshold * std_error + ROUNDING_TOLERANCE
    )
    verdict = F.when(
        is_significant, F.when(diff > 0, "faster").otherwise("slower")
    ).otherwise("unclear")
    return roads.select(
        "road",
        *count_cols,
        "speed_a",
        "speed_b",
        std_error.alias("standard_error"),
        verdict.alias("verdict"),
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each road was faster or slower in the motion log than in the observations."""
    return compare_road_speeds(
        load(spark, data_dir, "observations"), load(spark, data_dir, "motion_export")
    )
