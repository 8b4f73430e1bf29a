"""Per-lane traffic volume, speed and geometry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions.grains import grain
from lanewise.functions.numbers import floor_to
from lanewise.functions.traffic import KMH_PER_MS
from lanewise.operators.percentiles import distribution, percentile
from lanewise.operators.ranking import rank_within
from lanewise.plans.seconds import POSITION, vehicle_seconds
from lanewise.sources.tables import load

SPEED_COLUMNS = ("min_speed", "max_speed", "avg_speed", "std_speed")
POSITION_COLUMNS = ("street_length", "avg_pos", "std_pos")


def lane_statistics(observations: DataFrame) -> DataFrame:
    """Compute speed and position statistics per lane, using the maximum position as a proxy for street length."""
    return observations.groupBy("vehicle_lane").agg(
        F.min("vehicle_speed").alias("min_speed"),
        F.max("vehicle_speed").alias("max_speed"),
        F.avg("vehicle_speed").alias("avg_speed"),
        F.stddev_samp("vehicle_speed").alias("std_speed"),
        F.max("vehicle_pos").alias("street_length"),
        F.avg("vehicle_pos").alias("avg_pos"),
        F.stddev_samp("vehicle_pos").alias("std_pos"),
    )


def traffic_by_lane_and_hour(observations: DataFrame) -> DataFrame:
    """Compute row count, distinct vehicles, mean speed and mean waiting time by lane and hour, with all subtotals.

    The cube expands its input fourfold, so the data is pre-aggregated to one row per vehicle, lane and hour.
    """
    vehicle_totals = observations.groupBy("vehicle_lane", "sim_hour", "vehicle_id").agg(
        F.count("*").alias("row_count"),
        F.sum("vehicle_speed").alias("speed_sum"),
        F.count("vehicle_speed").alias("speeds"),
        F.sum("vehicle_waiting").alias("waiting_sum"),
        F.count("vehicle_waiting").alias("waits"),
    )
    traffic_cube = vehicle_totals.cube("vehicle_lane", "sim_hour").agg(
        grain("lane_hour", "lane", "hour"),
        F.sum("row_count").alias("row_count"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed"),
        F.try_divide(F.sum("waiting_sum"), F.sum("waits")).alias("mean_waiting"),
    )
    return traffic_cube.select("grain", *traffic_cube.drop("grain").columns)


def speed_percentiles(
    observations: DataFrame, percents: Sequence[int] = (15, 50, 85, 95)
) -> DataFrame:
    """Compute exact speed percentiles per lane, in m/s. Results are observed values, without interpolation."""
    required_cols = ["vehicle_lane", "vehicle_speed"]
    seconds = vehicle_seconds(observations, *required_cols, filled=required_cols)
    speed_distribution = distribution(seconds, ["vehicle_lane"], "vehicle_speed")
    return speed_distribution.groupBy("vehicle_lane").agg(
        F.sum("occurrences").alias("speed_count"),
        *(
            percentile("vehicle_speed", percent).alias(f"p{percent}")
            for percent in percents
        ),
    )


def flow_and_density(observations: DataFrame, slot_seconds: int = 300) -> DataFrame:
    """Compute density (vehicles per km), mean speed (km/h) and flow (vehicles per hour) per lane and time slot."""
    required_cols = ["vehicle_lane", "vehicle_pos", "vehicle_speed"]
    slots = (
        vehicle_seconds(observations, *required_cols, filled=required_cols)
        .groupBy(
            "vehicle_lane",
            floor_to(F.col("timestep_time"), slot_seconds).alias("slot_start"),
        )
        .agg(
            F.max("vehicle_pos").alias("street_length"),
            F.count("*").alias("vehicle_seconds"),
            (F.avg("vehicle_speed") * KMH_PER_MS).alias("speed_kmh"),
        )
        .withColumn(
            "street_length",
            F.max("street_length").over(Window.partitionBy("vehicle_lane")),
        )
    )
    density = (F.col("vehicle_seconds") / slot_seconds) / (
        F.col("street_length") / 1000
    )
    return slots.filter(F.col("street_length") > 0).select(
        "vehicle_lane",
        "slot_start",
        "street_length",
        "vehicle_seconds",
        density.alias("density"),
        "speed_kmh",
        (density * F.col("speed_kmh")).alias("flow"),
    )


def lane_courses(observations: DataFrame, segment_metres: int = 25) -> DataFrame:
    """Compute polyline points for each lane, using the median position per segment for robustness to outliers."""
    segment_key = ["vehicle_lane", "stretch_start"]
    seconds = vehicle_seconds(
        observations,
        "vehicle_lane",
        floor_to(F.col("vehicle_pos"), segment_metres).alias("stretch_start"),
        F.col("vehicle_x").alias("x"),
        F.col("vehicle_y").alias("y"),
        filled=["vehicle_lane", "vehicle_pos", *POSITION],
    )
    coordinates = distribution(
        seconds.unpivot(segment_key, ["x", "y"], "axis", "degrees"),
        [*segment_key, "axis"],
        "degrees",
    )
    points = coordinates.groupBy(*segment_key).agg(
        F.max("reached_total").alias("row_count"),
        *(
            percentile(F.when(F.col("axis") == axis, F.col("degrees")), 50).alias(axis)
            for axis in "xy"
        ),
    )
    point_no = rank_within(["vehicle_lane"], ["stretch_start"])
    return points.select(
        *segment_key, point_no.alias("point_no"), "row_count", "x", "y"
    )


def lane_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and waiting time by lane and hour, by lane, by hour and overall."""
    return traffic_by_lane_and_hour(load(spark, data_dir, "observations"))


def lane_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 15th, 50th, 85th and 95th speed percentiles per lane, for evaluating speed limits."""
    return speed_percentiles(load(spark, data_dir, "observations"))


def lane_flow_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flow, density and speed per lane in five-minute slots."""
    return flow_and_density(load(spark, data_dir, "observations"))


def lane_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lane's geometry as one point every 25 metres."""
    return lane_courses(load(spark, data_dir, "observations"))
