"""Traffic safety indicators: following gaps, close encounters and hard braking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.clock import HOUR, second_index
from lanewise.functions.nulls import all_not_null
from lanewise.functions.traffic import is_standing
from lanewise.operators.ordered import with_next
from lanewise.operators.proximity import near_pairs
from lanewise.operators.runs import group_runs
from lanewise.plans.seconds import POSITION, vehicle_seconds, vehicle_tracks
from lanewise.sources.tables import load


def gaps_to_leader(observations: DataFrame) -> DataFrame:
    """Compute the distance (metres) and time gap to the leading vehicle in the same lane, per vehicle and second.

    `headway` is the time to reach the leader's current position, and `time_to_collision` is the time to reach
    the leader itself, assuming constant speeds. Each is null if its target would never be reached.
    """
    partition_cols = ["vehicle_lane", "timestep_time"]
    order_cols = ["vehicle_pos", "vehicle_id"]
    valid_df = observations.filter(all_not_null(*partition_cols, *order_cols)).select(
        *partition_cols, *order_cols, "vehicle_speed"
    )
    with_leader_df = with_next(valid_df, partition_cols, order_cols)
    gap = F.col("next.vehicle_pos") - F.col("vehicle_pos")
    speed = F.col("vehicle_speed")
    closing_speed = speed - F.col("next.vehicle_speed")
    return with_leader_df.filter(all_not_null("next")).select(
        "vehicle_id",
        second_index().alias("timestep_time"),
        "vehicle_lane",
        F.col("next.vehicle_id").alias("leader_id"),
        gap.alias("gap"),
        F.when(speed > 0, gap / speed).alias("headway"),
        F.when(closing_speed > 0, gap / closing_speed).alias("time_to_collision"),
    )


def encounters(observations: DataFrame, radius: float = 10) -> DataFrame:
    """Find pairs of moving vehicles in different lanes that came within `radius` metres of each other."""
    moving_df = vehicle_seconds(
        observations.filter(~is_standing()),
        "vehicle_lane",
        F.col("vehicle_x").alias("x"),
        F.col("vehicle_y").alias("y"),
        filled=["vehicle_lane", *POSITION],
    )
    pairs_df = near_pairs(
        moving_df, radius, same="timestep_time", different="vehicle_lane"
    )
    id_cols = ["a.vehicle_id", "b.vehicle_id"]
    second = F.col("a.timestep_time").cast("long")
    return pairs_df.groupBy(
        F.least(*id_cols).alias("vehicle_a"), F.greatest(*id_cols).alias("vehicle_b")
    ).agg(
        F.count("*").alias("seconds"),
        F.min(second).alias("first_time"),
        F.max(second).alias("last_time"),
        F.min("distance").alias("min_distance"),
    )


def braking_by_lane(observations: DataFrame, threshold: float = -3) -> DataFrame:
    """Count hard braking events per lane and compute their rate per vehicle-hour.

    An event is a run of consecutive seconds with acceleration at or below `threshold` m/s^2.
    It is attributed to the lane where it starts.
    """
    braking_df = observations.filter(F.col("vehicle_acceleration") <= threshold)
    tracks_df = vehicle_tracks(braking_df, "vehicle_lane", "vehicle_acceleration")
    events_df = group_runs(tracks_df, ["vehicle_id"], second_index()).agg(
        F.min_by("vehicle_lane", "timestep_time").alias("vehicle_lane"),
        F.min("vehicle_acceleration").alias("hardest"),
    )
    lane_stats_df = events_df.groupBy("vehicle_lane").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.min("hardest").alias("hardest"),
    )
    exposure_df = (
        vehicle_seconds(observations, "vehicle_lane", filled=["vehicle_lane"])
        .groupBy("vehicle_lane")
        .agg(F.count("*").alias("vehicle_seconds"))
    )
    hourly_rate = HOUR * F.col("event_count") / F.col("vehicle_seconds")
    return lane_stats_df.join(exposure_df, "vehicle_lane").withColumn(
        "events_per_hour", hourly_rate
    )


def following_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leader, gap, headway and time to collision for each vehicle and second."""
    return gaps_to_leader(load(spark, data_dir, "observations"))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of moving vehicles in different lanes that came within ten metres of each other."""
    return encounters(load(spark, data_dir, "observations"))


def harsh_braking_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hard braking counts and rates per vehicle-hour by lane."""
    return braking_by_lane(load(spark, data_dir, "observations"))
