"""Spillback detection: queues that extend to the start of their lane and block the upstream road."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise import schemas
from lanewise.functions.clock import MINUTE, minute_index, second_index
from lanewise.functions.nulls import all_not_null
from lanewise.functions.traffic import is_standing, road_of
from lanewise.operators.hot_keys import find_hot_keys, split_by_hot_keys
from lanewise.operators.lookups import broadcast_if_small
from lanewise.operators.ranking import rank_within
from lanewise.plans.roads import road_seconds
from lanewise.plans.seconds import track_window, vehicle_seconds
from lanewise.sources.tables import load
from lanewise.workspace import materialize

LANE_MINUTE_KEY = ("vehicle_lane", "minute")
LANE_SECOND_KEY = (*LANE_MINUTE_KEY, "timestep_time")

# Hot key threshold in rows per lane and minute. No lane fits 2,000 vehicles, so more implies duplicates or overlaps.
FULLEST_MINUTE = 2_000 * MINUTE


def _find_feeder_lanes(tracks: DataFrame) -> DataFrame:
    """Return `(feeder, lane_end, vehicle_lane)` for each distinct transition between lanes of different roads."""
    seconds_df = road_seconds(tracks, keep_lane=True).withColumn(
        "feeder", F.lag("vehicle_lane").over(track_window())
    )
    transitions_df = (
        seconds_df.filter(all_not_null("from_road"))
        .select("feeder", "vehicle_lane")
        .distinct()
    )
    lane_ends_df = tracks.groupBy(F.col("vehicle_lane").alias("feeder")).agg(
        F.max("vehicle_pos").alias("lane_end")
    )
    return transitions_df.join(lane_ends_df, "feeder")


def _downsample_positions(standing_df: DataFrame, max_gap: float) -> DataFrame:
    """Keep the minimum and maximum position in each bin of width `max_gap / 2`.

    The row with the minimum position carries the bin's `vehicles` count. A bin is too narrow to contain
    a gap between queues, so the detected queues are unchanged.
    """
    position = F.col("vehicle_pos")
    bins_df = (
        vehicle_seconds(standing_df, *LANE_MINUTE_KEY, position)
        .groupBy(*LANE_SECOND_KEY, F.floor(2 * position / max_gap))
        .agg(
            F.min(position).alias("rear"),
            F.max(position).alias("front"),
            F.count("*").alias("vehicles"),
        )
    )
    return bins_df.selectExpr(
        *LANE_SECOND_KEY,
        "stack(2, rear, vehicles, front, 0L) AS (vehicle_pos, vehicles)",
    )


def _partition_by_lane_and_minute(standing_df: DataFrame, max_gap: float) -> DataFrame:
    """Add `minute` and `vehicles` columns and repartition by lane and minute.

    Only hot keys (lanes with enough rows in a minute to overload a task) are downsampled beforehand.
    """
    df = standing_df.withColumns({"minute": minute_index(), "vehicles": F.lit(1)})
    hot_keys = find_hot_keys(df, LANE_MINUTE_KEY, FULLEST_MINUTE)
    if hot_keys is not None:
        regular_df, skewed_df = split_by_hot_keys(df, hot_keys)
        df = regular_df.unionByName(
            _downsample_positions(skewed_df, max_gap), allowMissingColumns=True
        )
    return df.repartition(*LANE_MINUTE_KEY)


def _find_full_lanes(
    standing_df: DataFrame, max_gap: float, min_vehicles: int
) -> DataFrame:
    """Return `(vehicle_lane, timestep_time, queue)` for each queue whose rear is within `max_gap` of the lane start.

    A single sort by lane position serves both deduplication and detection of the gaps between queues.
    """
    lane_window = Window.partitionBy(*LANE_SECOND_KEY).orderBy(
        "vehicle_pos", "vehicle_id"
    )
    gap = F.col("vehicle_pos") - F.lag("vehicle_pos").over(lane_window)
    is_duplicate = (gap == 0) & (
        F.col("vehicle_id") == F.lag("vehicle_id").over(lane_window)
    )
    vehicle_count = F.when(is_duplicate, 0).otherwise(F.col("vehicles"))
    new_queue_rear = F.when(F.isnull(gap) | (gap > max_gap), F.col("vehicle_pos"))
    queues_df = (
        _partition_by_lane_and_minute(standing_df, max_gap)
        .withColumns({"vehicles": vehicle_count, "new_rear": new_queue_rear})
        .withColumn("rear", F.max("new_rear").over(lane_window))
        .filter(F.col("rear") <= max_gap)
        .groupBy("vehicle_lane", "timestep_time", "rear")
        .agg(F.sum("vehicles").alias("queue"))
    )
    return queues_df.filter(F.col("queue") >= min_vehicles).drop("rear")


def _find_vehicles_at_lane_ends(
    standing_df: DataFrame, feeders_df: DataFrame, max_gap: float
) -> DataFrame:
    """Return `(feeder, timestep_time, vehicle_id)` for vehicles standing within `max_gap` of a feeder lane's end."""
    lane_ends_df = broadcast_if_small(
        feeders_df.select("feeder", "lane_end").distinct()
    )
    on_feeders_df = standing_df.withColumnRenamed("vehicle_lane", "feeder").join(
        lane_ends_df, "feeder"
    )
    return on_feeders_df.filter(
        F.col("lane_end") - F.col("vehicle_pos") <= max_gap
    ).drop("lane_end", "vehicle_pos")


def find_spillbacks(
    tracks: DataFrame, max_gap: float = 20.0, min_vehicles: int = 3
) -> DataFrame:
    """Return one row per run of consecutive seconds in which a lane's queue blocks an upstream road.

    A queue is a sequence of standing vehicles at most `max_gap` metres apart. If it has at least `min_vehicles`
    and its rear is within `max_gap` of the lane start, it blocks vehicles standing within `max_gap` of the
    end of a feeder lane.
    """
    tracks = tracks.filter(all_not_null(*schemas.TRACKS.names))
    standing_df = materialize(
        tracks.filter(is_standing()).select(
            *schemas.READING_KEY, "vehicle_lane", "vehicle_pos"
        )
    )
    feeders_df = broadcast_if_small(_find_feeder_lanes(tracks))
    # There are far fewer full lanes than waiting vehicles, so join them to the feeders first to limit fan-out.
    blocked_turns_df = _find_full_lanes(standing_df, max_gap, min_vehicles).join(
        feeders_df, "vehicle_lane"
    )
    waiting_df = _find_vehicles_at_lane_ends(standing_df, feeders_df, max_gap).join(
        blocked_turns_df, ["feeder", "timestep_time"]
    )
    blocked_df = materialize(
        vehicle_seconds(waiting_df, "vehicle_lane", "feeder", "queue")
        .withColumns({"blocked_road": road_of("feeder"), "second": second_index()})
        .select("vehicle_lane", "blocked_road", "second", "vehicle_id", "queue")
    )
    junction_key = ["vehicle_lane", "blocked_road"]
    seconds_df = blocked_df.select(*junction_key, "second").distinct()
    runs_df = seconds_df.withColumn(
        "run", F.col("second") - rank_within(junction_key, ["second"])
    )
    spillbacks_df = (
        blocked_df.join(runs_df, [*junction_key, "second"])
        .groupBy(*junction_key, "run")
        .agg(
            F.min("second").alias("first_time"),
            F.max("second").alias("last_time"),
            F.max("queue").alias("peak_queue"),
            F.count_distinct("vehicle_id").alias("blocked_vehicles"),
        )
    )
    return spillbacks_df.drop("run")


def queue_spillbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rush-hour intervals in which a queue filled its lane and blocked an upstream road."""
    return find_spillbacks(load(spark, data_dir, "rush_tracks"))
