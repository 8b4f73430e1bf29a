"""Congestion metrics by lane and hour: waiting time, queue length and delay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import hour_index, second_index
from lanewise.functions.grains import grain
from lanewise.functions.traffic import is_standing
from lanewise.operators.percentiles import distribution, percentile
from lanewise.operators.ranking import top_per_key
from lanewise.plans.seconds import vehicle_seconds
from lanewise.sources.tables import load
from lanewise.workspace import materialize

LONGEST_WAITING_LANE = "longest_waiting_lane"
LONGEST_WAITING_HOUR = "longest_waiting_hour"
BUSIEST_LANE = "busiest_lane"

FREE_SPEED_PERCENTILE = 85


def congestion_findings(observations: DataFrame) -> DataFrame:
    """Return the lane and the hour with the longest mean waiting time, and the lanes with the most rows per hour.

    Ties in waiting time are broken by the smallest lane or hour, while all lanes tied for busiest are kept.
    The three findings derive from the same aggregates, so they share one scan and one ranking window.
    """
    lane = F.col("vehicle_lane")
    hour = F.col("sim_hour")
    finding = F.col("finding")
    totals = observations.groupBy(lane, hour).agg(
        F.count("*").alias("row_count"),
        F.sum("vehicle_waiting").alias("waiting_sum"),
        F.count("vehicle_waiting").alias("waits"),
    )
    groups = totals.groupingSets([[lane, hour], [lane], [hour]], lane, hour).agg(
        grain(BUSIEST_LANE, LONGEST_WAITING_LANE, LONGEST_WAITING_HOUR).alias(
            "finding"
        ),
        F.try_divide(F.sum("waiting_sum"), F.sum("waits")).alias("mean_waiting"),
        F.sum("row_count").alias("row_count"),
    )
    rank_by_count = finding == BUSIEST_LANE
    candidates = groups.filter(
        F.when(rank_by_count, hour).otherwise(F.col("mean_waiting")).isNotNull()
    ).select(
        finding,
        hour,
        lane,
        F.when(~rank_by_count, F.col("mean_waiting")).alias("mean_waiting"),
        F.when(rank_by_count, F.col("row_count")).alias("max_count"),
    )
    window = Window.partitionBy(finding, F.when(rank_by_count, hour))
    rank_window = window.orderBy(
        F.desc("max_count"), F.desc("mean_waiting"), hour, F.when(~rank_by_count, lane)
    )
    return (
        candidates.withColumn("place", F.rank().over(rank_window))
        .filter("place = 1")
        .drop("place")
    )


def worst_bottlenecks(observations: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` lanes per hour by total delay relative to the lane's free-flow speed.

    The free-flow speed is the lane's exact 85th percentile speed over the whole run. Both it and the delays
    are computed from one speed frequency table, so the observations are scanned once.
    """
    required_cols = ["vehicle_lane", "vehicle_speed"]
    samples = vehicle_seconds(observations, *required_cols, filled=required_cols)
    speed_counts = materialize(
        samples.groupBy(hour_index().alias("hour_index"), *required_cols).count()
    )
    free_flow_speeds = (
        distribution(speed_counts, ["vehicle_lane"], "vehicle_speed", weight="count")
        .groupBy("vehicle_lane")
        .agg(percentile("vehicle_speed", FREE_SPEED_PERCENTILE).alias("free_speed"))
        .filter(F.col("free_speed") > 0)
    )
    delay = F.greatest(1 - F.col("vehicle_speed") / F.col("free_speed"), F.lit(0.0))
    lane_delays = (
        speed_counts.join(free_flow_speeds, "vehicle_lane")
        .groupBy("hour_index", "vehicle_lane", "free_speed")
        .agg(
            F.sum("count").alias("vehicle_seconds"),
            F.sum(delay * F.col("count")).alias("lost_seconds"),
        )
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    top_lanes = top_per_key(
        lane_delays,
        ["hour_index"],
        [F.round("lost_seconds", 6).desc(), "vehicle_lane"],
        n,
    )
    return top_lanes.select(
        "hour_index",
        "rank",
        "vehicle_lane",
        "free_speed",
        "vehicle_seconds",
        "lost_seconds",
    )


def queue_peaks(observations: DataFrame) -> DataFrame:
    """Return the longest queue of stopped vehicles per lane and hour, with its earliest time and its extent."""
    stopped = observations.filter(is_standing())
    queues = (
        vehicle_seconds(stopped, "vehicle_lane", "vehicle_pos", filled=["vehicle_lane"])
        .groupBy("vehicle_lane", "timestep_time")
        .agg(
            F.count("*").alias("peak_queue"),
            F.min("vehicle_pos").alias("tail_pos"),
            F.max("vehicle_pos").alias("head_pos"),
        )
    )
    queue = F.struct(
        "peak_queue", second_index().alias("peak_time"), "tail_pos", "head_pos"
    )
    peaks = queues.groupBy("vehicle_lane", hour_index().alias("hour_index")).agg(
        F.max_by(queue, F.struct("peak_queue", -F.col("timestep_time"))).alias("peak"),
        F.count("*").alias("queue_seconds"),
    )
    return peaks.select("vehicle_lane", "hour_index", "peak.*", "queue_seconds")


def lane_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten lanes with the highest total delay in each hour."""
    return worst_bottlenecks(load(spark, data_dir, "observations"))


def lane_queue_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the longest queue for each lane and hour."""
    return queue_peaks(load(spark, data_dir, "observations"))
