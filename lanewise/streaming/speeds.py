"""Streaming metrics per location: fastest and slowest vehicles, sliding speeds, speed ratios and vehicle counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.sketches import vehicle_sketch
from lanewise.functions.traffic import STANDING_THRESHOLD_KMH
from lanewise.operators.lookups import broadcast_if_small
from lanewise.plans.readings import decode_messages
from lanewise.plans.windows import TEN_SECONDS, Windows
from lanewise.sources.tables import load
from lanewise.streaming.job import StreamJob, replay_messages, window_table_spec

SLIDING_MINUTE_WINDOWS = Windows(seconds=60, slide_seconds=10)
TUMBLING_MINUTE_WINDOWS = Windows(seconds=60)

EXTREME_VEHICLES = window_table_spec(
    "extreme_vehicles",
    "location_id string, "
    "fastest_offset long, fastest_vehicle string, fastest_speed double, fastest_x double, fastest_y double, "
    "slowest_offset long, slowest_vehicle string, slowest_speed double, slowest_x double, slowest_y double",
)
SLIDING_SPEEDS = window_table_spec(
    "sliding_speeds",
    "location_id string, message_count long, avg_speed double, std_speed double, standing_share double",
)
SPEED_RATIOS = window_table_spec(
    "speed_ratios",
    "location_id string, message_count long, avg_speed double, usual_speed double, speed_ratio double",
)
VEHICLE_COUNTS = window_table_spec(
    "vehicle_counts", "location_id string, message_count long, vehicles long"
)


def decode_speed_readings(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Decode messages, keeping those with both a location and a speed."""
    required_fields = ["location_id", "vehicle_speed"]
    return decode_messages(
        messages, [*required_fields, *extra_fields], filled=required_fields
    )


def _count_and_mean() -> list[Column]:
    return [
        F.count("*").alias("message_count"),
        F.avg("vehicle_speed").alias("avg_speed"),
    ]


def _first_by(prefix: str, sort_key: Column) -> Column:
    """Select the message with the lowest `sort_key` as a struct of prefixed fields. Ties go to the lowest offset."""
    fields = {"offset": "msg_offset", "vehicle": "vehicle_id", "speed": "vehicle_speed"}
    fields |= {"x": "vehicle_x", "y": "vehicle_y"}
    message = F.struct(
        *(F.col(column).alias(f"{prefix}_{field}") for field, column in fields.items())
    )
    return F.min_by(message, F.struct(sort_key, "msg_offset")).alias(prefix)


def keep_extreme_vehicles(
    job: StreamJob, messages: DataFrame, windows: Windows = TEN_SECONDS
) -> None:
    """Maintain `extreme_vehicles`: the fastest and slowest vehicle per location and window, with their positions."""
    readings = decode_speed_readings(messages, "vehicle_id", "vehicle_x", "vehicle_y")
    speed = F.col("vehicle_speed")
    extremes = windows.by_location(
        readings, _first_by("fastest", -speed), _first_by("slowest", speed)
    )
    job.keep(EXTREME_VEHICLES, extremes.select("*", "fastest.*", "slowest.*"))


def keep_sliding_speeds(
    job: StreamJob, messages: DataFrame, windows: Windows = SLIDING_MINUTE_WINDOWS
) -> None:
    """Maintain `sliding_speeds`: speed statistics and the share of standing traffic over sliding windows."""
    speeds = windows.by_location(
        decode_speed_readings(messages),
        *_count_and_mean(),
        F.stddev_samp("vehicle_speed").alias("std_speed"),
        (
            F.count_if(F.col("vehicle_speed") < STANDING_THRESHOLD_KMH) / F.count("*")
        ).alias("standing_share"),
    )
    job.keep(SLIDING_SPEEDS, speeds)


def keep_speed_ratios(
    job: StreamJob,
    messages: DataFrame,
    history: DataFrame,
    windows: Windows = TEN_SECONDS,
) -> None:
    """Maintain `speed_ratios`: each window's mean speed divided by the location's mean in `history`.

    The history is aggregated once at startup and joined to the window aggregates, not to individual messages.
    """
    baseline = broadcast_if_small(
        history.groupBy("location_id").agg(F.avg("vehicle_speed").alias("usual_speed"))
    )
    window_speeds = windows.by_location(
        decode_speed_readings(messages), *_count_and_mean()
    )
    ratio = F.when(F.col("usual_speed") > 0, F.col("avg_speed") / F.col("usual_speed"))
    job.keep(
        SPEED_RATIOS,
        window_speeds.join(baseline, "location_id", "left").withColumn(
            "speed_ratio", ratio
        ),
    )


def keep_vehicle_counts(
    job: StreamJob, messages: DataFrame, windows: Windows = TUMBLING_MINUTE_WINDOWS
) -> None:
    """Maintain `vehicle_counts`: distinct vehicles per location and window, estimated with a bounded-size sketch."""
    id_cols = ["location_id", "vehicle_id"]
    counts = windows.by_location(
        decode_messages(messages, id_cols, filled=id_cols),
        F.count("*").alias("message_count"),
        F.theta_sketch_estimate(vehicle_sketch()).alias("vehicles"),
    )
    job.keep(VEHICLE_COUNTS, counts)


def stream_extreme_speed_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest and slowest vehicle per location and window."""
    return replay_messages(spark, data_dir, keep_extreme_vehicles).read(
        EXTREME_VEHICLES
    )


def stream_sliding_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's speed and standing share over one-minute windows sliding every ten seconds."""
    return replay_messages(spark, data_dir, keep_sliding_speeds).read(SLIDING_SPEEDS)


def stream_speed_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's live speed with its historical mean in the labelled readings."""
    history = load(spark, data_dir, "labelled_readings")
    return replay_messages(spark, data_dir, keep_speed_ratios, history=history).read(
        SPEED_RATIOS
    )


def stream_approx_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct vehicle count per location and minute."""
    return replay_messages(spark, data_dir, keep_vehicle_counts).read(VEHICLE_COUNTS)
