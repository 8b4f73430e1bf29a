"""Raise one alert per congestion episode: a run of consecutive congested windows at a location.

An alert is written as soon as its episode is long enough, extended while the episode lasts, and updated or
deleted if late messages change the result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.runs import group_runs
from lanewise.plans.windows import TEN_SECONDS, Windows
from lanewise.sinks.live_tables import TableSpec
from lanewise.streaming.job import (
    WINDOW_DDL,
    StreamJob,
    replay_messages,
    window_table_spec,
)
from lanewise.streaming.speeds import decode_speed_readings

SLOW_COUNTS = window_table_spec(
    "slow_counts",
    "location_id string, message_count long, slow_count long",
    internal=True,
)
ALERTS = TableSpec(
    "alerts",
    f"location_id string, {WINDOW_DDL}, window_count int, message_count long, slow_count long",
    key=("location_id", "end_time"),
    clock="end_time",
)


@dataclass(frozen=True)
class CongestionRule:
    """A window is congested if enough messages report a low speed. `min_windows` consecutive ones raise an alert."""

    slow_kmh: float = 10
    min_messages: int = 5
    min_slow_share: float = 0.25
    min_windows: int = 3


DEFAULT_RULE = CongestionRule()


def find_congestion_alerts(
    counts: DataFrame, windows: Windows, rule: CongestionRule
) -> DataFrame:
    """Compute alerts from the `message_count` and `slow_count` of each window and location."""
    message_count = F.col("message_count")
    congested_df = counts.filter(
        (message_count >= rule.min_messages)
        & (F.col("slow_count") >= message_count * rule.min_slow_share)
    )
    episodes_df = group_runs(
        congested_df,
        ["location_id"],
        F.floor(F.unix_seconds("start_time") / windows.seconds),
    ).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.count("*").cast("int").alias("window_count"),
        F.sum("message_count").alias("message_count"),
        F.sum("slow_count").alias("slow_count"),
    )
    return episodes_df.filter(F.col("window_count") >= rule.min_windows).drop("run")


def _earliest_start(df: DataFrame) -> int | None:
    return df.agg(F.unix_seconds(F.min("start_time"))).first()[0]


def keep_alerts(
    job: StreamJob,
    messages: DataFrame,
    windows: Windows = TEN_SECONDS,
    rule: CongestionRule = DEFAULT_RULE,
) -> None:
    """Maintain the `alerts` table. Each batch only updates episodes ending at or after its earliest window start."""
    alerts_table = job.table(ALERTS)

    def update_alerts(changes_df: DataFrame, batch_id: int) -> None:
        earliest_start = _earliest_start(changes_df)
        if earliest_start is None:
            return
        # An affected episode either has a stored alert already or started too recently to have raised one.
        open_alerts_df = alerts_table.read_since(earliest_start, before=batch_id)
        lookback_starts = (
            earliest_start - rule.min_windows * windows.seconds,
            _earliest_start(open_alerts_df),
        )
        counts_df = job.table(SLOW_COUNTS).read_since(
            min(start for start in lookback_starts if start is not None)
        )
        episodes_df = find_congestion_alerts(counts_df, windows, rule)
        alerts_table.replace(
            open_alerts_df,
            episodes_df.filter(F.unix_seconds("end_time") >= earliest_start),
            batch_id,
        )

    slow_counts_df = windows.by_location(
        decode_speed_readings(messages),
        F.count("*").alias("message_count"),
        F.count_if(F.col("vehicle_speed") < rule.slow_kmh).alias("slow_count"),
    )
    job.keep(SLOW_COUNTS, slow_counts_df, update_alerts)


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes in which a location was congested for at least 30 seconds."""
    return replay_messages(spark, data_dir, keep_alerts).read(ALERTS)
