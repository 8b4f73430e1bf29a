"""Streaming speed statistics per location and window, and the all-time busiest (location, window) pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.ranking import top_overall
from lanewise.plans.readings import decode_messages
from lanewise.plans.windows import TEN_SECONDS, Windows
from lanewise.sinks.live_tables import TableSpec
from lanewise.streaming.job import WINDOW_DDL, BatchHandler, StreamJob, replay_messages

STATISTICS = TableSpec(
    "statistics",
    "location_id string, avg_vehicle_speed double, min_vehicle_speed double, max_vehicle_speed double, "
    f"count long, {WINDOW_DDL}",
    key=("start_time", "location_id"),
    clock="start_time",
)
TOP_VISITS = TableSpec(
    "top_visits",
    f"rank int, location_id string, visited_count long, {WINDOW_DDL}",
    ("rank",),
)


def speed_statistics(readings: DataFrame, windows: Windows = TEN_SECONDS) -> DataFrame:
    """Compute mean, min and max speed and message count. Malformed messages are counted under the null location."""
    return windows.by_location(
        readings,
        F.avg("vehicle_speed").alias("avg_vehicle_speed"),
        F.min("vehicle_speed").alias("min_vehicle_speed"),
        F.max("vehicle_speed").alias("max_vehicle_speed"),
        F.count("*").alias("count"),
    )


def update_top_visits(previous_top: DataFrame, changes: DataFrame, n: int) -> DataFrame:
    """Return the top `n` pairs after a batch. Counts only grow, so only previous top and changed pairs can qualify."""
    key_cols = ["start_time", "end_time", "location_id"]
    candidates = (
        previous_top.select(*key_cols, "visited_count")
        .union(changes.select(*key_cols, "count"))
        .groupBy(*key_cols)
    )
    counts = candidates.agg(F.max("visited_count").alias("visited_count"))
    return top_overall(counts, [F.desc("visited_count"), *key_cols], n)


def _make_top_visits_handler(job: StreamJob, n: int) -> BatchHandler:
    table = job.table(TOP_VISITS)
    return lambda changes, batch_id: table.upsert(
        update_top_visits(table.read_batch(batch_id - 1), changes, n), batch_id
    )


def keep_statistics(
    job: StreamJob,
    messages: DataFrame,
    windows: Windows = TEN_SECONDS,
    top: int | None = None,
) -> None:
    """Maintain `statistics` and, if `top` is set, `top_visits` in a single pass over the messages."""
    readings = decode_messages(messages, ["location_id", "vehicle_speed"])
    handlers = [_make_top_visits_handler(job, top)] if top else []
    job.keep(
        STATISTICS,
        speed_statistics(readings, windows),
        *handlers,
        window=windows.seconds,
        top=top or 0,
    )


def keep_top_visits(
    job: StreamJob, messages: DataFrame, windows: Windows = TEN_SECONDS, top: int = 3
) -> None:
    """Maintain only `top_visits`: the `top` (location, window) pairs with the most messages so far."""
    counts = windows.by_location(
        decode_messages(messages, ["location_id"]), F.count("*").alias("count")
    )
    job.start(
        TOP_VISITS.name,
        counts,
        _make_top_visits_handler(job, top),
        window=windows.seconds,
        top=top,
    )


def stream_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed statistics per location and ten-second window of the message stream."""
    return replay_messages(spark, data_dir, keep_statistics).read(STATISTICS)


def stream_top_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest (location, window) pairs in the whole message stream."""
    return (
        replay_messages(spark, data_dir, keep_top_visits).read(TOP_VISITS).drop("rank")
    )
