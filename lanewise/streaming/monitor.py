"""The traffic monitor: five tables aggregated by location and window in a single pass over the messages.

`max_data` and `min_data` hold a full record with the window's max or min speed, `avg_data` the averages, and
`visits_data` and `pollution_data` each window's top locations. A window is written on its first message and
updated as more arrive, so no window waits for a watermark or is lost when the input ends.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.concurrency import map_concurrently
from lanewise.functions.pollution import SCORE_TERMS
from lanewise.jobs.publish import publish_readings
from lanewise.operators.ranking import top_per_key
from lanewise.plans.readings import decode_messages
from lanewise.plans.windows import TEN_SECONDS, Windows, ranking_order
from lanewise.schemas import READING_COLUMNS
from lanewise.sinks.live_tables import TableSpec
from lanewise.sources.tables import table_path
from lanewise.streaming.job import (
    READING_DDL,
    BatchHandler,
    StreamJob,
    replay_messages,
    window_table_spec,
)
from lanewise.streaming.standings import (
    RUNNING_TOTALS,
    merge_totals,
    compute_batch_totals,
)
from lanewise.workspace import cached, new_folder_path

# The event time at which a replay starts.
REPLAY_START = datetime(2025, 3, 10, 9, 0, 5, tzinfo=UTC)


def _with_row_key(spec: TableSpec) -> TableSpec:
    return replace(spec, columns=f"partition_key string, {spec.columns}")


def row_key(key_cols: Sequence[str]) -> Column:
    """Build a deterministic UUID from the key columns, so that retried writes are idempotent."""
    digest = F.md5(F.to_json(F.struct(*key_cols), {"timeZone": "UTC"}))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


@dataclass(frozen=True)
class MonitorTable:
    """A monitor output table, with the running `totals` it is derived from and the message `fields` they need."""

    spec: TableSpec
    totals: tuple[str, ...]
    fields: tuple[str, ...]
    record_speed: str | None = None
    ranked_by: str | None = None

    def rows(self, running_totals: DataFrame, top: int) -> DataFrame:
        """Return the rows to upsert, given the running totals of all locations in the windows a batch changed."""
        with_location = running_totals.filter(F.isnotnull("location_id"))
        if self.ranked_by:
            rows = top_per_key(
                with_location, ["start_time"], ranking_order(self.ranked_by), top
            )
        else:
            rows = with_location.filter("changed")
        if self.record_speed:
            return rows.select(
                "*", "first_message.*", F.col(self.record_speed).alias("vehicle_speed")
            )
        return rows.withColumn("partition_key", row_key(self.spec.key))


def _speed_records_table(name: str, speed_col: str) -> MonitorTable:
    """Define a min or max speed table. Only the speed is aggregated; other fields come from the first message."""
    return MonitorTable(
        window_table_spec(name, READING_DDL),
        ("first_message", speed_col),
        READING_COLUMNS,
        record_speed=speed_col,
    )


def _ranking_spec(name: str, metric_ddl: str) -> TableSpec:
    """Build a spec keyed by rank, so a plain upsert replaces a location that loses its rank."""
    return _with_row_key(
        window_table_spec(
            name, f"rank int, location_id string, {metric_ddl}", key=("rank",)
        )
    )


MAX_DATA = _speed_records_table("max_data", "max_speed")
MIN_DATA = _speed_records_table("min_data", "min_speed")
AVG_DATA = MonitorTable(
    _with_row_key(
        window_table_spec(
            "avg_data",
            "location_id string, avg_speed double, avg_waiting double, count long",
        )
    ),
    ("speed_sum", "speed_count", "waiting_sum", "waiting_count"),
    ("vehicle_speed", "vehicle_waiting"),
)
VISITS_DATA = MonitorTable(
    _ranking_spec("visits_data", "count long"), (), (), ranked_by="count"
)
POLLUTION_DATA = MonitorTable(
    _ranking_spec("pollution_data", "pollution double"),
    ("pollution_sum",),
    SCORE_TERMS,
    ranked_by="pollution",
)
MONITOR_TABLES = (MAX_DATA, MIN_DATA, AVG_DATA, VISITS_DATA, POLLUTION_DATA)

# Malformed messages and those without a location. They have no key, so they stay in the job's folder, unmirrored.
DEAD_LETTERS = TableSpec(
    "set_aside",
    "msg_offset long, sent_at timestamp, payload string, reason string",
    clock="sent_at",
    internal=True,
)


def keep_window_tables(
    job: StreamJob,
    messages: DataFrame,
    tables: Sequence[MonitorTable] = MONITOR_TABLES,
    windows: Windows = TEN_SECONDS,
    top: int = 3,
    set_aside: bool = False,
    followers: Sequence[BatchHandler] = (),
) -> None:
    """Maintain the given monitor tables, decoding each message once and only the fields they need.

    The `followers` handlers receive the changed running totals, including those of the null location. There is no
    streaming state to evict, so late messages are always counted, regardless of the windows' `lateness`.
    """
    total_cols = {"count", *(total for table in tables for total in table.totals)}
    fields = sorted(
        {"location_id", *(field for table in tables for field in table.fields)}
    )
    totals_table = job.table(RUNNING_TOTALS)
    missing_location = F.isnull("location_id")

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        with ExitStack() as caches:
            if set_aside:
                caches.enter_context(cached(readings))
            batch_totals = caches.enter_context(
                cached(compute_batch_totals(readings, windows, total_cols))
            )
            previous_totals = totals_table.read_sharing(
                batch_totals, ["start_time"], before=batch_id
            )
            merged = caches.enter_context(
                cached(merge_totals(previous_totals, batch_totals))
            )
            if not merged.count():
                return
            writes = {RUNNING_TOTALS: merged.filter("changed")} | {
                table.spec: table.rows(merged, top) for table in tables
            }
            if set_aside:
                reason = F.when(F.col("readable"), "no_location").otherwise(
                    "unreadable"
                )
                writes[DEAD_LETTERS] = readings.filter(missing_location).withColumn(
                    "reason", reason
                )
            map_concurrently(
                job.spark,
                lambda spec: job.table(spec).upsert(writes[spec], batch_id),
                writes,
            )
            for handler in followers:
                handler(merged.filter("changed"), batch_id)

    decoded = decode_messages(messages, fields).withColumn(
        "payload", F.when(missing_location, F.col("payload"))
    )
    job.start("monitor", decoded, process_batch, window=windows.seconds, top=top)


def keep_monitor(
    job: StreamJob, messages: DataFrame, windows: Windows = TEN_SECONDS, top: int = 3
) -> None:
    """Maintain all five tables, dead-lettering messages that are malformed or have no location to `set_aside`."""
    keep_window_tables(job, messages, MONITOR_TABLES, windows, top, set_aside=True)


def keep_wall_clock_monitor(
    job: StreamJob, messages: DataFrame, windows: Windows = TEN_SECONDS, top: int = 3
) -> None:
    """Run `keep_monitor` on processing time, for feeds with unreliable event times.

    The micro-batch timestamp is checkpointed, so a retry writes to the same windows.
    """
    keep_monitor(
        job, messages.withColumn("sent_at", F.current_timestamp()), windows, top
    )


def monitor_overview(job: StreamJob) -> DataFrame:
    """Join the five stored tables into one row per window and location."""
    join_keys = ["start_time", "end_time", "location_id"]
    max_speeds = job.read(MAX_DATA.spec).select(
        *join_keys, F.col("vehicle_speed").alias("max_speed")
    )
    min_speeds = job.read(MIN_DATA.spec).select(
        *join_keys, F.col("vehicle_speed").alias("min_speed")
    )
    visit_ranks = job.read(VISITS_DATA.spec).select(
        *join_keys, F.col("rank").alias("visit_rank")
    )
    pollution_ranks = job.read(POLLUTION_DATA.spec).select(
        *join_keys, F.col("rank").alias("pollution_rank"), "pollution"
    )
    speeds = max_speeds.join(min_speeds, join_keys).join(
        job.read(AVG_DATA.spec).drop("partition_key"), join_keys
    )
    return speeds.join(visit_ranks, join_keys, "left").join(
        pollution_ranks, join_keys, "left"
    )


def _replay_table(spark: SparkSession, data_dir: str, table: MonitorTable) -> DataFrame:
    return replay_messages(spark, data_dir, keep_window_tables, tables=[table]).read(
        table.spec
    )


def stream_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor on the message stream and return its five tables joined together."""
    return monitor_overview(replay_messages(spark, data_dir, keep_monitor))


def replay_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the compact readings with simulated event times and run the monitor on that stream."""
    replay_dir = new_folder_path(spark, "replay")
    publish_readings(
        spark,
        table_path(data_dir, "readings"),
        table_path(replay_dir, "messages"),
        REPLAY_START,
    )
    return stream_monitor_job(spark, replay_dir)


def stream_wall_clock_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor on processing-time windows and return its five tables joined together."""
    return monitor_overview(replay_messages(spark, data_dir, keep_wall_clock_monitor))


def stream_max_speed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per location and window, with its speed replaced by the group's maximum."""
    return _replay_table(spark, data_dir, MAX_DATA)


def stream_min_speed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per location and window, with its speed replaced by the group's minimum."""
    return _replay_table(spark, data_dir, MIN_DATA)


def stream_speed_waiting_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed, mean waiting time and message count per location and window."""
    return _replay_table(spark, data_dir, AVG_DATA)


def stream_top_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three locations with the most messages in each window."""
    return _replay_table(spark, data_dir, VISITS_DATA).drop("partition_key")


def stream_top_polluted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most polluted locations in each window."""
    return _replay_table(spark, data_dir, POLLUTION_DATA).drop("partition_key")
