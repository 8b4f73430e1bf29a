"""Report vehicles that stop sending mid-trip, and mark the report as withdrawn when they resume.

Each vehicle's state is stored as sessions (runs of messages with no gap over the timeout), so a trip is usually one
row. Reports are derived from the gaps after sessions. Each micro-batch writes only the changes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise import schemas
from lanewise.plans.readings import decode_messages
from lanewise.sinks.live_tables import TableSpec
from lanewise.sources.streams import stream_table
from lanewise.sources.tables import table_path
from lanewise.streaming.job import SNAPSHOT_BATCHES, StreamJob, replay_messages
from lanewise.workspace import cached

SILENT, HEARD_AGAIN = "silent", "withdrawn"

# Trip-end events form separate sessions, flagged by `is_end`.
SENDER_KEY = ("vehicle_id", "is_end")
SESSIONS = TableSpec(
    "spells",
    "vehicle_id string, is_end boolean, first_seen timestamp, last_seen timestamp, msg_offset long, location_id string",
    key=(*SENDER_KEY, "first_seen"),
    internal=True,
    snapshot_every=SNAPSHOT_BATCHES,
)
SILENCES = TableSpec(
    "silences",
    "vehicle_id string, last_seen timestamp, location_id string, back_at timestamp, status string",
    key=("vehicle_id", "last_seen"),
    clock="last_seen",
)


def _aggregate_sessions(sessions: DataFrame, group_col: str) -> DataFrame:
    """Aggregate to one session per sender and `group_col` value, keeping the location of its last message."""
    last_message = F.max(F.struct("last_seen", "msg_offset", "location_id")).alias(
        "last"
    )
    aggregated = sessions.groupBy(*SENDER_KEY, group_col).agg(
        F.min("first_seen").alias("first_seen"), last_message
    )
    return aggregated.select(*SENDER_KEY, "first_seen", "last.*")


def _merge_sessions(sessions: DataFrame, timeout: timedelta) -> DataFrame:
    """Merge each sender's sessions that overlap or are at most `timeout` apart."""
    sender_window = Window.partitionBy(*SENDER_KEY).orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "after_silence", F.col("first_seen") > previous_end + timeout
    )
    return _aggregate_sessions(
        flagged.withColumn("spell", F.count_if("after_silence").over(sender_window)),
        "spell",
    )


def _build_silence_reports(
    sessions: DataFrame, as_of_micros: int | None, timeout: timedelta
) -> DataFrame:
    """Build the reports as of `as_of_micros`. `sessions` must hold every session of the vehicles it covers."""
    trip_end = F.min(F.when(F.col("is_end"), F.col("first_seen"))).over(
        Window.partitionBy("vehicle_id")
    )
    next_session_start = F.lead("first_seen").over(
        Window.partitionBy(*SENDER_KEY).orderBy("first_seen")
    )
    gaps = sessions.filter(F.isnotnull("vehicle_id")).withColumn(
        "back_at", F.least(next_session_start, trip_end)
    )
    gap_end = F.coalesce(
        "back_at", F.timestamp_micros(F.lit(as_of_micros).cast("long"))
    )
    timed_out = gaps.filter(~F.col("is_end") & (gap_end > F.col("last_seen") + timeout))
    return timed_out.withColumn(
        "status", F.when(F.isnull("back_at"), SILENT).otherwise(HEARD_AGAIN)
    )


def _max_last_seen_micros(sessions: DataFrame) -> int | None:
    return sessions.agg(F.unix_micros(F.max("last_seen"))).first()[0]


def keep_silences(
    job: StreamJob, messages: DataFrame, trip_ends: DataFrame, silence_seconds: int = 5
) -> None:
    """Maintain `silences`: one report per mid-trip gap of more than `silence_seconds` in a vehicle's messages.

    The current time is the latest event time in either stream. A report is `silent` until the vehicle resumes or
    ends its trip, then `withdrawn`. Reports invalidated by late messages are deleted.
    """
    sessions_table = job.table(SESSIONS)
    reports_table = job.table(SILENCES)
    timeout = timedelta(seconds=silence_seconds)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        # A bucket is too short to contain a timeout, so pre-aggregate and sort only one row per sender and bucket.
        bucketed = events.withColumn(
            "slot", F.floor(F.unix_seconds("first_seen") / silence_seconds)
        )
        with cached(_aggregate_sessions(bucketed, "slot")) as incoming, cached(
            sessions_table.read(before=batch_id)
        ) as stored:
            previous_micros = _max_last_seen_micros(stored)
            current_micros = _max_last_seen_micros(stored.unionByName(incoming))
            was_active = F.unix_micros(F.col("last_seen") + timeout) >= F.lit(
                previous_micros
            ).cast("long")
            # Rows with a null vehicle ID produce no report, but are stored because they advance event time.
            affected_vehicles = (
                stored.filter(was_active)
                .unionByName(incoming)
                .select(F.col("vehicle_id").alias("concerned"))
            )
            previous = stored.join(
                affected_vehicles,
                F.col("vehicle_id").eqNullSafe(F.col("concerned")),
                "semi",
            )
            with cached(
                _merge_sessions(previous.unionByName(incoming), timeout)
            ) as merged:
                sessions_table.replace(previous, merged, batch_id)
                reports_table.replace(
                    _build_silence_reports(previous, previous_micros, timeout),
                    _build_silence_reports(merged, current_micros, timeout),
                    batch_id,
                )

    readings = decode_messages(messages, ["vehicle_id", "location_id"]).withColumn(
        "is_end", F.lit(False)
    )
    events = readings.unionByName(
        trip_ends.withColumn("is_end", F.lit(True)), allowMissingColumns=True
    )
    session_bounds = (
        F.col("sent_at").alias(name) for name in ("first_seen", "last_seen")
    )
    events = events.select(*SENDER_KEY, *session_bounds, "msg_offset", "location_id")
    job.start(SILENCES.name, events, process_batch, silence=silence_seconds)


def stream_silent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every mid-trip message gap of more than five seconds, and whether the vehicle resumed."""
    trip_ends = stream_table(
        spark, table_path(data_dir, "trip_ends"), schemas.TRIP_ENDS
    )
    return replay_messages(spark, data_dir, keep_silences, trip_ends=trip_ends).read(
        SILENCES
    )
