"""Archive the message feed and monitor its data quality and lateness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.nulls import all_not_null, or_zero
from lanewise.operators.ordered import running_max
from lanewise.plans.readings import decode_messages
from lanewise.plans.windows import TEN_SECONDS, Windows
from lanewise.schemas import READING_COLUMNS
from lanewise.sinks.live_tables import TableSpec
from lanewise.sources.tables import load
from lanewise.streaming.job import (
    READING_DDL,
    StreamJob,
    replay_messages,
    window_table_spec,
)
from lanewise.workspace import cached

OK = "ok"
INCOMPLETE = "incomplete"
UNREADABLE = "unreadable"
MICROSECONDS = 1_000_000

ENVELOPE_DDL = "msg_offset long, sent_at timestamp, status string"
ARCHIVE = TableSpec("archive", f"{ENVELOPE_DDL}, {READING_DDL}", clock="sent_at")
QUARANTINE = TableSpec("quarantine", f"{ENVELOPE_DDL}, payload string", clock="sent_at")
FEED_HEALTH = window_table_spec(
    "feed_health",
    "message_count long, unreadable long, incomplete long, complete long, payload_bytes long, "
    "first_offset long, last_offset long",
    key=(),
)


def with_status(messages: DataFrame) -> DataFrame:
    """Decode messages and add a `status` column: `unreadable`, `incomplete` if any field is null, or `ok`."""
    status = (
        F.when(~F.col("readable"), UNREADABLE)
        .when(all_not_null(*READING_COLUMNS), OK)
        .otherwise(INCOMPLETE)
    )
    return decode_messages(messages).withColumn("status", status)


def keep_archive(job: StreamJob, messages: DataFrame) -> None:
    """Append parsed messages to `archive`, and unreadable ones with their raw payload to `quarantine`."""
    is_readable = F.col("readable")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            job.table(ARCHIVE).upsert(batch_df.filter(is_readable), batch_id)
            job.table(QUARANTINE).upsert(batch_df.filter(~is_readable), batch_id)

    job.start(
        ARCHIVE.name,
        with_status(messages).withColumn(
            "payload", F.when(~is_readable, F.col("payload"))
        ),
        process_batch,
    )


def keep_feed_health(
    job: StreamJob, messages: DataFrame, windows: Windows = TEN_SECONDS
) -> None:
    """Maintain the `feed_health` table: message counts by status, payload size and offset range per window."""
    status = F.col("status")
    metrics_df = windows.totals(
        with_status(messages),
        [],
        F.count("*").alias("message_count"),
        F.count_if(status == UNREADABLE).alias("unreadable"),
        F.count_if(status == INCOMPLETE).alias("incomplete"),
        F.count_if(status == OK).alias("complete"),
        F.sum(or_zero(F.octet_length("payload"))).alias("payload_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    job.keep(FEED_HEALTH, metrics_df)


def late_drops_by_watermark(
    messages: DataFrame,
    delays: Sequence[int] = (0, 10, 30, 60, 120, 300),
    windows: Windows = TEN_SECONDS,
) -> DataFrame:
    """Count the stored messages that each watermark delay in `delays` (seconds) would drop, to help choose one.

    A message is dropped if, when it arrives, the latest `sent_at` seen is at least that delay past its window's end.
    """
    arrivals_df = messages.select("msg_offset", "sent_at")
    with_max_time_df = running_max(
        arrivals_df, [], ["msg_offset"], F.unix_micros("sent_at"), "clock"
    )
    sent_micros = F.unix_micros("sent_at")
    window_micros = windows.seconds * MICROSECONDS
    lateness_micros = F.col("clock") - (
        sent_micros - F.pmod(sent_micros, window_micros) + window_micros
    )
    drop_counts = [
        F.count_if(lateness_micros >= delay * MICROSECONDS).alias(f"lost_{delay}")
        for delay in delays
    ]
    per_window_df = windows.totals(
        with_max_time_df, [], F.count("*").alias("messages"), *drop_counts
    )

    def summarize_drops(delay: int) -> Column:
        drop_count = F.col(f"lost_{delay}")
        return F.struct(
            F.lit(delay).alias("wait_seconds"),
            or_zero(F.sum(drop_count)).alias("lost_messages"),
            F.count_if(drop_count > 0).alias("affected_windows"),
            F.try_divide(F.sum(drop_count), F.sum("messages")).alias("lost_share"),
        )

    return per_window_df.agg(
        F.array(*map(summarize_drops, delays)).alias("outcomes")
    ).select(F.inline("outcomes"))


def stream_archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the message stream and return every message with its status and parsed fields."""
    job = replay_messages(spark, data_dir, keep_archive)
    return job.read(ARCHIVE).unionByName(
        job.read(QUARANTINE).drop("payload"), allowMissingColumns=True
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-window volume and data quality metrics for the message feed."""
    return replay_messages(spark, data_dir, keep_feed_health).read(FEED_HEALTH)


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many late messages the windowed jobs would drop under six candidate watermark delays."""
    return late_drops_by_watermark(load(spark, data_dir, "messages"))
