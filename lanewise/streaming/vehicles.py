"""Live tables of each vehicle's deduplicated readings and latest state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.ranking import first_per_key
from lanewise.plans.readings import decode_messages
from lanewise.schemas import READING_COLUMNS, READING_KEY
from lanewise.sinks.live_tables import LiveTable, TableSpec
from lanewise.streaming.job import (
    MESSAGE_DDL,
    SHORT_PERIOD,
    SNAPSHOT_BATCHES,
    StreamJob,
    replay_messages,
)
from lanewise.workspace import cached

MESSAGE_COLUMNS = ("msg_offset", "sent_at", *READING_COLUMNS)

UNIQUE_READINGS = TableSpec(
    "unique_readings", MESSAGE_DDL, READING_KEY, "timestep_time", SHORT_PERIOD
)
VEHICLE_STATES = TableSpec(
    "vehicle_states",
    f"{MESSAGE_DDL}, message_count long",
    ("vehicle_id",),
    snapshot_every=SNAPSHOT_BATCHES,
)


def decode_keyed_readings(messages: DataFrame) -> DataFrame:
    """Decode messages, keeping those with both a vehicle ID and a timestep."""
    return decode_messages(messages, filled=READING_KEY).select(*MESSAGE_COLUMNS)


def upsert_unique_readings(
    table: LiveTable, readings: DataFrame, batch_id: int
) -> None:
    """Upsert the readings that `table` doesn't already contain with the same or a lower `msg_offset`.

    Duplicates can arrive arbitrarily late, so `dropDuplicates` would need unbounded state. Instead, each batch
    is deduplicated against the table, reading only the time partitions that its readings fall in.
    """
    with cached(first_per_key(readings, READING_KEY, ["msg_offset"])) as deduplicated:
        stored = table.read_sharing(deduplicated, READING_KEY, before=batch_id)
        stored_offsets = stored.select(
            *READING_KEY, F.col("msg_offset").alias("stored_offset")
        )
        is_earliest = F.isnull("stored_offset") | (
            F.col("msg_offset") < F.col("stored_offset")
        )
        table.upsert(
            deduplicated.join(stored_offsets, list(READING_KEY), "left").filter(
                is_earliest
            ),
            batch_id,
        )


def keep_unique_readings(job: StreamJob, messages: DataFrame) -> None:
    """Maintain `unique_readings`: the reading with the lowest offset per vehicle and timestep."""
    table = job.table(UNIQUE_READINGS)
    job.start(
        table.spec.name,
        decode_keyed_readings(messages),
        lambda df, batch_id: upsert_unique_readings(table, df, batch_id),
    )


def keep_vehicle_states(job: StreamJob, messages: DataFrame) -> None:
    """Maintain `vehicle_states`: each vehicle's reading with the latest timestep, regardless of arrival order."""
    latest = F.max_by(
        F.struct(*MESSAGE_COLUMNS), F.struct("timestep_time", "msg_offset")
    )
    by_vehicle = decode_keyed_readings(messages).groupBy("vehicle_id")
    states = by_vehicle.agg(latest.alias("latest"), F.count("*").alias("message_count"))
    job.keep(VEHICLE_STATES, states.select("latest.*", "message_count"))


def stream_deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's readings without the duplicates caused by producer retries and replays."""
    return replay_messages(spark, data_dir, keep_unique_readings).read(UNIQUE_READINGS)


def stream_latest_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest known state and message count."""
    return replay_messages(spark, data_dir, keep_vehicle_states).read(VEHICLE_STATES)
