"""Detect each time a vehicle enters or exits a geofenced area.

A late reading can add, move or remove a crossing, so the inside/outside state of every reading is stored.
Each batch recomputes the crossings of its vehicles, starting from each vehicle's earliest new reading.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import MINUTE
from lanewise.functions.geo import EAST_CENTRE, Area
from lanewise.operators.ranking import first_per_key
from lanewise.plans.readings import decode_messages
from lanewise.plans.seconds import POSITION, track_window
from lanewise.schemas import READING_KEY
from lanewise.sinks.live_tables import TableSpec
from lanewise.streaming.job import (
    SHORT_PERIOD,
    SNAPSHOT_BATCHES,
    StreamJob,
    replay_messages,
)
from lanewise.streaming.vehicles import upsert_unique_readings
from lanewise.workspace import cached

ENTER, EXIT = "enter", "exit"

SIDES = TableSpec(
    "sides",
    "vehicle_id string, timestep_time double, msg_offset long, inside boolean",
    key=READING_KEY,
    clock="timestep_time",
    period_length=SHORT_PERIOD,
    internal=True,
)
CROSSINGS = TableSpec(
    "crossings",
    "vehicle_id string, timestep_time double, crossing string, msg_offset long, seconds_inside double",
    key=READING_KEY,
    clock="timestep_time",
    period_length=SHORT_PERIOD,
)
# Vehicles whose latest crossing is an entry. Avoids scanning the full crossing history in each batch.
OCCUPANTS = TableSpec(
    "occupants",
    "vehicle_id string, entered double",
    ("vehicle_id",),
    internal=True,
    snapshot_every=SNAPSHOT_BATCHES,
)


def find_crossings(readings: DataFrame) -> DataFrame:
    """Return the readings at which `inside` changes, assuming each vehicle starts outside.

    A producer may send any number of readings per second, so tracks are first reduced within each
    minute. This leaves one reading per vehicle and minute, plus the crossings.
    """
    event_time = F.col("timestep_time")
    is_inside = F.col("inside")
    minute_window = Window.partitionBy(
        "vehicle_id", F.floor(event_time / MINUTE)
    ).orderBy(event_time)
    transitions_df = (
        readings.withColumn(
            "may_change", ~is_inside.eqNullSafe(F.lag(is_inside).over(minute_window))
        )
        .filter("may_change")
        .withColumn(
            "changes", is_inside != F.lag(is_inside, default=False).over(track_window())
        )
        .filter("changes")
    )
    return transitions_df.select(
        *READING_KEY,
        F.when(is_inside, ENTER).otherwise(EXIT).alias("crossing"),
        "msg_offset",
        F.when(~is_inside, event_time - F.lag(event_time).over(track_window())).alias(
            "seconds_inside"
        ),
    )


def _open_entries(later_crossings: DataFrame, occupants: DataFrame) -> DataFrame:
    """Return the entry reading of each vehicle that was inside the area before its `later_crossings`.

    If the first later crossing is an exit, its dwell time gives the entry time. With no later crossing, use `occupants`.
    """
    event_time = F.col("timestep_time")
    candidates_df = later_crossings.select(
        "vehicle_id",
        (event_time - F.col("seconds_inside")).alias("entered"),
        event_time,
    )
    candidates_df = candidates_df.unionByName(occupants, allowMissingColumns=True)
    entries_df = first_per_key(
        candidates_df, ["vehicle_id"], [event_time.asc_nulls_last()]
    ).filter(F.isnotnull("entered"))
    return entries_df.select(
        "vehicle_id",
        F.col("entered").alias("timestep_time"),
        F.lit(True).alias("inside"),
    )


def keep_crossings(
    job: StreamJob, messages: DataFrame, area: Area = EAST_CENTRE
) -> None:
    """Maintain the `crossings` table: every entry to and exit from `area`, in simulation time order."""
    sides_table = job.table(SIDES)
    crossings_table = job.table(CROSSINGS)
    occupants_table = job.table(OCCUPANTS)

    def recompute_crossings(start_times_df: DataFrame, batch_id: int) -> None:
        existing_df = crossings_table.read_each_since(
            start_times_df, "vehicle_id", before=batch_id
        )
        prev_occupants_df = occupants_table.read(before=batch_id).join(
            start_times_df, "vehicle_id", "semi"
        )
        tracks_df = sides_table.read_each_since(start_times_df, "vehicle_id")
        tracks_df = tracks_df.unionByName(
            _open_entries(existing_df, prev_occupants_df), allowMissingColumns=True
        )
        with cached(find_crossings(tracks_df)) as crossings_df:
            # Entries that predate the new readings have a null offset here and are already stored.
            crossings_table.replace(
                existing_df, crossings_df.filter(F.isnotnull("msg_offset")), batch_id
            )
            open_entries_df = first_per_key(
                crossings_df, ["vehicle_id"], [F.desc("timestep_time")]
            ).filter(F.col("crossing") == ENTER)
            occupants_table.replace(
                prev_occupants_df,
                open_entries_df.withColumnRenamed("timestep_time", "entered"),
                batch_id,
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_unique_readings(sides_table, batch_df, batch_id)
        with cached(
            sides_table.read_batch(batch_id)
            .groupBy("vehicle_id")
            .agg(F.min("timestep_time").alias("since"))
        ) as start_times_df:
            if not start_times_df.isEmpty():
                recompute_crossings(start_times_df, batch_id)

    required_cols = [*READING_KEY, *POSITION]
    positions_df = decode_messages(messages, required_cols, filled=required_cols)
    job.start(
        CROSSINGS.name,
        positions_df.select(
            *READING_KEY, "msg_offset", area.contains().alias("inside")
        ),
        process_batch,
    )


def stream_area_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries to and exits from the small square area east of the centre."""
    return replay_messages(spark, data_dir, keep_crossings).read(CROSSINGS)
