"""Incrementally join the motion and emission log streams.

A matching record or a duplicate can arrive arbitrarily late, so a stream-stream join would keep both logs in
state indefinitely. Instead, partial readings are stored in a time-partitioned table. Each batch looks up only
the timesteps it contains and adds the newly matched pairs to the totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import schemas
from lanewise.functions.clock import minute_index
from lanewise.functions.nulls import all_not_null
from lanewise.schemas import READING_KEY
from lanewise.sinks.live_tables import TableSpec
from lanewise.sources.streams import stream_table
from lanewise.sources.tables import table_path
from lanewise.streaming.job import SHORT_PERIOD, StreamJob
from lanewise.workspace import cached, new_folder_path

LANE_MINUTE_KEY = ("vehicle_lane", "minute_index")

# `motion_batch` and `emission_batch` are the IDs of the batches in which each side of the join first arrived.
PARTIAL_READINGS = TableSpec(
    "halves",
    "vehicle_id string, timestep_time double, motion_batch long, vehicle_lane string, vehicle_speed double, "
    "emission_batch long, vehicle_co2 double, vehicle_nox double",
    key=READING_KEY,
    clock="timestep_time",
    period_length=2 * SHORT_PERIOD,
    internal=True,
)
LANE_EMISSIONS = TableSpec(
    "lane_emissions",
    "vehicle_lane string, minute_index int, vehicle_seconds long, avg_speed double, co2 double, nox double, "
    "speed_count long",
    key=LANE_MINUTE_KEY,
    clock="minute_index",
    period_length=2,
)


def _merge_partial_readings(df: DataFrame) -> DataFrame:
    """Merge rows by key. Duplicates are identical and each log has its own columns, so `min` is the only or first value."""
    value_cols = (name for name in df.columns if name not in READING_KEY)
    return df.groupBy(*READING_KEY).agg(
        *(F.min(name).alias(name) for name in value_cols)
    )


def _merge_lane_totals(totals: DataFrame) -> DataFrame:
    weighted_avg_speed = F.try_divide(
        F.sum(F.col("avg_speed") * F.col("speed_count")), F.sum("speed_count")
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("vehicle_seconds", "co2", "nox", "speed_count")
    )
    return totals.groupBy(*LANE_MINUTE_KEY).agg(
        weighted_avg_speed.alias("avg_speed"), *sum_exprs
    )


def _compute_lane_totals(matched_readings: DataFrame) -> DataFrame:
    per_second_df = matched_readings.filter(all_not_null("vehicle_lane")).select(
        "vehicle_lane",
        minute_index().alias("minute_index"),
        F.lit(1).alias("vehicle_seconds"),
        F.col("vehicle_speed").alias("avg_speed"),
        F.col("vehicle_co2").alias("co2"),
        F.col("vehicle_nox").alias("nox"),
        F.isnotnull("vehicle_speed").cast("int").alias("speed_count"),
    )
    return _merge_lane_totals(per_second_df)


def keep_lane_emissions(job: StreamJob, motion: DataFrame, emission: DataFrame) -> None:
    """Maintain the `lane_emissions` table: matched vehicle-seconds, mean speed, CO2 and NOx per lane and simulated minute."""
    partials_table = job.table(PARTIAL_READINGS)
    totals_table = job.table(LANE_EMISSIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("long")
        is_motion = F.col("is_motion")
        arrival_cols = {
            "motion_batch": F.when(is_motion, batch_id_col),
            "emission_batch": F.when(~is_motion, batch_id_col),
        }
        with cached(
            batch_df.withColumns(arrival_cols).drop("is_motion")
        ) as incoming_df:
            existing_df = partials_table.read_sharing(
                incoming_df, READING_KEY, before=batch_id
            )
            with cached(
                _merge_partial_readings(existing_df.unionByName(incoming_df))
            ) as merged_df:
                partials_table.upsert(merged_df, batch_id)
                increments_df = _compute_lane_totals(
                    merged_df.filter(
                        all_not_null(*arrival_cols)
                        & (F.greatest(*arrival_cols) == batch_id)
                    )
                )
                prev_totals_df = totals_table.read_sharing(
                    increments_df, LANE_MINUTE_KEY, before=batch_id
                )
                totals_table.upsert(
                    _merge_lane_totals(prev_totals_df.unionByName(increments_df)),
                    batch_id,
                )

    motion = motion.select(
        *READING_KEY, "vehicle_lane", "vehicle_speed", F.lit(True).alias("is_motion")
    )
    emission = emission.select(
        *READING_KEY, "vehicle_co2", "vehicle_nox", F.lit(False).alias("is_motion")
    )
    combined_df = motion.unionByName(emission, allowMissingColumns=True)
    job.start(
        LANE_EMISSIONS.name,
        combined_df.filter(all_not_null(*READING_KEY)),
        process_batch,
    )


def stream_join_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the motion and emission logs as streams and return emissions per lane and minute."""
    job = StreamJob(spark, new_folder_path(spark, "lane-emissions"))
    motion_df = stream_table(
        spark, table_path(data_dir, "motion_export"), schemas.MOTION
    )
    emission_df = stream_table(
        spark, table_path(data_dir, "emission_export"), schemas.EMISSION
    )
    keep_lane_emissions(job, motion_df, emission_df)
    return job.wait().read(LANE_EMISSIONS).drop("speed_count")
