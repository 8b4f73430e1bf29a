"""Data quality checks and gap interpolation for vehicle tracks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.clock import second_index
from lanewise.functions.geo import metres
from lanewise.plans.seconds import POSITION, track_window, vehicle_tracks
from lanewise.sources.tables import load

INTERPOLATED_COLUMNS = (*POSITION, "vehicle_speed")


def _delta_to_next(column: str) -> Column:
    return F.lead(column).over(track_window()) - F.col(column)


def track_faults(observations: DataFrame, max_speed: float = 70) -> DataFrame:
    """Find pairs of consecutive readings that skip seconds or imply a speed above `max_speed` m/s."""
    deltas_df = vehicle_tracks(observations, *POSITION, filled=POSITION).select(
        "vehicle_id",
        second_index().alias("from_time"),
        F.lead(second_index()).over(track_window()).alias("to_time"),
        *(_delta_to_next(column).alias(column) for column in POSITION),
    )
    elapsed_seconds = F.col("to_time") - F.col("from_time")
    distance = metres(F.col("vehicle_x"), F.col("vehicle_y"))
    return deltas_df.select(
        "vehicle_id",
        "from_time",
        "to_time",
        (elapsed_seconds - 1).alias("missing_seconds"),
        distance.alias("metres"),
        (F.try_divide(distance, elapsed_seconds) > max_speed).alias("is_jump"),
    ).filter((F.col("missing_seconds") > 0) | F.col("is_jump"))


def interpolate_gaps(observations: DataFrame, max_step_seconds: int = 10) -> DataFrame:
    """Linearly interpolate position and speed between readings at most `max_step_seconds` apart."""
    step_seconds = _delta_to_next("timestep_time").cast("long")
    tracks_df = vehicle_tracks(
        observations, "vehicle_lane", *INTERPOLATED_COLUMNS, filled=INTERPOLATED_COLUMNS
    ).withColumns(
        {
            "step": F.when(
                step_seconds.between(2, max_step_seconds), step_seconds
            ).otherwise(1),
            **{
                f"{column}_change": _delta_to_next(column)
                for column in INTERPOLATED_COLUMNS
            },
        }
    )
    offset = F.col("offset")

    def interpolate_column(column: str) -> Column:
        interpolated = F.col(column) + F.col(f"{column}_change") * offset / F.col(
            "step"
        )
        return F.when(offset > 0, interpolated).otherwise(F.col(column)).alias(column)

    return tracks_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("step") - 1))
    ).select(
        "vehicle_id",
        (second_index() + offset).alias("timestep_time"),
        "vehicle_lane",
        *map(interpolate_column, INTERPOLATED_COLUMNS),
        (offset > 0).alias("filled"),
    )


def track_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time gaps and implausible position jumps in all tracks."""
    return track_faults(load(spark, data_dir, "observations"))


def fill_track_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tracks, with gaps of up to nine missing seconds filled by interpolation."""
    return interpolate_gaps(load(spark, data_dir, "observations"))
