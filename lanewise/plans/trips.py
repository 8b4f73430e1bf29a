"""Trip aggregations. Each vehicle has a single trip, from its first reading to its last."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import hour_index, minute_index, second_index
from lanewise.functions.geo import CITY_GRID, Grid
from lanewise.functions.nulls import all_not_null, or_zero
from lanewise.functions.traffic import is_standing
from lanewise.operators.runs import group_runs
from lanewise.plans.seconds import POSITION, vehicle_tracks
from lanewise.sources.tables import load


def _time_span() -> list[Column]:
    return [
        F.min(second_index()).alias("first_time"),
        F.max(second_index()).alias("last_time"),
    ]


def summarise_trips(observations: DataFrame) -> DataFrame:
    """Aggregate each vehicle's time range, first and last lane, distance, speeds, emissions and standing time."""
    value_cols = [
        "vehicle_lane",
        "vehicle_odometer",
        "vehicle_speed",
        "vehicle_co2",
        "vehicle_fuel",
    ]
    time_if_lane_known = F.when(all_not_null("vehicle_lane"), F.col("timestep_time"))
    return (
        vehicle_tracks(observations, *value_cols)
        .groupBy("vehicle_id")
        .agg(
            *_time_span(),
            F.count("*").alias("seconds_seen"),
            F.min_by("vehicle_lane", time_if_lane_known).alias("first_lane"),
            F.max_by("vehicle_lane", time_if_lane_known).alias("last_lane"),
            (F.max("vehicle_odometer") - F.min("vehicle_odometer")).alias("distance"),
            F.avg("vehicle_speed").alias("avg_speed"),
            F.max("vehicle_speed").alias("max_speed"),
            F.sum("vehicle_co2").alias("co2"),
            F.sum("vehicle_fuel").alias("fuel"),
            F.count_if(is_standing()).alias("standing_seconds"),
        )
    )


def find_stops(observations: DataFrame) -> DataFrame:
    """Group each vehicle's consecutive standing seconds into stops, with start position and idling CO2."""
    standing_df = vehicle_tracks(
        observations.filter(is_standing()), "vehicle_lane", "vehicle_pos", "vehicle_co2"
    )
    stops_df = group_runs(standing_df, ["vehicle_id"], second_index()).agg(
        *_time_span(),
        F.count("*").alias("seconds"),
        F.min_by("vehicle_lane", "timestep_time").alias("vehicle_lane"),
        F.min_by("vehicle_pos", "timestep_time").alias("vehicle_pos"),
        F.sum("vehicle_co2").alias("idle_co2"),
    )
    return stops_df.drop("run")


def trips_between_cells(observations: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Aggregate trip counts and durations by departure hour, origin cell and destination cell."""
    # Duplicate readings don't affect first or last values, so skip deduplication and avoid its shuffle.
    with_cell_df = observations.filter(
        all_not_null("vehicle_id", *POSITION)
    ).withColumn("cell", grid.location_id())
    trips_df = with_cell_df.groupBy("vehicle_id").agg(
        *_time_span(),
        F.min_by("cell", "timestep_time").alias("origin"),
        F.max_by("cell", "timestep_time").alias("destination"),
    )
    duration = F.col("last_time") - F.col("first_time")
    return trips_df.groupBy(
        hour_index("first_time").alias("hour_index"), "origin", "destination"
    ).agg(
        F.count("*").alias("trips"),
        F.avg(duration).alias("avg_seconds"),
        F.max(duration).alias("max_seconds"),
    )


def _active_minutes(observations: DataFrame) -> DataFrame:
    vehicle_minutes_df = (
        vehicle_tracks(observations, "vehicle_speed")
        .groupBy("vehicle_id", minute_index().alias("minute"))
        .agg(
            F.sum("vehicle_speed").alias("speed_sum"),
            F.count("vehicle_speed").alias("speeds"),
        )
    )
    window = Window.partitionBy("vehicle_id").orderBy("minute")
    trip_flags = {
        "starts": F.lag("minute").over(window).isNull(),
        "finishes": F.lead("minute").over(window).isNull(),
    }
    return (
        vehicle_minutes_df.withColumns(trip_flags)
        .groupBy("minute")
        .agg(
            F.count("*").alias("vehicles"),
            F.count_if("starts").alias("started"),
            F.count_if("finishes").alias("finished"),
            F.sum("speed_sum").alias("speed_sum"),
            F.sum("speeds").alias("speeds"),
        )
    )


def load_timeline(observations: DataFrame) -> DataFrame:
    """Return mean speed and counts of observed, started, finished and on-road vehicles for every simulation minute.

    The unpartitioned windows process at most one row per minute, regardless of traffic volume.
    """
    active_df = _active_minutes(observations)
    minute = F.col("minute")
    gap_end = F.coalesce(F.lead(minute).over(Window.orderBy(minute)) - 1, minute)
    is_active = F.col("minute_index") == minute
    all_minutes_df = (
        active_df.withColumn("until", gap_end)
        .withColumn("minute_index", F.explode(F.sequence(minute, "until")))
        .withColumns(
            {
                name: or_zero(F.when(is_active, F.col(name)))
                for name in active_df.drop("minute").columns
            }
        )
    )
    timeline_window = Window.orderBy("minute_index")
    window_15min = timeline_window.rowsBetween(-14, Window.currentRow)
    return all_minutes_df.select(
        "minute_index",
        "vehicles",
        "started",
        "finished",
        F.sum(F.col("started") - F.col("finished"))
        .over(timeline_window)
        .alias("on_road"),
        F.try_divide("speed_sum", "speeds").alias("avg_speed"),
        F.try_divide(
            F.sum("speed_sum").over(window_15min), F.sum("speeds").over(window_15min)
        ).alias("avg_speed_15min"),
    )


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one trip summary per vehicle."""
    return summarise_trips(load(spark, data_dir, "observations"))


def stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vehicle stop with its location, duration and idling CO2."""
    return find_stops(load(spark, data_dir, "observations"))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and durations between grid cells by departure hour."""
    return trips_between_cells(load(spark, data_dir, "observations"))


def network_load_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of vehicles on the road and their mean speed for each minute."""
    return load_timeline(load(spark, data_dir, "observations"))
