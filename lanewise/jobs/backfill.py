"""Backfill the monitor's window tables from stored readings.

The live monitor windows by message send time, so its results depend on replay speed. The backfill
windows by the simulation time in the readings, so its output is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.clock import hour_index
from lanewise.functions.nulls import all_not_null
from lanewise.operators.ranking import rank_within
from lanewise.plans.readings import with_numbers
from lanewise.plans.windows import ranking_order, traffic_measures
from lanewise.sinks.tables import replace_hours
from lanewise.sources.tables import read_table, read_text_readings, table_path
from lanewise.workspace import new_folder_path


def aggregate_simulated_windows(
    readings: DataFrame, seconds: int = 10, hours: Sequence[int] = ()
) -> DataFrame:
    """Compute measures and visit and pollution ranks per window and location, optionally only for `hours`."""
    window_start = F.floor(F.col("timestep_time") / seconds) * float(seconds)
    windowed = readings.filter(all_not_null("location_id", "timestep_time")).withColumn(
        "window_start", window_start
    )
    if hours:
        windowed = windowed.filter(hour_index("window_start").isin(*hours))
    measures = traffic_measures(
        "count", "min_speed", "max_speed", "avg_speed", "avg_waiting", "pollution"
    )
    ranks = {
        "visit_rank": rank_within(["window_start"], ranking_order("count")),
        "pollution_rank": rank_within(["window_start"], ranking_order("pollution")),
    }
    return (
        windowed.groupBy("window_start", "location_id")
        .agg(*measures)
        .withColumns(ranks)
    )


def backfill_windows(
    spark: SparkSession,
    path: str,
    destination: str,
    seconds: int = 10,
    hours: Sequence[int] = (),
) -> DataFrame:
    """Write the window table partitioned by simulation hour and return the full table.

    If `hours` is given, only those partitions are overwritten.
    """
    windows = aggregate_simulated_windows(
        with_numbers(read_text_readings(spark, path)), seconds, hours
    )
    replace_hours(windows, destination, "window_start", hours)
    return read_table(spark, destination, windows.schema)


def backfill_window_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill window statistics and rankings for all stored readings, using simulation time."""
    return backfill_windows(
        spark, table_path(data_dir, "readings"), new_folder_path(spark, "windows")
    )
