"""Deduplication of readings to one row per vehicle and second, the grain of most analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanewise.functions.nulls import all_not_null
from lanewise.operators.hot_keys import find_hot_keys, split_by_hot_keys
from lanewise.schemas import READING_KEY

POSITION = ("vehicle_x", "vehicle_y")

# A twelve-hour simulation has 43,200 seconds, so a vehicle above this row count has many duplicates.
MAX_TRACK_ROWS = 50_000


def vehicle_seconds(
    df: DataFrame, *columns: Column | str, filled: Sequence[str] = ()
) -> DataFrame:
    """Return one row per vehicle and second with `columns`, dropping rows with nulls in `vehicle_id` or `filled`.

    Rows with the same vehicle and second are duplicates, so it is safe to deduplicate after the projection.
    This shuffles fewer columns, and partial aggregation removes duplicates within each task before the shuffle.
    """
    return (
        df.filter(all_not_null("vehicle_id", *filled))
        .select(*READING_KEY, *columns)
        .distinct()
    )


def track_window() -> WindowSpec:
    """Return a window partitioned by vehicle and ordered by time.

    Track length is bounded by the simulation duration, regardless of traffic volume.
    """
    return Window.partitionBy("vehicle_id").orderBy("timestep_time")


def vehicle_tracks(
    df: DataFrame, *columns: Column | str, filled: Sequence[str] = ()
) -> DataFrame:
    """Return the same rows as `vehicle_seconds`, partitioned and sorted for `track_window` to save a shuffle.

    The window sort makes duplicates adjacent, so they can be detected with `lag`. Only hot keys (vehicles
    with enough duplicates to overload a task) are deduplicated beforehand.
    """
    valid_df = df.filter(all_not_null("vehicle_id"))
    selected_df = valid_df.filter(all_not_null(*filled)).select(*READING_KEY, *columns)
    hot_keys = find_hot_keys(valid_df, ["vehicle_id"], MAX_TRACK_ROWS)
    if hot_keys is not None:
        regular_df, skewed_df = split_by_hot_keys(selected_df, hot_keys)
        selected_df = regular_df.union(skewed_df.distinct())
    is_first = ~F.col("timestep_time").eqNullSafe(
        F.lag("timestep_time").over(track_window())
    )
    return (
        selected_df.withColumn("is_first", is_first).filter("is_first").drop("is_first")
    )
