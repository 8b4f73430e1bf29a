"""Time window aggregations over readings, for both batch and streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.pollution import sum_pollution_terms


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned windows on `sent_at` of length `seconds`: tumbling, or sliding if `slide_seconds` is shorter.

    `lateness` is the watermark delay, such as "10 minutes", after which windows are closed and their state evicted.
    Without it, all late messages are included and a stream keeps one state row per window and key indefinitely.
    """

    seconds: int = 10
    slide_seconds: int | None = None
    lateness: str | None = None

    def totals(
        self, df: DataFrame, keys: Sequence[str], *measures: Column
    ) -> DataFrame:
        """Aggregate `measures` by window and `keys`, adding `start_time` and `end_time`. Empty windows are omitted."""
        if self.lateness:
            df = df.withWatermark("sent_at", self.lateness)
        window = F.window(
            "sent_at",
            f"{self.seconds} seconds",
            f"{self.slide_seconds or self.seconds} seconds",
        )
        bounds = F.col("window.start").alias("start_time"), F.col("window.end").alias(
            "end_time"
        )
        return (
            df.groupBy(window, *keys).agg(*measures).select(*bounds, "*").drop("window")
        )

    def by_location(self, df: DataFrame, *measures: Column) -> DataFrame:
        """Aggregate `measures` by window and `location_id`."""
        return self.totals(df, ["location_id"], *measures)


TEN_SECONDS = Windows()


def traffic_measures(*names: str) -> list[Column]:
    """Return the named aggregate expressions for readings grouped by window and location.

    `count` counts readings (vehicle-seconds), not vehicles. `pollution` is rounded so that
    floating-point summation order can't affect rankings.
    """
    aggregations = {
        "count": F.count("*"),
        "min_speed": F.min("vehicle_speed"),
        "max_speed": F.max("vehicle_speed"),
        "avg_speed": F.avg("vehicle_speed"),
        "avg_waiting": F.avg("vehicle_waiting"),
        "pollution": F.round(F.sum(sum_pollution_terms()), 2),
    }
    return [aggregations[name].alias(name) for name in names]


def ranking_order(measure: str) -> list[Column]:
    """Return the sort order for ranking locations: `measure` descending, ties broken by `location_id` ascending."""
    return [F.desc(measure), F.asc("location_id")]
