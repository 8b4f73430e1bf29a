"""Running totals per window and location, from which the monitor tables are derived.

Ranking a window requires all its locations, so the totals must be stored in a table anyway. Each micro-batch is
merged into that table, which keeps the stream stateless no matter how late a message arrives.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.functions.pollution import sum_pollution_terms
from lanewise.plans.windows import Windows
from lanewise.schemas import MESSAGES, READING
from lanewise.sinks.live_tables import TableSpec
from lanewise.streaming.job import SHORT_PERIOD, WINDOW_DDL

# The fields that a min or max speed record copies from the window's first message.
FIRST_MESSAGE_SCHEMA = StructType(
    [
        MESSAGES["msg_offset"],
        *(
            field
            for field in READING
            if field.name not in ("vehicle_speed", "location_id")
        ),
    ]
)
SUM_COLUMNS = (
    "count",
    "speed_sum",
    "speed_count",
    "waiting_sum",
    "waiting_count",
    "pollution_sum",
)
RUNNING_TOTALS = TableSpec(
    "standings",
    f"{WINDOW_DDL}, location_id string, count long, speed_sum double, speed_count long, waiting_sum double, "
    "waiting_count long, pollution_sum double, min_speed double, max_speed double, "
    f"first_message {FIRST_MESSAGE_SCHEMA.simpleString()}",
    key=("start_time", "location_id"),
    clock="start_time",
    period_length=2 * SHORT_PERIOD,
    internal=True,
)


def compute_batch_totals(
    readings: DataFrame, windows: Windows, total_cols: Collection[str]
) -> DataFrame:
    """Compute the given `RUNNING_TOTALS` columns for one micro-batch. `readings` needs only their input fields."""
    aggregations = {
        "count": F.count("*"),
        "speed_sum": F.sum("vehicle_speed"),
        "speed_count": F.count("vehicle_speed"),
        "waiting_sum": F.sum("vehicle_waiting"),
        "waiting_count": F.count("vehicle_waiting"),
        "pollution_sum": F.sum(sum_pollution_terms()),
        "min_speed": F.min("vehicle_speed"),
        "max_speed": F.max("vehicle_speed"),
        "first_message": F.min_by(F.struct(*FIRST_MESSAGE_SCHEMA.names), "msg_offset"),
    }
    return windows.by_location(
        readings,
        *(agg.alias(name) for name, agg in aggregations.items() if name in total_cols),
    )


def _derived_metrics() -> dict[str, Column]:
    """Return the averages and `pollution`, which is rounded so that summation order can't affect rankings."""
    return {
        "avg_speed": F.try_divide("speed_sum", "speed_count"),
        "avg_waiting": F.try_divide("waiting_sum", "waiting_count"),
        "pollution": F.round("pollution_sum", 2),
    }


def merge_totals(previous_totals: DataFrame, batch_totals: DataFrame) -> DataFrame:
    """Merge a batch into the running totals, adding averages, `pollution` and a `changed` flag for updated rows."""
    combined = previous_totals.unionByName(
        batch_totals.withColumn("changed", F.lit(True)), allowMissingColumns=True
    )
    totals = combined.groupBy("start_time", "end_time", "location_id").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        F.min("min_speed").alias("min_speed"),
        F.max("max_speed").alias("max_speed"),
        F.min_by("first_message", "first_message.msg_offset").alias("first_message"),
        (F.count("changed") > 0).alias("changed"),
    )
    return totals.withColumns(_derived_metrics())
