"""Transformations from raw logs to compact, typed and labelled readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import hour_index, second_index
from lanewise.functions.geo import CITY_GRID, Grid
from lanewise.functions.nulls import all_not_null
from lanewise.functions.numbers import parse_number
from lanewise.functions.payloads import parse_payload
from lanewise.functions.pollution import is_polluting, pollution_level, pollution_score
from lanewise.functions.traffic import KMH_PER_MS
from lanewise.schemas import READING_COLUMNS, READING_KEY, READING_NUMBERS

TICKS_PER_SECOND = 1_000_000


def _deduplicate_log(log: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate by vehicle and `tick` (time in integer microseconds), with the row count per key in `count_col`.

    The result is already partitioned for a join on these keys. A floating-point key would cause another
    shuffle, because Spark normalises it again for the join.
    """
    measures = (
        F.first(name).alias(name) for name in log.columns if name not in READING_KEY
    )
    tick = (
        F.rint(F.col("timestep_time") * TICKS_PER_SECOND).try_cast("long").alias("tick")
    )
    return log.groupBy("vehicle_id", tick).agg(*measures, F.count("*").alias(count_col))


def pair_logs(motion: DataFrame, emission: DataFrame) -> DataFrame:
    """Deduplicate and full outer join the logs into one row per vehicle and second, adding `sim_hour`.

    `motion_rows` and `emission_rows` hold each log's row count before deduplication, or null if the key is
    missing from that log. Rows with a null vehicle ID are kept but never matched.
    """
    motion = _deduplicate_log(motion, "motion_rows")
    emission = _deduplicate_log(emission, "emission_rows")
    joined = motion.join(emission, ["vehicle_id", "tick"], "full")
    seconds = joined.withColumn("timestep_time", F.col("tick") / TICKS_PER_SECOND).drop(
        "tick"
    )
    return seconds.withColumn("sim_hour", hour_index().cast("double"))


def to_compact(observations: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Convert observations to the compact 12-column schema, with whole seconds, speed in km/h and a grid cell."""
    conversions = {
        "timestep_time": second_index(),
        "vehicle_speed": F.col("vehicle_speed") * KMH_PER_MS,
        "location_id": grid.location_id(),
    }
    return observations.withColumns(conversions).select(*READING_COLUMNS)


def with_numbers(raw_readings: DataFrame) -> DataFrame:
    """Parse the numeric reading columns from strings to doubles; invalid values become null."""
    numeric_cols = [name for name in raw_readings.columns if name in READING_NUMBERS]
    return raw_readings.withColumns(
        {name: parse_number(F.col(name)) for name in numeric_cols}
    )


def with_labels(readings: DataFrame) -> DataFrame:
    """Add `pollution_score`, its `pollution_index` and the binary `label`; all null if a score input is missing."""
    return (
        readings.withColumn("pollution_score", pollution_score())
        .withColumn("pollution_index", pollution_level(F.col("pollution_score")))
        .withColumn("label", is_polluting().cast("int"))
    )


def decode_messages(
    messages: DataFrame,
    fields: Sequence[str] = READING_COLUMNS,
    filled: Sequence[str] = (),
) -> DataFrame:
    """Parse batch or streaming messages, adding a `readable` flag and the typed `fields`.

    A field is null if it is missing, fails numeric parsing, or the payload is malformed. Rows with a null
    in any of the `filled` columns are dropped.
    """
    # Wrap the parser in a generator (explode) so the payload is parsed once. With a plain column, predicate
    # pushdown would copy the parse expression into every filter on a field.
    parsed = messages.withColumn(
        "fields", F.explode(F.array(parse_payload(F.col("payload"), fields)))
    )
    flattened = parsed.select(
        *messages.columns, F.isnotnull("fields").alias("readable"), "fields.*"
    )
    return with_numbers(flattened).filter(all_not_null(*filled))
