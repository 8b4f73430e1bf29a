"""Simulation time expressions. `timestep_time` holds the seconds since the start of a run."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600

# Partition column for tables partitioned by simulation hour.
HOUR_PARTITION = "run_hour"


def second_index() -> Column:
    """Return a reading's simulation time in whole seconds."""
    return F.col("timestep_time").try_cast("long")


def minute_index() -> Column:
    """Return a reading's zero-based simulation minute."""
    return F.floor(F.col("timestep_time") / MINUTE).try_cast("int")


def hour_index(seconds_col: str = "timestep_time") -> Column:
    """Return the zero-based simulation hour for `seconds_col`."""
    return F.floor(F.col(seconds_col) / HOUR).try_cast("int")


def in_period(start: Column, length: Column) -> Column:
    """Return whether a reading is strictly inside the period. A null `start` or `length` matches all rows."""
    second = F.col("timestep_time")
    return (
        start.isNull()
        | length.isNull()
        | ((second > start) & (second < start + length))
    )


@dataclass(frozen=True)
class Period:
    """An interval of simulation time in seconds, with both bounds exclusive."""

    start: float
    length: float

    @property
    def end(self) -> float:
        """The exclusive upper bound, in seconds."""
        return self.start + self.length

    def contains(self) -> Column:
        """Return whether a reading is in the period. The bounds are constant-folded, allowing predicate pushdown."""
        return in_period(F.lit(float(self.start)), F.lit(float(self.length)))
