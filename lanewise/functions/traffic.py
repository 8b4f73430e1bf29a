"""Traffic engineering constants and column expressions shared across analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KMH_PER_MS = 3.6

# A vehicle below this speed is considered stationary.
STANDING_THRESHOLD_MS = 0.1
STANDING_THRESHOLD_KMH = 0.36

# Bit flags in `vehicle_signals`.
RIGHT_INDICATOR = 1
LEFT_INDICATOR = 2

# Lanes are named `<road>_<lane number>`.
LANE_SUFFIX = r"_([0-9]++)\z"


def is_standing() -> Column:
    """Return whether the vehicle is stationary, or null if its speed is null."""
    return F.col("vehicle_speed") < STANDING_THRESHOLD_MS


def road_of(lane: Column | str) -> Column:
    """Extract the road from a lane name. Names without a lane number are returned unchanged."""
    return F.regexp_replace(lane, LANE_SUFFIX, "")


def lane_number(lane: Column | str) -> Column:
    """Extract the lane number from a lane name, or null if it has none."""
    return F.regexp_extract(lane, LANE_SUFFIX, 1).try_cast("int")
