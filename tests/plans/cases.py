"""Helpers that build synthetic traffic data for the hand-computed test cases."""

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_dataframe, make_observation

# Two neighbouring cells of the city grid, -1_0 and 0_0.
WEST = {"x": 21.86, "y": 43.29}
EAST = {"x": 21.88, "y": 43.29}


def twice(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build an observations DataFrame with a duplicate of every row appended in reverse order."""
    return make_dataframe(spark, rows + rows[::-1])


def position_east(metres: float) -> dict:
    """Return the position the given number of metres east of (0, 0)."""
    return {"x": metres / 81_000, "y": 0.0}


def cell_centre(cell_x: int, cell_y: int) -> dict:
    """Return the centre coordinates of a fine-grid cell."""
    return {"x": (cell_x + 0.5) / 1000, "y": (cell_y + 0.5) / 1000}


def make_trip(vehicle: str, lanes: str) -> list[dict]:
    """Build a trip with one second per lane, accelerating by 1 m/s each second. A dash marks a missing observation."""
    return [
        make_observation(vehicle, second, lane=lane, speed=float(second))
        for second, lane in enumerate(lanes.split())
        if lane != "-"
    ]
