"""Bounding boxes, grids and distances. Coordinates are degrees of longitude (x) and latitude (y)."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Half the side length of a report's bounding box in degrees, by size name. Unknown names default to SMALL.
HALF_SIDES = {"SMALL": 0.005, "MEDIUM": 0.01, "LARGE": 0.02, "ENORMOUS": 0.05}
DEFAULT_HALF_SIDE = HALF_SIDES["SMALL"]

# Length of one degree at the city's latitude. A planar approximation is sufficient at city scale.
METRES_PER_DEGREE_X = 81_000
METRES_PER_DEGREE_Y = 111_000

FINE_CELLS_PER_DEGREE = 1000


def half_side(size: Column) -> Column:
    """Map a size name to half the side length of its square, in degrees."""
    size_cases = (F.when(size == name, degrees) for name, degrees in HALF_SIDES.items())
    return F.coalesce(*size_cases, F.lit(DEFAULT_HALF_SIDE))


def in_square(center_x: Column, center_y: Column, half_size: Column) -> Column:
    """Return whether a reading is strictly inside the square extending `half_size` degrees from a centre."""
    x, y = F.col("vehicle_x"), F.col("vehicle_y")
    return (
        (x > center_x - half_size)
        & (x < center_x + half_size)
        & (y > center_y - half_size)
        & (y < center_y + half_size)
    )


@dataclass(frozen=True)
class Area:
    """A square bounding box defined by its centre and a size name."""

    x: float
    y: float
    size: str = "SMALL"

    def contains(self) -> Column:
        """Return whether a reading is in the area. The bounds are constant-folded, allowing predicate pushdown."""
        return in_square(F.lit(self.x), F.lit(self.y), half_side(F.lit(self.size)))


@dataclass(frozen=True)
class Grid:
    """An unbounded grid whose cells serve as locations."""

    origin_x: float
    origin_y: float
    cell_width: float
    cell_height: float

    def location_id(self) -> Column:
        """Return a reading's cell id as `<column>_<row>`, or null if a coordinate is missing."""
        column = F.floor((F.col("vehicle_x") - self.origin_x) / self.cell_width)
        row = F.floor((F.col("vehicle_y") - self.origin_y) / self.cell_height)
        return F.concat(column.cast("string"), F.lit("_"), row.cast("string"))


CITY_GRID = Grid(origin_x=21.87, origin_y=43.28, cell_width=0.025, cell_height=0.02)

# The two areas covered by the predefined reports.
EAST_CENTRE = Area(21.91, 43.32, "SMALL")
CITY_CENTRE = Area(21.895337, 43.321110, "MEDIUM")


def fine_cell() -> list[Column]:
    """Return a reading's `cell_x` and `cell_y` on the fine grid, whose cells are about a city block wide."""
    return [
        F.floor(F.col("vehicle_x") * FINE_CELLS_PER_DEGREE).alias("cell_x"),
        F.floor(F.col("vehicle_y") * FINE_CELLS_PER_DEGREE).alias("cell_y"),
    ]


def metres(degrees_x: Column, degrees_y: Column) -> Column:
    """Convert a displacement in degrees to a Euclidean distance in metres."""
    east = degrees_x * METRES_PER_DEGREE_X
    north = degrees_y * METRES_PER_DEGREE_Y
    return F.sqrt(east * east + north * north)
