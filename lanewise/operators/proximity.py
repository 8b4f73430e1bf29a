"""Spatial distance joins using a grid index in metres.

In dense areas, points are aggregated into bounding boxes. Boxes are paired with their grid neighbours,
and points are compared only for box pairs that may be within the radius, in tiles of bounded size.
Points have the columns `x` and `y`, in degrees.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.geo import METRES_PER_DEGREE_X, METRES_PER_DEGREE_Y, metres
from lanewise.functions.grids import CellOffset, neighbour_offsets, explode_offsets
from lanewise.operators.hot_keys import find_hot_keys, join_summary, split_by_hot_keys
from lanewise.workspace import materialize

CELL_COLUMNS = ("cell_x", "cell_y")

# At this cell width, a point's search radius overlaps fewer than two cells on average.
RADII_PER_CELL = 6

# Approximate maximum number of points from each box of a pair that one task compares.
POINTS_PER_TILE = 500

# Relative margin on cell sizes, so floating-point error can't put a point on the wrong side of a boundary.
ROUNDING_MARGIN = 1e-6


def grid_cell(side: float, shift: Column | float = 0.0) -> list[Column]:
    """Return `cell_x` and `cell_y` on a `side`-metre grid, for a point offset by `shift` metres on both axes."""
    return [
        F.floor((F.col("x") * METRES_PER_DEGREE_X + shift) / side).alias("cell_x"),
        F.floor((F.col("y") * METRES_PER_DEGREE_Y + shift) / side).alias("cell_y"),
    ]


def summarise_boxes(points: DataFrame, *extra: Column) -> DataFrame:
    """Return the point count, bounds and any `extra` aggregates for each `box`."""
    return points.groupBy("box").agg(
        F.count("*").alias("size"),
        F.min("x").alias("west"),
        F.max("x").alias("east"),
        F.min("y").alias("south"),
        F.max("y").alias("north"),
        *extra,
    )


def min_box_distance() -> Column:
    """Return the minimum distance in metres between the bounding boxes `a` and `b`."""
    a, b = F.col("a"), F.col("b")
    gap_x = F.greatest(a["west"] - b["east"], b["west"] - a["east"], F.lit(0.0))
    gap_y = F.greatest(a["south"] - b["north"], b["south"] - a["north"], F.lit(0.0))
    return metres(gap_x, gap_y)


def neighbouring_boxes(
    left: DataFrame,
    right: DataFrame,
    offsets: Sequence[CellOffset],
    radius: float,
    same: Sequence[str] = (),
) -> DataFrame:
    """Return box summary pairs `(a, b)` that are one of `offsets` apart and may have points within `radius`.

    The `box` struct has the fields `cell_x` and `cell_y`, plus any additional join keys listed in `same`.
    """
    a = F.col("a.box")
    b = F.col("b.box")
    offset = F.col("step")
    condition = [
        a["cell_x"] + offset[0] == b["cell_x"],
        a["cell_y"] + offset[1] == b["cell_y"],
    ]
    condition += [a[name] == b[name] for name in same]
    exploded_left = left.select(
        F.struct("*").alias("a"), explode_offsets(offsets).alias("step")
    )
    pairs = exploded_left.join(right.select(F.struct("*").alias("b")), condition)
    return pairs.filter(min_box_distance() <= radius).select("a", "b")


def _filter_by_distance(pairs: DataFrame, radius: float) -> DataFrame:
    distance = metres(F.col("a.x") - F.col("b.x"), F.col("a.y") - F.col("b.y"))
    return pairs.select("a", "b", distance.alias("distance")).filter(
        F.col("distance") <= radius
    )


def points_within(
    left: DataFrame, right: DataFrame, box_pairs: DataFrame, radius: float
) -> DataFrame:
    """Return `(a, b, distance)` for the points in paired boxes that are at most `radius` metres apart.

    `a` is a row of `left` and `b` is a row of `right`. Dense boxes are split into tiles for comparison. A box's
    points are repartitioned by their own tile before being replicated for each tile of its paired boxes.
    """

    def count_tiles(side: str) -> Column:
        return F.ceil(F.col(f"{side}.size") / POINTS_PER_TILE)

    def tile_and_replicate(points: DataFrame, side: str, other: str) -> DataFrame:
        box_col, tile_col = f"box_{side}", f"tile_{side}"
        partner = F.struct(
            F.col(f"{other}.box").alias(f"box_{other}"),
            count_tiles(other).alias("partner_tiles"),
        )
        boxes = box_pairs.groupBy(F.col(f"{side}.box").alias(box_col)).agg(
            F.max(count_tiles(side)).alias("tiles"),
            F.collect_list(partner).alias("partners"),
        )
        joined = join_summary(
            points.withColumn(box_col, F.col("box")),
            boxes,
            box_col,
            "tiles",
            points.columns,
        )
        tiled = joined.withColumn(
            tile_col, F.pmod(F.xxhash64(*points.columns), "tiles")
        ).repartition(box_col, tile_col)
        paired = tiled.select(*points.columns, box_col, tile_col, F.inline("partners"))
        replicated = paired.withColumn(
            f"tile_{other}", F.explode(F.sequence(F.lit(0), F.col("partner_tiles") - 1))
        )
        return replicated.select(
            "box_a", "box_b", "tile_a", "tile_b", F.struct(*points.columns).alias(side)
        )

    # Force a sort-merge join: a broadcast would defeat the tiling by leaving each dense box in its current task.
    candidates = (
        tile_and_replicate(left, "a", "b")
        .hint("merge")
        .join(
            tile_and_replicate(right, "b", "a"), ["box_a", "box_b", "tile_a", "tile_b"]
        )
    )
    return _filter_by_distance(candidates, radius)


def _pairs_by_cell(
    probes: DataFrame, indexed: DataFrame, radius: float, same: str, different: str
) -> DataFrame:
    point = F.struct(*indexed.drop(*CELL_COLUMNS).columns)
    left = probes.select(same, *CELL_COLUMNS, point.alias("a"))
    right = indexed.select(same, *CELL_COLUMNS, point.alias("b"))
    return _filter_by_distance(
        left.join(right, [same, *CELL_COLUMNS]).filter(
            F.col("a")[different] < F.col("b")[different]
        ),
        radius,
    )


def _pairs_by_box(
    probes: DataFrame, indexed: DataFrame, radius: float, same: str, different: str
) -> DataFrame:
    """Find point pairs within `radius` using bounding box pruning.

    `different` is part of the box key, so points sharing its value are never compared, however many there are.
    """
    box = F.struct(same, different, *grid_cell(radius * (1 + ROUNDING_MARGIN)))
    left = probes.drop(*CELL_COLUMNS).distinct().withColumn("box", box)
    right = indexed.drop(*CELL_COLUMNS).withColumn("box", box)
    box_pairs = neighbouring_boxes(
        summarise_boxes(left),
        summarise_boxes(right),
        neighbour_offsets(2),
        radius,
        [same],
    )
    box_pairs = materialize(
        box_pairs.filter(F.col("a.box")[different] < F.col("b.box")[different])
    )
    point_pairs = points_within(left, right, box_pairs, radius)
    return point_pairs.withColumns(
        {side: F.col(side).dropFields("box") for side in "ab"}
    )


def near_pairs(
    points: DataFrame,
    radius: float,
    same: str,
    different: str,
    crowd_size: int = POINTS_PER_TILE,
) -> DataFrame:
    """Return `(a, b, distance)` for distinct points within `radius` metres with equal `same` and unequal `different`.

    Each point probes the grid cells its search radius overlaps and is compared with the points indexed there.
    This is quadratic per cell, so cells with more than `crowd_size` points use bounding box pruning instead.
    """
    cell_size = radius * RADII_PER_CELL
    search_radius = radius * (1 + ROUNDING_MARGIN)
    probes = points = materialize(points)
    for name, low, high in zip(
        CELL_COLUMNS,
        grid_cell(cell_size, -search_radius),
        grid_cell(cell_size, search_radius),
    ):
        probes = probes.withColumn(name, F.explode(F.sequence(low, high)))
    indexed = points.select("*", *grid_cell(cell_size))

    hot_cells = find_hot_keys(indexed, [same, *CELL_COLUMNS], crowd_size)
    if hot_cells is None:
        return _pairs_by_cell(probes, indexed, radius, same, different)
    regular_dfs, hot_dfs = zip(
        split_by_hot_keys(probes, hot_cells), split_by_hot_keys(indexed, hot_cells)
    )
    join_args = radius, same, different
    return _pairs_by_cell(*regular_dfs, *join_args).union(
        _pairs_by_box(*hot_dfs, *join_args)
    )
