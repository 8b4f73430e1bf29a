"""Exact density-based spatial clustering that avoids all-pairs comparisons in dense areas.

Grid cells are small enough that any two points in a cell are within the radius (Gunawan, "A faster
algorithm for DBSCAN", 2013). Every point in a cell with enough visitors is therefore a core point, and
clusters are connected components of cells, whose number is bounded by the map's extent.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.geo import metres
from lanewise.functions.grids import neighbour_offsets, forward_offsets
from lanewise.operators.components import connected_components
from lanewise.operators.proximity import (
    ROUNDING_MARGIN,
    min_box_distance,
    grid_cell,
    neighbouring_boxes,
    points_within,
    summarise_boxes,
)
from lanewise.workspace import materialize, materialize_with_metrics

# Points within the radius of each other are at most this many cells apart on each axis.
CELL_REACH = 2

# Two boxes with more point pairs than this are subdivided into SPLIT_FACTOR parts per axis before any points
# are compared. After MAX_DEPTH subdivisions a box is under a micrometre wide and is compared directly.
PAIRS_PER_BOX = 10_000
SPLIT_FACTOR = 4
MAX_DEPTH = 12


def _box(radius: float, depth: int = 0) -> Column:
    return F.struct(
        *grid_cell(radius / math.sqrt(2) * (1 - ROUNDING_MARGIN) / SPLIT_FACTOR**depth)
    )


def _find_core_points(visits: DataFrame, radius: float, min_visitors: int) -> DataFrame:
    visits = visits.withColumn("box", _box(radius))
    cells = materialize(
        summarise_boxes(
            visits, (F.count_distinct("visitor") >= min_visitors).alias("busy")
        )
    )
    points = visits.select("box", "x", "y").distinct()

    sparse_cell_pairs = neighbouring_boxes(
        cells.filter("not busy"), cells, neighbour_offsets(2, CELL_REACH), radius
    )
    sparse_cell_core_points = (
        points_within(points, visits, sparse_cell_pairs, radius)
        .groupBy("a")
        .agg(F.count_distinct("b.visitor").alias("visitors"))
        .filter(F.col("visitors") >= min_visitors)
        .select("a.*")
    )
    return points.join(cells.filter("busy"), "box", "semi").unionByName(
        sparse_cell_core_points
    )


def _find_linked_cells(
    points: DataFrame, radius: float, pairs_per_box: int
) -> DataFrame:
    """Return `(src, dst)` edges between cells that have a pair of points within `radius` of each other.

    One such pair is sufficient, and comparing a sample point from each box usually finds it. The remaining
    box pairs are compared point by point if they are small, and subdivided otherwise.
    """
    sample = F.min(F.struct("x", "y", "cell")).alias("sample")
    a, b = F.col("a.sample"), F.col("b.sample")
    samples_in_radius = metres(a["x"] - b["x"], a["y"] - b["y"]) <= radius
    is_linked = F.bool_or(samples_in_radius).over(
        Window.partitionBy(a["cell"], b["cell"])
    )

    boxes = summarise_boxes(points, sample)
    pairs = neighbouring_boxes(boxes, boxes, forward_offsets(2, CELL_REACH), radius)
    edge_dfs = []
    for depth in range(MAX_DEPTH + 1):
        should_split = (F.col("a.size") > pairs_per_box / F.col("b.size")) & F.lit(
            depth < MAX_DEPTH
        )
        outcome = (
            F.when(is_linked, "linked")
            .when(should_split, "divide")
            .otherwise("compare")
        )
        pairs, metrics = materialize_with_metrics(
            pairs.withColumn("outcome", outcome),
            to_divide=F.count_if(F.col("outcome") == "divide"),
        )
        point_pairs = points_within(
            points, points, pairs.filter("outcome = 'compare'"), radius
        )
        edge_dfs.append(point_pairs.select("a.cell", "b.cell"))
        edge_dfs.append(pairs.filter("outcome = 'linked'").select(a["cell"], b["cell"]))
        if not metrics["to_divide"]:
            break

        points = points.withColumns(
            {"parent": F.col("box"), "box": _box(radius, depth + 1)}
        )
        child_boxes = summarise_boxes(points, sample, F.first("parent").alias("parent"))
        pairs = pairs.filter("outcome = 'divide'").selectExpr(
            "a.box AS parent_a", "b.box AS parent_b"
        )
        for side in "ab":
            side_boxes = child_boxes.select(
                F.col("parent").alias(f"parent_{side}"), F.struct("*").alias(side)
            )
            pairs = pairs.join(side_boxes, f"parent_{side}")
        pairs = pairs.select("a", "b").filter(min_box_distance() <= radius)
    return reduce(
        DataFrame.union, (df.toDF("src", "dst") for df in edge_dfs)
    ).distinct()


def density_clusters(
    visits: DataFrame,
    radius: float,
    min_visitors: int,
    pairs_per_box: int = PAIRS_PER_BOX,
) -> DataFrame:
    """Return `(x, y, cluster)` for each core point, given distinct `(x, y, visitor)` rows.

    A core point has at least `min_visitors` distinct visitors within `radius` metres. A cluster is a
    connected set of core points, where two points are adjacent if they are within `radius` of each other.
    """
    core_points = _find_core_points(
        visits.select("x", "y", "visitor"), radius, min_visitors
    )
    points = materialize(
        core_points.withColumn("cell", F.concat_ws("_", "box.cell_x", "box.cell_y"))
    )
    clusters = connected_components(_find_linked_cells(points, radius, pairs_per_box))
    labelled = points.join(clusters, F.col("cell") == F.col("node"), "left")
    return labelled.select("x", "y", F.coalesce("component", "cell").alias("cluster"))
