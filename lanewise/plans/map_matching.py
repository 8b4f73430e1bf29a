"""Map matching: assign lanes to coordinate-only readings using previously observed vehicle positions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.geo import metres
from lanewise.functions.nulls import all_not_null
from lanewise.functions.numbers import parse_number
from lanewise.operators.hot_keys import join_summary
from lanewise.operators.proximity import CELL_COLUMNS, grid_cell
from lanewise.operators.ranking import first_per_key
from lanewise.plans.seconds import POSITION
from lanewise.schemas import READING_KEY
from lanewise.sources.tables import load
from lanewise.workspace import materialize

# Fractions of the radius used in successive search passes. In dense areas the early passes resolve a query point,
# so large cells are only joined where they contain few reference points.
SEARCH_STEPS = (1 / 64, 1 / 8, 1)

# Rounding tolerance: distances are rounded to millimetres, so a point this far beyond the radius may still match.
MILLIMETRE = 0.001

# A query point ("place") is a distinct position with its reading count. It keeps its best match between passes.
PLACE_COLUMNS = ("x", "y", "readings")
MATCH_COLUMNS = ("metres", "vehicle_lane")


def _search_radius(radius: float) -> Column:
    """Return the smaller of `radius` and the best match distance so far, plus the rounding tolerance."""
    return F.least("metres", F.lit(radius)) + MILLIMETRE


def _candidates(
    probes: DataFrame, ref_points: DataFrame, radius: float, cell_size: float, how: str
) -> DataFrame:
    """Join each probe to the reference points in its cell and search radius, adding `metres` and `vehicle_lane`.

    A probe is a query point paired with a grid cell to search.
    """
    distance = metres(F.col("place_x") - F.col("x"), F.col("place_y") - F.col("y"))
    # Compute the reference point's cell in the join condition to avoid shuffling extra columns.
    same_cell = [
        F.col(name) == cell for name, cell in zip(CELL_COLUMNS, grid_cell(cell_size))
    ]
    probes = probes.drop("vehicle_lane").withColumnsRenamed(
        {"x": "place_x", "y": "place_y"}
    )
    pairs = probes.join(
        ref_points, [*same_cell, distance <= _search_radius(radius)], how
    )
    return pairs.withColumns(
        {"metres": F.round(distance, 3), "x": F.col("place_x"), "y": F.col("place_y")}
    )


def _select_nearest_candidate(
    candidates: DataFrame, radius: float, *partition_cols: str
) -> DataFrame:
    """Return each query point with its nearest candidate, or with nulls if none is within `radius`."""
    nearest = first_per_key(
        candidates,
        [*partition_cols, "x", "y"],
        [F.asc_nulls_last(name) for name in MATCH_COLUMNS],
    )
    return nearest.select(
        *PLACE_COLUMNS,
        *(
            F.when(F.col("metres") <= radius, F.col(name)).alias(name)
            for name in MATCH_COLUMNS
        )
    )


def _find_nearest_in_cell(
    query_points: DataFrame, ref_points: DataFrame, radius: float
) -> DataFrame:
    """Like `_find_nearest`, but search only the query point's own cell, so the join and ranking share one shuffle.

    Cells have four times the area of those in `_find_nearest`. A query point is not marked `settled` if its
    search radius crosses the cell boundary.
    """
    cell_size = 4 * (radius + MILLIMETRE)
    nearest = _select_nearest_candidate(
        _candidates(
            query_points.select("*", *grid_cell(cell_size)),
            ref_points,
            radius,
            cell_size,
            "left",
        ),
        radius,
        *CELL_COLUMNS
    )
    min_cell, max_cell = (
        F.array(*grid_cell(cell_size, offset))
        for offset in (-_search_radius(radius), _search_radius(radius))
    )
    return nearest.withColumn(
        "settled", all_not_null("metres") & (min_cell == max_cell)
    )


def _find_nearest(
    query_points: DataFrame, ref_points: DataFrame, radius: float
) -> DataFrame:
    """Return every query point with its nearest reference point within `radius`, if any; matches are `settled`."""
    cell_size = 2 * (radius + MILLIMETRE)
    probes = query_points
    for name, min_cell, max_cell in zip(
        CELL_COLUMNS,
        grid_cell(cell_size, -_search_radius(radius)),
        grid_cell(cell_size, _search_radius(radius)),
    ):
        probes = probes.withColumn(name, F.explode(F.sequence(min_cell, max_cell)))
    candidates = _candidates(probes, ref_points, radius, cell_size, "inner")
    nearest = _select_nearest_candidate(
        candidates.unionByName(
            query_points.select(*PLACE_COLUMNS), allowMissingColumns=True
        ),
        radius,
    )
    return nearest.withColumn("settled", all_not_null("metres"))


def nearest_lanes(
    readings: DataFrame, observations: DataFrame, radius: float = 15.0
) -> DataFrame:
    """Add the `vehicle_lane` of the nearest observed position within `radius`, and its distance in `metres`.

    Ties are broken by the lowest lane ID. Both columns are null if a reading has no position or no match.
    """
    coordinates = [F.col(name).alias(axis) for name, axis in zip(POSITION, "xy")]
    valid_observations = observations.filter(all_not_null("vehicle_lane", *POSITION))
    ref_points = materialize(
        valid_observations.groupBy(*coordinates).agg(
            F.min("vehicle_lane").alias("vehicle_lane")
        )
    )
    query_points = readings.groupBy(*coordinates).agg(F.count("*").alias("readings"))

    initial_radius, *remaining_radii = (fraction * radius for fraction in SEARCH_STEPS)
    query_points = query_points.withColumn("metres", F.lit(None).cast("double"))
    query_points = materialize(
        _find_nearest_in_cell(query_points, ref_points, initial_radius)
    )
    resolved = []
    for search_radius in remaining_radii:
        resolved.append(query_points.filter("settled"))
        query_points = materialize(
            _find_nearest(query_points.filter("not settled"), ref_points, search_radius)
        )

    lane_lookup = (
        reduce(DataFrame.union, [*resolved, query_points])
        .withColumn("place", F.struct("x", "y"))
        .drop("x", "y", "settled")
    )
    keyed_readings = readings.withColumn("place", F.struct(*coordinates))
    return join_summary(
        keyed_readings, lane_lookup, "place", "readings", READING_KEY, "left"
    ).drop("place", "readings")


def match_readings_to_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each compact reading to the lane of the nearest observation within 15 metres."""
    position_cols = (parse_number(F.col(name)).alias(name) for name in POSITION)
    readings = load(spark, data_dir, "readings").select(*READING_KEY, *position_cols)
    matched = nearest_lanes(readings, load(spark, data_dir, "observations"))
    return matched.select(*readings.columns, "vehicle_lane", "metres")
