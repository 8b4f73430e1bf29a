"""Traffic motion statistics for square map areas, for a single request or a table of requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.clock import Period, in_period
from lanewise.functions.geo import Area, half_side, in_square
from lanewise.functions.nulls import or_zero
from lanewise.operators.lookups import broadcast_if_small
from lanewise.sources.tables import load

MEASURES = {"speed": "vehicle_speed", "angle": "vehicle_angle", "pos": "vehicle_pos"}
STATISTICS = {
    "max_value": F.max,
    "min_value": F.min,
    "avg_value": F.avg,
    "std_value": F.stddev_samp,
}

# Grid cell size in degrees for joining requests to observations. Equal to the width of the smallest area.
REQUEST_CELL_DEGREES = 0.01


def select_area(
    observations: DataFrame, area: Area, period: Period | None = None
) -> DataFrame:
    """Filter observations to an area and, optionally, a period."""
    in_area = observations.filter(area.contains())
    return in_area.filter(period.contains()) if period else in_area


def _summarise(observations: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = (
        agg_func(column).alias(f"{measure}_{name}")
        for measure, column in MEASURES.items()
        for name, agg_func in STATISTICS.items()
    )
    return observations.groupBy(*keys).agg(F.count("*").alias("row_count"), *agg_exprs)


def _unpivot_measures(summary: DataFrame, *keys: str) -> DataFrame:
    measures = [
        F.struct(
            F.lit(measure).alias("measure"),
            *(F.col(f"{measure}_{name}").alias(name) for name in STATISTICS),
        )
        for measure in MEASURES
    ]
    return summary.select(
        *keys, F.inline(F.array(*measures)), or_zero("row_count").alias("row_count")
    )


def motion_statistics(observations: DataFrame) -> DataFrame:
    """Compute the min, max, mean and sample standard deviation of speed, heading and lane position in one pass.

    Returns one row per measure. The mean heading is arithmetic, not circular. `row_count` includes rows
    whose measure is null.
    """
    return _unpivot_measures(_summarise(observations))


def _cell_index(degrees: Column) -> Column:
    return F.floor(degrees / REQUEST_CELL_DEGREES)


def answer_requests(observations: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute `motion_statistics` for each requested area and period, in one pass over the observations.

    Each request is exploded into the grid cells it overlaps, so an observation is tested only against
    nearby requests.
    """
    request_cells = requests.withColumn("reach", half_side(F.col("area_size")))
    half_width = F.col("reach")
    for axis in "xy":
        center = F.col(f"center_{axis}")
        cells = F.sequence(
            _cell_index(center - half_width), _cell_index(center + half_width)
        )
        request_cells = request_cells.withColumn(f"cell_{axis}", F.explode(cells))

    indexed = observations.withColumns(
        {f"cell_{axis}": _cell_index(F.col(f"vehicle_{axis}")) for axis in "xy"}
    )
    matched = (
        indexed.join(broadcast_if_small(request_cells), ["cell_x", "cell_y"])
        .filter(in_period(F.col("period_start"), F.col("period_length")))
        .filter(in_square(F.col("center_x"), F.col("center_y"), half_width))
    )
    request_stats = requests.join(
        _summarise(matched, "request_id"), "request_id", "left"
    )
    return _unpivot_measures(request_stats, "request_id")


def area_requests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report speed, heading and position statistics for each stored area request."""
    return answer_requests(
        load(spark, data_dir, "observations"), load(spark, data_dir, "area_requests")
    )
