"""Store vehicle sketches by location and hour, and roll them up into approximate distinct counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.clock import hour_index
from lanewise.functions.geo import CITY_GRID, Grid
from lanewise.functions.grains import grain
from lanewise.functions.nulls import all_not_null
from lanewise.functions.sketches import union_sketches, vehicle_sketch
from lanewise.plans.seconds import POSITION
from lanewise.sinks.tables import replace_table
from lanewise.sources.tables import load
from lanewise.workspace import new_folder_path


def store_vehicle_sketches(
    observations: DataFrame, destination: str, grid: Grid = CITY_GRID
) -> DataFrame:
    """Write and return one vehicle `sketch` per grid cell and hour."""
    valid_df = observations.filter(all_not_null("vehicle_id", *POSITION))
    grouped = valid_df.groupBy(
        grid.location_id().alias("location_id"), hour_index().alias("hour_index")
    )
    return replace_table(grouped.agg(vehicle_sketch().alias("sketch")), destination)


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles by cell and hour, by cell, by hour and overall, from any subset of sketches."""
    totals = sketches.cube("location_id", "hour_index").agg(
        grain("location_hour", "location", "hour"),
        F.theta_sketch_estimate(union_sketches("sketch")).alias("vehicles"),
    )
    return totals.select("grain", "location_id", "hour_index", "vehicles")


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per grid cell and hour, with rollups that count each vehicle once."""
    observations = load(spark, data_dir, "observations")
    return estimate_distinct_vehicles(
        store_vehicle_sketches(observations, new_folder_path(spark, "sketches"))
    )
