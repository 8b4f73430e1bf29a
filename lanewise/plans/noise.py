"""Standard traffic noise indicators for noise mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.clock import HOUR, hour_index
from lanewise.functions.geo import CITY_GRID, Grid
from lanewise.functions.pollution import decibels, sound_energy
from lanewise.plans.seconds import POSITION, vehicle_seconds
from lanewise.sources.tables import load

EXCEEDED_PERCENTS = (10, 50, 90)


def noise_indicators(observations: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Compute the combined sound level of all vehicles per grid cell and hour, in dB.

    `leq` is the equivalent continuous level over the full hour, and `lmax` is the maximum one-second level.
    `l10`, `l50` and `l90` are the levels exceeded in 10%, 50% and 90% of the seconds with traffic. Sound energy
    is summed per second first, so these exact percentiles run on at most 3,600 values per group.
    """
    location = grid.location_id().alias("location_id")
    level = decibels(F.col("energy"))
    return (
        vehicle_seconds(
            observations, location, "vehicle_noise", filled=[*POSITION, "vehicle_noise"]
        )
        .groupBy("location_id", "timestep_time")
        .agg(F.sum(sound_energy(F.col("vehicle_noise"))).alias("energy"))
        .groupBy("location_id", hour_index().alias("hour_index"))
        .agg(
            F.count("*").alias("traffic_seconds"),
            decibels(F.sum("energy") / HOUR).alias("leq"),
            F.max(level).alias("lmax"),
            *(
                F.percentile(level, 1 - percent / 100).alias(f"l{percent}")
                for percent in EXCEEDED_PERCENTS
            ),
        )
    )


def location_noise_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the equivalent, peak and background noise levels per grid cell and hour."""
    return noise_indicators(load(spark, data_dir, "observations"))
