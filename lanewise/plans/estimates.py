"""Approximate aggregations using sketches, whose size is independent of the input row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.nulls import all_not_null
from lanewise.sources.tables import load

POLLUTANTS = ("co", "co2", "hc", "nox", "pmx", "noise")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# This many counters keep the error in a lane's count below 0.05% of the hour's rows.
LANE_COUNTERS = 6000
COUNT_SLACK = 0.001


def emission_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each pollutant's rate per emission class."""
    summaries = [
        F.struct(
            F.lit(pollutant).alias("pollutant"),
            F.count(f"vehicle_{pollutant}").alias("value_count"),
            F.percentile_approx(
                f"vehicle_{pollutant}", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("at"),
        )
        for pollutant in POLLUTANTS
    ]
    by_class = observations.filter(all_not_null("vehicle_eclass")).groupBy(
        "vehicle_eclass"
    )
    stats = by_class.agg(F.array(*summaries).alias("summaries")).select(
        "vehicle_eclass", F.inline("summaries")
    )
    quantiles = {name: F.col("at")[index] for index, name in enumerate(QUANTILES)}
    return stats.filter(F.col("value_count") > 0).withColumns(quantiles).drop("at")


def heavy_hitter_lanes(observations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find lanes with at least `min_share` of an hour's rows; lanes just below the threshold may also appear.

    Each task emits one frequent-items sketch per hour, so state and shuffle size don't grow with lane cardinality.
    """
    if min_share <= 2 * COUNT_SLACK:
        raise ValueError(
            f"the sketch can't tell shares of {2 * COUNT_SLACK} or less from noise"
        )
    relaxed_share = min_share - COUNT_SLACK
    max_lanes = int(1 / (relaxed_share - COUNT_SLACK)) + 1
    top_lanes = F.call_function(
        "approx_top_k", F.col("vehicle_lane"), F.lit(max_lanes), F.lit(LANE_COUNTERS)
    )
    return (
        observations.filter(all_not_null("sim_hour", "vehicle_lane"))
        .groupBy("sim_hour")
        .agg(F.count("*").alias("hour_rows"), top_lanes.alias("lanes"))
        .select(
            "sim_hour",
            "hour_rows",
            F.inline("lanes").alias("vehicle_lane", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= F.col("hour_rows") * relaxed_share)
        .select("sim_hour", "vehicle_lane", "hour_rows", "estimated_rows")
    )


def approx_emission_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate emission rate quantiles by emission class and pollutant."""
    return emission_quantiles(load(spark, data_dir, "observations"))


def approx_busiest_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lanes estimated to carry at least 1% of each hour's traffic."""
    return heavy_hitter_lanes(load(spark, data_dir, "observations"))
