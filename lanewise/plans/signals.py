"""Estimation of traffic signal cycle lengths from queue release times."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions.traffic import is_standing
from lanewise.operators.ranking import first_per_key
from lanewise.plans.roads import follows_directly, road_seconds
from lanewise.plans.seconds import track_window
from lanewise.sources.tables import load

# Maximum gap in seconds between consecutive departures from the same queue.
QUEUE_HEADWAY = 15

# Releases with a 100 s period also fit 50 s, so prefer a multiple that scores at least this fraction of the best fit.
MULTIPLE_FIT = 0.85

FALSE_ALARM_PROBABILITY = 0.01


def queue_releases(observations: DataFrame) -> DataFrame:
    """Return the `road` and departure time of the first vehicle in each queue."""
    is_departure = (
        follows_directly() & F.lag(is_standing()).over(track_window()) & ~is_standing()
    )
    departures_df = (
        road_seconds(observations, "vehicle_speed")
        .withColumn("moves_off", is_departure)
        .filter("moves_off")
        .select(F.col("road_before").alias("road"), "timestep_time")
        .distinct()
    )
    prev_time = F.lag("timestep_time", default=-math.inf).over(
        Window.partitionBy("road").orderBy("timestep_time")
    )
    is_queue_leader = F.col("timestep_time") - prev_time > QUEUE_HEADWAY
    return (
        departures_df.withColumn("leads_queue", is_queue_leader)
        .filter("leads_queue")
        .drop("leads_queue")
    )


def signal_cycles(
    observations: DataFrame,
    min_cycle: int = 30,
    max_cycle: int = 180,
    min_releases: int = 5,
) -> DataFrame:
    """Estimate the signal cycle length in seconds for each road with at least `min_releases` queue releases.

    Release times are converted to phase angles for each candidate cycle. `regularity` is their mean resultant
    length: 1 if all have the same phase, near 0 if they are uniformly distributed. `chance` is the p-value of
    the Rayleigh test (small-sample approximation, Bonferroni-corrected for the number of candidate cycles),
    and `fixed_time` is true when it is below `FALSE_ALARM_PROBABILITY`.
    """
    cycle = F.col("cycle_seconds")
    regularity = F.col("regularity")
    phase = 2 * math.pi * F.col("timestep_time") / cycle
    fits_df = (
        queue_releases(observations)
        .withColumn(
            "cycle_seconds", F.explode(F.sequence(F.lit(min_cycle), F.lit(max_cycle)))
        )
        .groupBy("road", cycle)
        .agg(
            F.count("*").alias("releases"),
            F.round(F.hypot(F.avg(F.cos(phase)), F.avg(F.sin(phase))), 6).alias(
                "regularity"
            ),
        )
        .filter(F.col("releases") >= min_releases)
        .withColumn(
            "best", F.max(F.struct(regularity, cycle)).over(Window.partitionBy("road"))
        )
    )
    is_multiple = cycle % F.col("best.cycle_seconds") == 0
    candidates_df = fits_df.filter(
        is_multiple & (regularity >= MULTIPLE_FIT * F.col("best.regularity"))
    ).drop("best")
    n = F.col("releases")
    p_value = F.exp(
        F.sqrt(1 + 4 * n + 4 * n * n * (1 - regularity * regularity)) - (1 + 2 * n)
    )
    adjusted_p_value = F.least((max_cycle - min_cycle + 1) * p_value, F.lit(1.0))
    significance_cols = {
        "chance": adjusted_p_value,
        "fixed_time": adjusted_p_value < FALSE_ALARM_PROBABILITY,
    }
    return first_per_key(candidates_df, ["road"], [cycle.desc()]).withColumns(
        significance_cols
    )


def signal_cycle_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cycle length of the traffic signal at the end of each road where queues form."""
    return signal_cycles(load(spark, data_dir, "observations"))
