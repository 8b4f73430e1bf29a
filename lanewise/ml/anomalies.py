"""Detect trips with anomalous driving or emissions relative to similar vehicles.

The baseline is the median and spread of each feature per emission class, so a lorry is not flagged for
emissions typical of lorries. Both statistics are quantile-based, so outliers can't mask themselves by skewing them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.nulls import all_not_null
from lanewise.functions.traffic import is_standing
from lanewise.operators.lookups import broadcast_if_small
from lanewise.plans.seconds import vehicle_tracks
from lanewise.sources.tables import load
from lanewise.workspace import materialize

# In a normal distribution, the 10th and 90th percentiles lie this many standard deviations from the median.
DECILE_DEVIATIONS = 1.2816

# Low values of these features just mean smooth driving. For the others they are anomalous too (e.g. a failed sensor).
UPPER_TAIL_FEATURES = ("acceleration_spread", "hardest_braking", "standing_share")

# Smallest meaningful difference for each feature, in its own unit. Used as a lower bound on the spread.
RESOLUTIONS = {
    "avg_speed": 0.1,
    "max_speed": 0.1,
    "acceleration_spread": 0.05,
    "hardest_braking": 0.05,
    "standing_share": 0.02,
    "co2_rate": 10.0,
    "nox_rate": 0.01,
    "noise": 0.2,
}

# If a feature is nearly constant within a class, fall back to this fraction of the fleet's spread.
MIN_FLEET_SPREAD_FRACTION = 0.1


def _trip_features() -> dict[str, Column]:
    return {
        "avg_speed": F.avg("vehicle_speed"),
        "max_speed": F.max("vehicle_speed"),
        "acceleration_spread": F.stddev_samp("vehicle_acceleration"),
        "hardest_braking": -F.min("vehicle_acceleration"),
        "standing_share": F.avg(is_standing().cast("double")),
        "co2_rate": F.avg("vehicle_co2"),
        "nox_rate": F.avg("vehicle_nox"),
        "noise": F.avg("vehicle_noise"),
    }


def _with_baselines(feature_values: DataFrame, min_peers: int) -> DataFrame:
    """Add the baseline `norm`: the feature's 10th, 50th and 90th percentiles for the class, or else the fleet.

    Low-evidence trips contribute to a baseline only if the fleet has no other trips.
    """
    reliable_value = F.when(~F.col("low_evidence"), F.col("value"))
    deciles, fallback_deciles = (
        F.percentile_approx(value, [0.1, 0.5, 0.9])
        for value in (reliable_value, "value")
    )
    class_baselines = feature_values.groupBy("trait", "vehicle_eclass").agg(
        F.when(F.count(reliable_value) >= min_peers, deciles).alias("class_norm")
    )
    fleet_baselines = feature_values.groupBy("trait").agg(
        F.coalesce(deciles, fallback_deciles).alias("fleet_norm")
    )
    return (
        feature_values.join(
            broadcast_if_small(class_baselines), ["trait", "vehicle_eclass"], "left"
        )
        .join(broadcast_if_small(fleet_baselines), "trait")
        .withColumn("norm", F.coalesce("class_norm", "fleet_norm"))
        .withColumn(
            "compared_with",
            F.when(all_not_null("class_norm"), "class").otherwise("fleet"),
        )
    )


def _one_sided_spread() -> Column:
    """Estimate the standard deviation on the value's side of the median, since features are skewed. Never 0."""

    def spread(baseline_col: str) -> Column:
        p10, median, p90 = (F.col(baseline_col)[i] for i in range(3))
        return (
            F.when(F.col("value") >= F.col("norm")[1], p90 - median).otherwise(
                median - p10
            )
            / DECILE_DEVIATIONS
        )

    resolution = F.coalesce(
        *(
            F.when(F.col("trait") == name, min_spread)
            for name, min_spread in RESOLUTIONS.items()
        )
    )
    fallback_spread = F.greatest(
        MIN_FLEET_SPREAD_FRACTION * spread("fleet_norm"), resolution
    )
    return F.when(spread("norm") >= resolution, spread("norm")).otherwise(
        fallback_spread
    )


def score_trips(
    observations: DataFrame,
    threshold: float = 3.5,
    min_seconds: int = 20,
    min_peers: int = 10,
) -> DataFrame:
    """Return one row per vehicle with its most anomalous feature (`trait`) and absolute robust z-score (`score`).

    Trips scoring at least `threshold` are flagged `unusual`. Trips shorter than `min_seconds` are still scored
    but marked `low_evidence`, and trips with no measurements score 0. A class with fewer than `min_peers`
    sufficiently long trips falls back to the fleet baseline.
    """
    measures = (
        "vehicle_eclass",
        "vehicle_speed",
        "vehicle_acceleration",
        "vehicle_co2",
        "vehicle_nox",
        "vehicle_noise",
    )
    features = _trip_features()
    trip_cols = ["vehicle_id", "vehicle_eclass", "seconds_seen", "low_evidence"]
    trips = materialize(
        vehicle_tracks(observations, *measures)
        .groupBy("vehicle_id")
        .agg(
            F.min("vehicle_eclass").alias("vehicle_eclass"),
            F.count("*").alias("seconds_seen"),
            (F.count("*") < min_seconds).alias("low_evidence"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    feature_values = trips.unpivot(trip_cols, list(features), "trait", "value")

    value, median = F.col("value"), F.col("norm")[1]
    is_benign = (value == median) | (
        (value < median) & F.col("trait").isin(*UPPER_TAIL_FEATURES)
    )
    score = F.when(is_benign, 0.0).otherwise(
        F.abs(value - median) / _one_sided_spread()
    )
    finding = F.struct(
        score.alias("score"),
        "trait",
        "value",
        median.alias("typical_value"),
        "compared_with",
    )
    grouped = _with_baselines(
        feature_values.filter(all_not_null("value")), min_peers
    ).groupBy("vehicle_id")
    scored = trips.join(
        grouped.agg(F.max(finding).alias("finding")), "vehicle_id", "left"
    ).select(*trip_cols, "finding.*")
    return scored.fillna(0.0, ["score"]).withColumn(
        "unusual", F.col("score") >= threshold
    )


def unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's anomaly score, most anomalous feature and outlier flag."""
    return score_trips(load(spark, data_dir, "observations"))
