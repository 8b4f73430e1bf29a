"""Cluster vehicle-seconds into driving regimes, such as idling, cruising and accelerating."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.ml.splits import SEED
from lanewise.operators.ranking import top_overall
from lanewise.plans.seconds import vehicle_seconds
from lanewise.sources.tables import load
from lanewise.workspace import materialize, materialize_with_metrics

MEASURES = {
    "speed": "vehicle_speed",
    "acceleration": "vehicle_acceleration",
    "co2": "vehicle_co2",
    "noise": "vehicle_noise",
}

# k-means has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
MAX_ATTEMPTS = 6


def _standardise(seconds_df: DataFrame) -> tuple[DataFrame, int]:
    """Add the measures' z-scores as the array column `scaled`, and return the result with its row count."""
    stat_exprs = (
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_samp(name)))
        for name in MEASURES
    )
    total_rows, *stats = seconds_df.agg(F.count("*"), *stat_exprs).first()
    scaled = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(MEASURES, stats)
    )
    return seconds_df.withColumn("scaled", F.array(*scaled)), total_rows


def _summarise_clusters(assignments: DataFrame) -> DataFrame:
    variance = sum(F.var_pop(F.col("scaled")[axis]) for axis in range(len(MEASURES)))
    return assignments.groupBy("prediction").agg(
        F.count("*").alias("row_count"),
        *(F.avg(name).alias(name) for name in MEASURES),
        (variance * F.count("*")).alias("squared_error"),
    )


def _fit_clusters(points: DataFrame, k: int) -> DataFrame:
    """Fit k-means, retrying if it finds fewer non-empty clusters than `k` and the distinct points allow.

    k-means|| initialisation can miss a rare point in heavily duplicated data. Retries train on the distinct
    points, weighted by their counts, so the randomly sampled initial centroids are all different.
    """
    # The block solver fails when there are fewer than k distinct points.
    kmeans = KMeans(k=k, tol=TOLERANCE, maxIter=100, solver="row")
    train_df = points
    distinct_points = points.groupBy("features").count()
    for attempt in range(MAX_ATTEMPTS):
        model = kmeans.setSeed(SEED + attempt).fit(train_df)
        clusters, metrics = materialize_with_metrics(
            _summarise_clusters(model.transform(points)), found=F.count("*")
        )
        if (
            metrics["found"] == k
            or metrics["found"] == distinct_points.limit(k).count()
        ):
            break
        kmeans = kmeans.setInitMode("random").setWeightCol("count")
        train_df = distinct_points
    return clusters


def driving_regimes(observations: DataFrame, k: int = 5) -> DataFrame:
    """Cluster standardised speed, acceleration, CO2 and noise into `k` regimes, numbered by ascending speed.

    Means are in the original units, and `squared_error` is in standardised units.
    """
    columns = (F.col(column).alias(name) for name, column in MEASURES.items())
    seconds_df = vehicle_seconds(
        observations, *columns, filled=list(MEASURES.values())
    ).select(*MEASURES)
    points, total_rows = _standardise(materialize(seconds_df))
    if total_rows:
        clusters = _fit_clusters(
            points.withColumn("features", array_to_vector("scaled")), k
        )
    else:
        clusters = _summarise_clusters(points.withColumn("prediction", F.lit(0)))
    return top_overall(clusters, list(MEASURES), k).select(
        (F.col("rank") - 1).alias("regime"),
        "row_count",
        F.lit(total_rows).cast("long").alias("total_rows"),
        *MEASURES,
        "squared_error",
    )


def driving_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five driving regimes with their size and mean speed, acceleration, CO2 and noise."""
    return driving_regimes(load(spark, data_dir, "observations"))
