"""Feature correlation and data drift checks for the classifier's inputs."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions.nulls import all_not_null, or_zero
from lanewise.functions.pollution import has_valid_level
from lanewise.operators.percentiles import distribution, percentile
from lanewise.plans.readings import decode_messages
from lanewise.schemas import READING_NUMBERS
from lanewise.sources.tables import load
from lanewise.workspace import materialize

DRIFT_BINS = 10

# Added to every bin's count so that an empty bin doesn't make the PSI infinite.
BIN_SMOOTHING = 0.5


def _pair_moments(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return `(pos, count, a, b, covariance)` per column pair and null pattern where both columns are non-null.

    All pairs share the same rows within a null pattern, so one wide aggregation covers them without duplicating rows.
    """
    agg_funcs = {"low": F.min, "high": F.max, "mean": F.avg, "variance": F.var_pop}
    moments = (
        F.struct(*(fn(name).alias(field) for field, fn in agg_funcs.items())).alias(
            name
        )
        for name in columns
    )
    covariances = F.array(*(F.covar_pop(a, b) for a, b in pairs)).alias("covariances")
    null_mask = sum(
        F.isnull(name).cast("long") * (1 << bit) for bit, name in enumerate(columns)
    )
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    by_pattern = numeric_df.groupBy(null_mask.alias("pattern")).agg(
        F.count("*").alias("count"), covariances, *moments
    )
    pair_structs = F.array(
        *(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs)
    )
    by_pair = by_pattern.select("count", "covariances", F.posexplode(pair_structs))
    covariance = F.get("covariances", "pos").alias("covariance")
    return by_pair.select("pos", "count", "col.*", covariance).filter(
        all_not_null("a.mean", "b.mean")
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column pair's Pearson correlation over rows where both are non-null; null if either is constant."""
    pairs = list(itertools.combinations(sorted(columns), 2))
    count = F.col("count")
    pair_window = Window.partitionBy("pos")
    a = F.col("a_offset")
    b = F.col("b_offset")

    def offset_from_pooled_mean(mean: Column) -> Column:
        return mean - F.sum(count * mean).over(pair_window) / F.sum(count).over(
            pair_window
        )

    def pooled_sum(within: str, between: Column) -> Column:
        return F.sum(count * (F.col(within) + between))

    # Floating-point error can give a constant column a tiny variance, so compare its min and max instead.
    both_vary = (F.min("a.low") < F.max("a.high")) & (F.min("b.low") < F.max("b.high"))
    denominator = F.sqrt(pooled_sum("a.variance", a * a)) * F.sqrt(
        pooled_sum("b.variance", b * b)
    )
    correlation = F.when(
        both_vary, F.try_divide(pooled_sum("covariance", a * b), denominator)
    )
    correlations = (
        _pair_moments(df, columns, pairs)
        .withColumns(
            {
                f"{side}_offset": offset_from_pooled_mean(F.col(f"{side}.mean"))
                for side in "ab"
            }
        )
        .groupBy("pos")
        .agg(F.sum(count).alias("pair_count"), correlation.alias("correlation"))
    )
    pair_names = df.sparkSession.tvf.posexplode(F.lit([list(pair) for pair in pairs]))
    return pair_names.join(correlations, "pos", "left").select(
        F.col("col")[0].alias("column_a"),
        F.col("col")[1].alias("column_b"),
        or_zero("pair_count").alias("pair_count"),
        "correlation",
    )


def _unpivot_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    long_df = df.select(
        F.posexplode(F.array(*features).cast("array<double>")).alias(
            "position", "value"
        )
    )
    return long_df.filter(all_not_null("value"))


def population_stability(
    train_df: DataFrame, live_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's population stability index (`psi`), binning by its exact training deciles.

    As a rule of thumb, a PSI below 0.1 is stable and one above 0.25 calls for retraining.
    """
    train_dist = materialize(
        distribution(_unpivot_features(train_df, features), ["position"], "value")
    )
    percentiles = range(100 // DRIFT_BINS, 100, 100 // DRIFT_BINS)
    bin_edges = train_dist.groupBy("position").agg(
        *(percentile("value", pct).alias(f"p{pct}") for pct in percentiles)
    )
    bin_index = sum(
        (F.col(f"p{pct}") < F.col("value")).eqNullSafe(True).cast("int")
        for pct in percentiles
    )

    def count_by_bin(feature_values: DataFrame, count_expr: Column) -> DataFrame:
        # The bin edges have one row per feature, so they are safe to broadcast.
        with_edges = feature_values.join(F.broadcast(bin_edges), "position", "left")
        return with_edges.groupBy("position", bin_index.alias("bin")).agg(count_expr)

    bin_counts = (
        train_df.sparkSession.tvf.posexplode(F.lit(list(features)))
        .toDF("position", "feature")
        .withColumn("bin", F.explode(F.lit(list(range(DRIFT_BINS)))))
        .join(
            count_by_bin(train_dist, F.sum("occurrences").alias("train")),
            ["position", "bin"],
            "left",
        )
        .join(
            count_by_bin(
                _unpivot_features(live_df, features), F.count("*").alias("live")
            ),
            ["position", "bin"],
            "left",
        )
        .fillna(0)
    )
    feature_window = Window.partitionBy("feature")
    proportions = {
        f"{dataset}_share": (F.col(dataset) + BIN_SMOOTHING)
        / F.sum(F.col(dataset) + BIN_SMOOTHING).over(feature_window)
        for dataset in ("train", "live")
    }
    expected = F.col("train_share")
    actual = F.col("live_share")
    psi = F.when(
        (F.sum("train") > 0) & (F.sum("live") > 0),
        F.sum((actual - expected) * F.ln(actual / expected)),
    )
    return (
        bin_counts.withColumns(proportions)
        .groupBy("feature")
        .agg(
            F.sum("train").alias("train_count"),
            F.sum("live").alias("live_count"),
            psi.alias("psi"),
        )
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the classifier's numeric features and the pollution level."""
    labelled_df = load(spark, data_dir, "labelled_readings").filter(has_valid_level())
    return pairwise_correlations(labelled_df, [*READING_NUMBERS, "pollution_index"])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift (PSI) between the labelled readings and the live messages."""
    live_df = decode_messages(
        load(spark, data_dir, "messages", spread=True), READING_NUMBERS
    )
    return population_stability(
        load(spark, data_dir, "labelled_readings"), live_df, READING_NUMBERS
    )
