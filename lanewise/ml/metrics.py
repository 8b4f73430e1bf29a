"""Binary classification metrics computed with DataFrame aggregations."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.nulls import all_not_null, or_zero
from lanewise.functions.pollution import (
    RAISED_THRESHOLD,
    SCORE_TERMS,
    has_valid_level,
    is_polluting,
    pollution_score,
)
from lanewise.sources.tables import load

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")


def confusion_counts(actual: Column, predicted: Column) -> list[Column]:
    """Build the `tn`, `fp`, `fn` and `tp` aggregate expressions from two boolean columns."""
    conditions = (
        ~actual & ~predicted,
        ~actual & predicted,
        actual & ~predicted,
        actual & predicted,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions)
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add `accuracy`, `precision` and `recall` to confusion counts; null where the denominator is zero."""
    tn, fp, fn, tp = map(F.col, CONFUSION_COLUMNS)
    return counts.withColumns(
        {
            "accuracy": F.try_divide(tn + tp, tn + fp + fn + tp),
            "precision": F.try_divide(tp, tp + fp),
            "recall": F.try_divide(tp, tp + fn),
        }
    )


def threshold_curve(
    predictions: DataFrame, threshold_pcts: Iterable[int] = range(0, 101, 5)
) -> DataFrame:
    """Compute confusion counts and rates per threshold, treating a `probability` at or above it as positive."""
    threshold_counts = [
        F.struct(
            F.lit(pct).alias("threshold_pct"),
            *confusion_counts(is_polluting(), F.col("probability") >= pct / 100),
        )
        for pct in threshold_pcts
    ]
    return with_rates(
        predictions.agg(F.array(*threshold_counts).alias("outcomes")).select(
            F.inline("outcomes")
        )
    )


def rule_metrics(
    labelled_df: DataFrame, threshold: float = RAISED_THRESHOLD
) -> DataFrame:
    """Evaluate the rule `pollution_score() >= threshold` against the labels, per location and overall."""
    by_location = (
        labelled_df.filter(has_valid_level() & all_not_null(*SCORE_TERMS))
        .groupBy("location_id")
        .agg(*confusion_counts(is_polluting(), pollution_score() >= threshold))
    )
    overall = by_location.agg(
        F.lit("all").alias("scope"),
        *(or_zero(F.sum(name)).alias(name) for name in CONFUSION_COLUMNS),
    )
    counts = by_location.select(F.lit("location").alias("scope"), "*").unionByName(
        overall, allowMissingColumns=True
    )
    return with_rates(counts)


def rule_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a fixed pollution threshold as the baseline for trained classifiers."""
    return rule_metrics(load(spark, data_dir, "labelled_readings"))
