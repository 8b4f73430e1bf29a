"""Feature importance and decision threshold analysis for the trained classifier."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.pollution import is_polluting
from lanewise.ml.classifier import fit_classifier, predict, split_rows
from lanewise.ml.features import FEATURES, is_trained
from lanewise.ml.metrics import threshold_curve
from lanewise.schemas import READING_NUMBERS
from lanewise.sources.tables import load


def feature_importance(model: PipelineModel, test_df: DataFrame) -> DataFrame:
    """Return each feature's gain-based importance, its rank, and the accuracy drop when it is ablated.

    Gain also credits features that only fit noise. `accuracy_drop` doesn't, because it is measured on `test_df`
    by replacing one feature at a time with its median, or with an unseen category for the location.
    """
    medians = test_df.agg(
        *(F.percentile_approx(name, 0.5).alias(name) for name in READING_NUMBERS)
    ).first()
    fill_values = {**medians.asDict(), "location_id": None}
    ablated_name = F.col("hidden")
    ablation_df = test_df.withColumn(
        "hidden", F.explode(F.lit(["", *FEATURES]))
    ).withColumns(
        {
            name: F.when(ablated_name == name, F.lit(value)).otherwise(F.col(name))
            for name, value in fill_values.items()
        }
    )
    is_correct = (is_polluting() == (F.col("prediction") == 1)).cast("int")
    accuracy = {
        name: F.avg(F.when(ablated_name == name, is_correct))
        for name in ["", *FEATURES]
    }

    importances = (
        model.stages[-1].featureImportances.toArray().tolist()
        if is_trained(model)
        else [0.0] * len(FEATURES)
    )
    gains = dict(zip(FEATURES, importances))
    rows = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(rank).alias("rank"),
            F.lit(gains[name]).alias("importance"),
            (accuracy[""] - accuracy[name]).alias("accuracy_drop"),
        )
        for rank, name in enumerate(
            sorted(FEATURES, key=gains.get, reverse=True), start=1
        )
    ]
    return (
        predict(model, ablation_df)
        .agg(F.array(*rows).alias("features"))
        .select(F.inline("features"))
    )


def classifier_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and return the importance of each of its eleven features."""
    train_df, test_df = split_rows(load(spark, data_dir, "labelled_readings"))
    return feature_importance(fit_classifier(train_df), test_df)


def classifier_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and return its precision and recall on held-out rows at 21 decision thresholds."""
    train_df, test_df = split_rows(load(spark, data_dir, "labelled_readings"))
    usable_rows = (
        F.lit(train_df.union(test_df).count()).cast("long").alias("usable_rows")
    )
    curve = threshold_curve(predict(fit_classifier(train_df), test_df))
    return curve.select(
        "threshold_pct", usable_rows, "tp", "fp", "fn", "tn", "precision", "recall"
    )
