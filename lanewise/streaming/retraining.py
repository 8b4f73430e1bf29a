"""Retrain the classifier as labelled data arrives, promoting a new model only if it outperforms the live one.

The scoring stream loads the latest model from the store for every micro-batch, so saving a model is enough
to promote it.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.ml.classifier import evaluate, fit_classifier, is_usable
from lanewise.ml.splits import TRAIN, vehicle_split
from lanewise.ml.store import ModelStore
from lanewise.schemas import LABELLED, to_ddl
from lanewise.sinks.live_tables import TableSpec
from lanewise.streaming.job import StreamJob

TRAINING_EXAMPLES = TableSpec("examples", to_ddl(LABELLED), internal=True)
MODEL_COMPARISONS = TableSpec(
    "contests",
    "delivery long, test_rows long, live_accuracy double, new_accuracy double, switched boolean, model_version int",
    key=("delivery",),
)


class ModelComparison(NamedTuple):
    """The result of evaluating a candidate model against the live one, and the version that is live afterwards."""

    test_rows: int
    live_accuracy: float | None
    new_accuracy: float | None
    switched: bool
    model_version: int | None


def train_and_promote(
    store: ModelStore, examples: DataFrame, min_gain: float = 0.0, **hyperparams: int
) -> ModelComparison:
    """Train a model and save it if it is the first or improves on the live accuracy by more than `min_gain`.

    Both models are evaluated on the same test set. A vehicle's train/test assignment is stable as data is added,
    so test rows never leak into a model trained by this function.
    """
    is_train = vehicle_split() == TRAIN
    train = examples.filter(is_train)
    test = examples.filter(~is_train)
    is_first_model = store.version() is None
    live_accuracy = (
        None if is_first_model else evaluate(store.load(), test).first().accuracy
    )
    if train.isEmpty():
        return ModelComparison(
            test.count(), live_accuracy, None, False, store.version()
        )

    model = fit_classifier(train, **hyperparams)
    new_accuracy = evaluate(model, test).first().accuracy
    should_promote = is_first_model or (
        new_accuracy is not None and new_accuracy > live_accuracy + min_gain
    )
    if should_promote:
        store.save(model)
    return ModelComparison(
        test.count(), live_accuracy, new_accuracy, should_promote, store.version()
    )


def keep_classifier_retrained(
    job: StreamJob,
    labelled: DataFrame,
    model_path: str,
    min_gain: float = 0.0,
    **hyperparams: int
) -> None:
    """Run `train_and_promote` on all accumulated examples after each micro-batch of labelled readings.

    Each comparison is recorded in `contests`. The job's trigger limits how often retraining runs, and
    `hyperparams` are passed to `fit_classifier`.
    """
    examples_table = job.table(TRAINING_EXAMPLES)
    store = ModelStore(job.spark, model_path)

    def retrain(new_examples: DataFrame, batch_id: int) -> None:
        if not new_examples.isEmpty():
            result = {
                "delivery": batch_id,
                **train_and_promote(
                    store, examples_table.read(), min_gain, **hyperparams
                )._asdict(),
            }
            comparisons = job.table(MODEL_COMPARISONS)
            row = (
                F.lit(result[field.name]).cast(field.dataType).alias(field.name)
                for field in comparisons.schema
            )
            comparisons.upsert(job.spark.range(1).select(*row), batch_id)

    job.keep(TRAINING_EXAMPLES, labelled.filter(is_usable()), retrain)


def model_history(comparisons: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the model `comparisons`, with scoring statistics for each model that was promoted."""
    scoring_stats = predictions.groupBy(
        "model_version", F.lit(True).alias("switched")
    ).agg(
        F.count("*").alias("messages_scored"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.avg("prediction").alias("polluting_share"),
    )
    history = comparisons.join(
        scoring_stats, ["model_version", "switched"], "left"
    ).fillna(0, ["messages_scored"])
    return history.select(
        *comparisons.columns, *scoring_stats.drop(*comparisons.columns).columns
    )
