"""Tune the classifier's tree depth and tree count using cross-validation grouped by vehicle."""

import itertools
from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.concurrency import cache_capacity, map_concurrently
from lanewise.functions.pollution import is_polluting
from lanewise.ml.classifier import (
    classifier_examples,
    fit_classifier,
    is_usable,
    replace_model,
)
from lanewise.ml.features import is_trained
from lanewise.ml.splits import vehicle_fold
from lanewise.ml.store import ModelStore
from lanewise.sources.tables import load
from lanewise.workspace import new_folder_path

RESULT_DDL = "max_depth int, trees int, rows_scored long, correct long, accuracy double, best boolean"

# Boosting caches each example's binned features, residual and last three predictions.
CACHED_BYTES_PER_EXAMPLE = 300


def correct_by_tree_count(
    model: PipelineModel, usable_df: DataFrame, tree_counts: Sequence[int]
) -> dict[int, int]:
    """Count the correct predictions of a boosted model's first n trees, for each n in `tree_counts`.

    Boosting never modifies earlier trees, so this evaluates the smaller models without fitting them.
    """
    if not is_trained(model):
        return dict.fromkeys(tree_counts, usable_df.filter(~is_polluting()).count())
    *feature_stages, gbt_model = model.stages
    trees = [
        tree.setPredictionCol(f"vote_{i}") for i, tree in enumerate(gbt_model.trees)
    ]
    weighted_votes = [
        F.col(f"vote_{i}") * weight for i, weight in enumerate(gbt_model.treeWeights)
    ]
    correct = [
        F.count_if((sum(weighted_votes[:num_trees]) > 0) == is_polluting())
        for num_trees in tree_counts
    ]
    return dict(
        zip(
            tree_counts,
            PipelineModel([*feature_stages, *trees])
            .transform(usable_df)
            .agg(*correct)
            .first(),
        )
    )


def max_parallel_fits(spark: SparkSession, num_examples: int, most: int) -> int:
    """Return how many concurrent fits of `num_examples` rows executor memory can cache, clamped to [1, `most`].

    Training scans its cache for every level of every tree, so spilling to disk costs far more than queueing a fit.
    """
    return min(
        most,
        max(
            1, cache_capacity(spark) // max(1, num_examples * CACHED_BYTES_PER_EXAMPLE)
        ),
    )


def cross_validate(
    usable_df: DataFrame,
    depths: Sequence[int],
    tree_counts: Sequence[int],
    num_folds: int,
    parallel_fits: int,
) -> Counter:
    """Count the correct out-of-fold predictions for each `(depth, num_trees)` combination."""
    spark = usable_df.sparkSession
    fold_col = vehicle_fold(num_folds)
    train_dfs = [usable_df.filter(fold_col != fold) for fold in range(num_folds)]
    train_sets = map_concurrently(spark, classifier_examples, train_dfs, parallel_fits)

    def evaluate_fold(task: tuple[int, int]) -> dict[tuple[int, int], int]:
        depth, fold = task
        model = fit_classifier(train_sets[fold], max(tree_counts), depth)
        correct_counts = correct_by_tree_count(
            model, usable_df.filter(fold_col == fold), tree_counts
        )
        return {
            (depth, num_trees): count for num_trees, count in correct_counts.items()
        }

    parallelism = max_parallel_fits(
        spark, max(examples.size for examples in train_sets), parallel_fits
    )
    totals = Counter()
    for result in map_concurrently(
        spark, evaluate_fold, itertools.product(depths, range(num_folds)), parallelism
    ):
        totals.update(result)
    return totals


def tune(
    labelled_df: DataFrame,
    model_path: str,
    depths: Sequence[int] = (3, 5),
    tree_counts: Sequence[int] = (10, 20),
    num_folds: int = 3,
    parallel_fits: int = 6,
) -> DataFrame:
    """Cross-validate the parameter grid, refit the best model on all usable rows, save it, and return the scores.

    Ties are broken by fewer trees, then by lower depth. Up to `parallel_fits` models are fitted
    concurrently, or fewer if the executors can't cache all of their training data.
    """
    spark = labelled_df.sparkSession
    usable_df = labelled_df.filter(is_usable())
    totals = cross_validate(usable_df, depths, tree_counts, num_folds, parallel_fits)
    depth, num_trees = best = min(
        totals, key=lambda params: (-totals[params], params[1], params[0])
    )
    replace_model(
        ModelStore(spark, model_path),
        usable_df,
        partial(fit_classifier, trees=num_trees, max_depth=depth),
    )

    num_rows = usable_df.count()
    scores = [
        (
            *params,
            num_rows,
            correct,
            correct / num_rows if num_rows else None,
            params == best,
        )
        for params, correct in totals.items()
    ]
    return spark.createDataFrame(scores, RESULT_DDL)


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search depths 3 and 5 with 10 and 20 trees using 3-fold cross-validation, and save the best classifier."""
    return tune(
        load(spark, data_dir, "labelled_readings"),
        new_folder_path(spark, "tuned-classifier"),
    )
