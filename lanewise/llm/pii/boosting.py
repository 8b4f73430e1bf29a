"""Gradient-boosted trees with logistic loss, trained on a small sample and evaluated as a SQL expression.

MLlib models can only score rows, not array elements, so using them would require shuffling the corpus.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# The L2 penalty on leaf values.
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. A row goes right at node `n` if `x[features[n]] > cuts[n]`."""

    features: list[int]
    cuts: list[int]
    leaves: list[float]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def _fit_tree(
    x: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Fit a tree level by level, choosing splits by second-order gain over per-feature histograms."""
    n_features, n_bins = x.shape[1], int(x.max()) + 1
    nodes, features, thresholds = np.zeros(len(x), dtype=int), [], []
    for level in range(depth):
        shape = 1 << level, n_features, n_bins
        bin_indices = (
            (nodes[:, None] * n_features + np.arange(n_features)) * n_bins + x
        ).ravel()
        residual_sum, hessian_sum = (
            np.bincount(bin_indices, np.repeat(values, n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gains = residual_sum**2 / (hessian_sum + L2_REGULARIZATION) + (
            residual_sum[..., -1:] - residual_sum
        ) ** 2 / (hessian_sum[..., -1:] - hessian_sum + L2_REGULARIZATION)
        feature, threshold = np.divmod(
            gains.reshape(shape[0], -1).argmax(axis=1), n_bins
        )
        features = features + feature.tolist()
        thresholds = thresholds + threshold.tolist()
        nodes = 2 * nodes + (x[np.arange(len(x)), feature[nodes]] > threshold[nodes])
    residual_sum, hessian_sum = (
        np.bincount(nodes, values, 1 << depth) for values in (residuals, hessians)
    )
    return Tree(
        features,
        thresholds,
        (learning_rate * residual_sum / (hessian_sum + L2_REGULARIZATION)).tolist(),
    )


def _predict_tree(tree: Tree, x: np.ndarray) -> np.ndarray:
    features = np.array(tree.features)
    thresholds = np.array(tree.cuts)
    nodes = np.zeros(len(x), dtype=int)
    for _ in range(len(thresholds).bit_length()):
        nodes = (
            2 * nodes + 1 + (x[np.arange(len(x)), features[nodes]] > thresholds[nodes])
        )
    return np.array(tree.leaves)[nodes - len(thresholds)]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of equal-depth trees whose leaf values sum to log-odds."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        n_trees: int = 40,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit the ensemble to a feature matrix of small non-negative integers and 0/1 labels."""
        unique_rows, weights = np.unique(
            np.column_stack([x, y]), axis=0, return_counts=True
        )
        x = unique_rows[:, :-1]
        y = unique_rows[:, -1]
        trees = []
        margins = np.zeros(len(unique_rows))
        for _ in range(n_trees):
            p = sigmoid(margins)
            trees.append(
                _fit_tree(
                    x, weights * (y - p), weights * p * (1 - p), depth, learning_rate
                )
            )
            margins += _predict_tree(trees[-1], x)
        return cls(trees)

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return sum(_predict_tree(tree, x) for tree in self.trees)

    def margin_of(self, x: Column) -> Column:
        """Return the log-odds for an integer array column. The trees are a single literal to keep the plan small."""
        schema = "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>"
        trees = F.from_json(
            F.lit(json.dumps([asdict(tree) for tree in self.trees])), schema
        )
        n_internal_nodes = len(self.trees[0].cuts)

        def get_leaf_value(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (x[tree["features"][node]] > tree["cuts"][node]).cast("int")
                )

            leaf = F.aggregate(
                F.array_repeat(F.lit(0), n_internal_nodes.bit_length()),
                F.lit(0),
                descend,
            )
            return tree["leaves"][leaf - n_internal_nodes]

        return F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + get_leaf_value(tree)
        )
