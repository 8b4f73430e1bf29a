"""Train the PII classifier and calibrate its scores and thresholds on held-out candidates."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.pii.boosting import BoostedTrees, sigmoid
from lanewise.llm.pii.candidates import PII_KINDS, find_candidates
from lanewise.llm.pii.expressions import let
from lanewise.llm.pii.features import features

# Sorted by distance from 0.5 so that cost ties resolve to the least extreme threshold.
THRESHOLDS = sorted(
    (step / 20 for step in range(2, 19)), key=lambda threshold: abs(threshold - 0.5)
)


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with Platt scaling coefficients and a decision threshold for each of `PII_KINDS`."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: list[float]

    def probability(self, candidate: Column) -> Column:
        """Return the calibrated probability that a candidate from `find_candidates` is PII."""
        margin = let(features(candidate), self.trees.margin_of)
        return 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept of a logistic regression on the margins (Platt, "Probabilistic outputs", 1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        p = sigmoid(design @ coefficients)
        coefficients += np.linalg.solve(
            (design.T * p * (1 - p)) @ design + 1e-6 * np.eye(2),
            design.T @ (targets - p),
        )
    return coefficients


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    def compute_cost(threshold: float) -> float:
        predictions = probabilities >= threshold
        return (
            false_negative_cost * (labels & ~predictions).sum()
            + (predictions & ~labels).sum()
        )

    return min(THRESHOLDS, key=compute_cost)


def fit_detector(
    labelled_df: DataFrame,
    max_candidates: int = 50_000,
    false_negative_cost: float = 2.0,
) -> PiiDetector:
    """Fit a detector on `(text, spans)` rows, where `spans` lists the `(kind, start, end)` of all PII.

    Samples up to `max_candidates` by hash. Candidates from two thirds of the texts train the trees. The rest
    calibrate scores and per-kind thresholds, with `false_negative_cost` relative to a false positive cost of 1.
    Raises ValueError unless both splits contain positive and negative candidates.
    """
    candidate = F.col("candidate")
    span = F.struct(
        F.lit(list(PII_KINDS))[candidate["kind"]].alias("kind"),
        candidate["start"],
        candidate["end"],
    )
    candidates_df = labelled_df.select(
        "text",
        "spans",
        F.explode_outer(find_candidates(F.col("text"))).alias("candidate"),
    )
    candidates_df = candidates_df.filter(~candidate["proven"]).select(
        F.xxhash64("text", "candidate").alias("draw"),
        features(candidate).alias("features"),
        F.coalesce(
            F.exists("spans", lambda true_span: true_span == span), F.lit(False)
        ).alias("label"),
        candidate["kind"],
        F.pmod(F.xxhash64("text"), 3) == 0,
    )
    sample = candidates_df.orderBy("draw").limit(max_candidates).collect()
    x, labels, kinds, held_out = (
        np.array([row[column] for row in sample]) for column in range(1, 5)
    )
    if len(set(zip(labels, held_out))) < 4:
        raise ValueError("too few labelled candidates to fit and calibrate a detector")

    trees = BoostedTrees.fit(x[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(x[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = _fit_platt_scaling(margins, labels).tolist()
    probabilities = sigmoid(slope * margins + intercept)
    kind_masks = (kinds == i for i in range(len(PII_KINDS)))
    thresholds = [
        _select_threshold(probabilities[mask], labels[mask], false_negative_cost)
        for mask in kind_masks
    ]
    return PiiDetector(trees, slope, intercept, thresholds)
