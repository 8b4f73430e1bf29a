"""Tests for training, persisting, tuning and inspecting the pollution classifier."""

import math

import pytest

from lanewise import schemas
from lanewise.ml.inspection import classifier_threshold_curve
from lanewise.ml.metrics import threshold_curve
from lanewise.ml.tuning import tune
from lanewise.sources.tables import load, read_table
from tests.compare import assert_same_rows

COMPLETE_FEATURES = dict.fromkeys(schemas.READING_NUMBERS, 1)


def test_threshold_curve(spark):
    scored_df = spark.createDataFrame(
        [(0, 0.0), (0, 0.5), (1, 0.5), (2, 0.9)],
        "pollution_index int, probability double",
    )
    assert_same_rows(
        threshold_curve(scored_df, [0, 50, 55, 100]).select(
            "threshold_pct", "tp", "fp", "precision", "recall"
        ),
        [
            (0, 2, 2, 0.5, 1.0),
            (50, 2, 1, 2 / 3, 1.0),
            (55, 1, 0, 1.0, 0.5),
            (100, 0, 0, None, 0.0),
        ],
    )
