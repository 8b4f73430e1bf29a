"""Shared fixtures for the classifier tests."""

from typing import NamedTuple

import pytest
from pyspark.sql import Row
from lanewise.sources.tables import load


class TrainingResult(NamedTuple):
    model_path: str
    report: Row


@pytest.fixture(scope="package")
def labelled(spark, sample_dir):
    return load(spark, sample_dir, "labelled_readings")
