"""Tests that cross-validation reuses preprocessing across fits and stays within executor memory."""

import threading
from unittest.mock import Mock

import pytest

from lanewise import concurrency, schemas
from lanewise.ml import tuning
from tests.builders import make_dataframe


@pytest.fixture(scope="module")
def usable(spark):
    rows = [
        dict.fromkeys(schemas.READING_NUMBERS, 1)
        | {
            "vehicle_id": f"car{n % 31}",
            "location_id": str(n % 7),
            "vehicle_co2": n,
            "pollution_index": n // 40 % 2,
        }
        for n in range(120)
    ]
    return make_dataframe(spark, rows + rows[:10], schemas.LABELLED)


@pytest.mark.parametrize(
    "share_of_memory, expected", [(0, 6), (0.01, 6), (0.3, 3), (0.6, 1), (5, 1)]
)
def test_fit_parallelism_is_limited_by_cache_capacity(spark, share_of_memory, expected):
    num_examples = int(
        share_of_memory
        * concurrency.cache_capacity(spark)
        / tuning.CACHED_BYTES_PER_EXAMPLE
    )
    assert tuning.max_parallel_fits(spark, num_examples, most=6) == expected
