"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lanewise.session import get_or_create_session
from tests.awkward_city import write_edge_case_dataset
from tests.settings import CLUSTER_LIKE_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        # Retry failed tasks, as on a cluster.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("lanewise-tests", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset, which has about ten thousand observations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small edge-case dataset with ties, nulls, duplicates and unusual strings, and return its path."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(folder)
    return str(folder)


@pytest.fixture
def like_a_cluster(spark) -> Iterator[None]:
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield
