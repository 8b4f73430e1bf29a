"""Check that every query with a SQL definition returns the same result as that SQL.

On small tables a query uses only one core, so a fixture runs the selected queries concurrently
and each test checks its own result.
"""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from lanewise.catalog import all_queries
from lanewise.sql_text import has_sql
from lanewise.workspace import materialize
from tests.compare import assert_matches_sql, get_physical_plan
from tests.settings import CLUSTER_LIKE_SETTINGS, session_settings

QUERIES = {name: query for name, query in all_queries().items() if has_sql(name)}


def run_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    """Run the queries for the selected tests that use the calling fixture.

    Return futures keyed by query name, each holding the query's DataFrame and its materialized result.
    """

    def run_query(name: str) -> tuple[DataFrame, DataFrame]:
        query_df = QUERIES[name](spark, data_dir)
        return query_df, materialize(query_df)

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_sample_tables(sample_results, sample_dir, name):
    query_df, materialized_df = sample_results[name].result()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(query_df),
    )
    assert_matches_sql(materialized_df, name, sample_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not name.startswith("stream_")]
)
def test_query_matches_sql_on_edge_case_tables(awkward_results, awkward_dir, name):
    """Streaming queries are tested against these tables in `streaming/test_batching.py`."""
    _, materialized_df = awkward_results[name].result()
    assert_matches_sql(materialized_df, name, awkward_dir)
