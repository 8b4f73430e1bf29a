"""Tests for writing streaming results to mapped tables in an external store."""

from unittest import mock

import pytest
from pyspark.sql.types import StructType

from lanewise.sources.streams import stream_messages
from lanewise.streaming.mapped_tables import (
    DASHBOARD_MAPPINGS,
    FolderStore,
    TableMapping,
    read_dashboard_rows,
    keep_mapped_tables,
    connector_writer,
)
from tests.builders import at, make_dataframe
from tests.compare import assert_matches_sql, assert_same_rows
from tests.streaming.rough_runs import split_into_three_batches, run_with_restarts


def test_writes_only_mapped_tables_and_preserves_unrelated_rows(
    spark, awkward_dir, tmp_path
):
    store = FolderStore(spark, str(tmp_path / "store"))
    ranking_spec = DASHBOARD_MAPPINGS[-1].spec()
    store(
        ranking_spec,
        make_dataframe(
            spark,
            [{"location_id": "not ours"}],
            StructType.fromDDL(ranking_spec.columns),
        ),
    )

    def start_queries(job):
        keep_mapped_tables(
            job,
            stream_messages(spark, str(tmp_path / "messages")),
            store,
            DASHBOARD_MAPPINGS,
        )

    run_with_restarts(
        spark,
        tmp_path,
        {"messages": split_into_three_batches(awkward_dir, "messages")},
        start_queries,
    )
    dashboard_df = read_dashboard_rows(store)
    assert dashboard_df.filter("location_id = 'not ours'").count() == 1
    assert_matches_sql(
        dashboard_df.filter("not location_id <=> 'not ours'"),
        "stream_mapped_tables_job",
        awkward_dir,
    )
    assert {path.name for path in (tmp_path / "store").iterdir()} == {
        mapping.table for mapping in DASHBOARD_MAPPINGS
    }


@pytest.mark.parametrize(
    ("result", "column", "complaint"),
    [
        ("set_aside", "payload", "no result"),
        ("avg_data", "speed", "no column"),
        ("avg_data", "count", "rows apart"),
    ],
)
def test_rejects_invalid_mappings(spark, result, column, complaint):
    with pytest.raises(ValueError, match=complaint):
        TableMapping(result, "table", {column: "column"}).spec()


def test_connector_receives_retracted_row_with_null_non_key_columns(spark):
    spec = DASHBOARD_MAPPINGS[-1].spec()
    connector = mock.Mock()
    retracted_row = {"start_time": at(0), "visited_count": 5, "withdrawn": True}
    connector_writer(connector)(
        spec,
        make_dataframe(
            spark,
            [retracted_row],
            StructType.fromDDL(f"{spec.columns}, withdrawn boolean"),
        ),
    )
    assert_same_rows(
        connector.call_args.args[1], [("(no location)", None, at(0), None)]
    )
