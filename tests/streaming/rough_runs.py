"""Helpers for running a streaming job with late data, restarts and an injected failure."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lanewise import schemas
from lanewise.sources.tables import table_path
from lanewise.streaming.job import StreamJob
from tests.builders import write_parquet


def crash(table, rows):
    raise ConnectionError("made-up outage of a mirror")


def split_into_three_batches(data_dir: str, table: str) -> list[list[dict]]:
    """Split a table's rows into three batches, delaying every sixth row until the last batch."""
    rows = pq.read_table(table_path(data_dir, table)).to_pylist()
    on_time_rows = [row for index, row in enumerate(rows) if index % 6]
    return [
        on_time_rows[: len(on_time_rows) // 2],
        on_time_rows[len(on_time_rows) // 2 :],
        rows[::6],
    ]


def run_with_restarts(
    spark, base_dir, batches_by_table: dict[str, list[list[dict]]], start_queries
) -> StreamJob:
    """Run a new job in the same directory after each batch. The second run fails between write and commit."""
    for batch_index in range(3):
        for table, batches in batches_by_table.items():
            write_parquet(
                base_dir / table / f"{batch_index}.parquet",
                batches[batch_index],
                schemas.TABLES[table],
            )
        if batch_index == 1:
            failing_job = StreamJob(spark, str(base_dir / "job"), mirrors=[crash])
            start_queries(failing_job)
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                failing_job.wait()
        else:
            job = StreamJob(spark, str(base_dir / "job"))
            start_queries(job)
            job.wait()
    return job
