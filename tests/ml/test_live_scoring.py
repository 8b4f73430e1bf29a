"""Tests for streaming inference with the classifier."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from lanewise.sources.streams import stream_messages
from lanewise.sources.tables import load
from lanewise.streaming import scoring
from lanewise.streaming.job import StreamJob
from tests.builders import at, make_dataframe
from tests.streaming.rough_runs import split_into_three_batches, run_with_restarts


def run_on_messages(spark, start_query, data_dir, work_dir, model_path) -> StreamJob:
    def start(job):
        start_query(job, stream_messages(spark, str(work_dir / "messages")), model_path)

    return run_with_restarts(
        spark,
        work_dir,
        {"messages": split_into_three_batches(data_dir, "messages")},
        start,
    )


def series_and_time(point: str) -> tuple[str, str]:
    return point.partition(" ")[0], point.rpartition(" ")[2]


def test_same_timestamp_messages_get_unique_keys_with_bounded_series_cardinality(spark):
    template_df = make_dataframe(
        spark,
        [{"sent_at": at(0), "prediction": 0}],
        StructType.fromDDL(scoring.PREDICTIONS.columns),
    )
    scored_df = template_df.withColumn(
        "msg_offset", F.explode(F.sequence(F.lit(0), F.lit(69_999)))
    )
    first_df = scored_df.filter("msg_offset < 500")
    second_df = scored_df.filter("msg_offset >= 500")
    points_df = scoring.build_prediction_points(first_df, first_df.limit(0)).union(
        scoring.build_prediction_points(second_df, first_df)
    )
    point_keys = {series_and_time(row.point) for row in points_df.collect()}
    assert (
        len(point_keys) == 70_000
        and len({series for series, _ in point_keys}) <= 2 * scoring.NUM_SERIES
    )
    assert len({timestamp[:-3] for _, timestamp in point_keys}) == 1
