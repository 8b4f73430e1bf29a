"""Tests that streaming results are independent of batch boundaries, arrival order and failures.

Each job receives its input in three batches, the last of which has out-of-order messages from the whole time range.
Each batch runs in a new `StreamJob`, and the second run fails with its batch written but not committed.
"""

from functools import partial

import pytest

from lanewise import schemas
from lanewise.sources.streams import stream_messages, stream_table
from lanewise.sources.tables import load
from lanewise.streaming import (
    alerts,
    crossings,
    feed,
    log_pairs,
    speeds,
    statistics,
    vehicles,
    visits,
)
from lanewise.streaming.job import StreamJob
from lanewise.streaming.silences import SILENCES, keep_silences
from tests.compare import assert_matches_sql
from tests.streaming.rough_runs import split_into_three_batches, run_with_restarts


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    def run_on_messages(pipeline) -> StreamJob:
        def start_queries(job):
            pipeline(job, stream_messages(spark, str(tmp_path / "messages")))

        return run_with_restarts(
            spark,
            tmp_path,
            {"messages": split_into_three_batches(awkward_dir, "messages")},
            start_queries,
        )

    return run_on_messages


SINGLE_TABLE_JOBS = {
    "stream_extreme_speed_vehicles": (
        speeds.keep_extreme_vehicles,
        speeds.EXTREME_VEHICLES,
    ),
    "stream_sliding_speed": (speeds.keep_sliding_speeds, speeds.SLIDING_SPEEDS),
    "stream_feed_health": (feed.keep_feed_health, feed.FEED_HEALTH),
    "stream_deduplicate_readings": (
        vehicles.keep_unique_readings,
        vehicles.UNIQUE_READINGS,
    ),
    "stream_latest_vehicle_state": (
        vehicles.keep_vehicle_states,
        vehicles.VEHICLE_STATES,
    ),
    "stream_location_visits": (visits.keep_visits, visits.VISITS),
    "stream_area_crossings": (crossings.keep_crossings, crossings.CROSSINGS),
    "stream_congestion_alerts": (alerts.keep_alerts, alerts.ALERTS),
    "stream_top_visits_job": (statistics.keep_top_visits, statistics.TOP_VISITS),
}


@pytest.mark.parametrize("name", SINGLE_TABLE_JOBS)
def test_single_table_jobs(run, awkward_dir, name):
    pipeline, spec = SINGLE_TABLE_JOBS[name]
    result_df = run(pipeline).read(spec)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df.drop("speed_count", "rank"), name, awkward_dir)


def test_statistics_with_top_visits(run, awkward_dir):
    job = run(partial(statistics.keep_statistics, top=3))
    assert_matches_sql(
        job.read(statistics.STATISTICS), "stream_statistics_job", awkward_dir
    )
    assert_matches_sql(
        job.read(statistics.TOP_VISITS).drop("rank"),
        "stream_top_visits_job",
        awkward_dir,
    )


def test_speed_ratios(spark, run, awkward_dir):
    job = run(
        partial(
            speeds.keep_speed_ratios,
            history=load(spark, awkward_dir, "labelled_readings"),
        )
    )
    assert_matches_sql(
        job.read(speeds.SPEED_RATIOS), "stream_speed_vs_history", awkward_dir
    )


def test_archive_and_quarantine(spark, run, awkward_dir):
    job = run(feed.keep_archive)
    quarantined_df = job.read(feed.QUARANTINE)
    combined_df = job.read(feed.ARCHIVE).unionByName(
        quarantined_df.drop("payload"), allowMissingColumns=True
    )
    assert_matches_sql(combined_df, "stream_archive_messages", awkward_dir)
    assert (
        quarantined_df.select(*schemas.MESSAGES.names)
        .exceptAll(load(spark, awkward_dir, "messages"))
        .isEmpty()
    )


def test_log_pairs(spark, awkward_dir, tmp_path):
    batches_by_table = {
        table: split_into_three_batches(awkward_dir, table)
        for table in ("motion_export", "emission_export")
    }

    def start_queries(job):
        log_streams = (
            stream_table(spark, str(tmp_path / table), schemas.TABLES[table])
            for table in batches_by_table
        )
        log_pairs.keep_lane_emissions(job, *log_streams)

    totals_df = run_with_restarts(
        spark, tmp_path, batches_by_table, start_queries
    ).read(log_pairs.LANE_EMISSIONS)
    assert_matches_sql(
        totals_df.drop("speed_count"), "stream_join_exports", awkward_dir
    )


def test_silences(spark, awkward_dir, tmp_path):
    batches_by_table = {
        table: split_into_three_batches(awkward_dir, table)
        for table in ("messages", "trip_ends")
    }

    def start_queries(job):
        keep_silences(
            job,
            *(
                stream_table(spark, str(tmp_path / table), schemas.TABLES[table])
                for table in batches_by_table
            )
        )

    silences_df = run_with_restarts(
        spark, tmp_path, batches_by_table, start_queries
    ).read(SILENCES)
    assert_matches_sql(silences_df, "stream_silent_vehicles", awkward_dir)
