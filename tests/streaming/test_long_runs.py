"""Tests that the cost of a micro-batch depends on its input, not on the number of earlier batches."""

from collections import Counter

import pytest

from lanewise import schemas
from lanewise.folders import parse_partition_number
from lanewise.sinks.live_tables import LiveTable
from lanewise.sources.streams import stream_table
from lanewise.streaming import crossings, log_pairs, vehicles, visits
from lanewise.streaming.job import SNAPSHOT_BATCHES, StreamJob
from tests.builders import make_message, make_observation, write_parquet
from tests.compare import assert_matches_sql

BATCHES, SECONDS_PER_BATCH = 30, 30
JOBS = {
    "stream_deduplicate_readings": (
        vehicles.keep_unique_readings,
        vehicles.UNIQUE_READINGS,
        ["messages"],
    ),
    "stream_latest_vehicle_state": (
        vehicles.keep_vehicle_states,
        vehicles.VEHICLE_STATES,
        ["messages"],
    ),
    "stream_location_visits": (visits.keep_visits, visits.VISITS, ["messages"]),
    "stream_area_crossings": (
        crossings.keep_crossings,
        crossings.CROSSINGS,
        ["messages"],
    ),
    "stream_join_exports": (
        log_pairs.keep_lane_emissions,
        log_pairs.LANE_EMISSIONS,
        ["motion_export", "emission_export"],
    ),
}


def write_feed(feed_dir) -> None:
    """Write a file per table and batch for three vehicles entering and leaving the area, ending with a very late reading."""
    for batch in range(BATCHES):
        vehicle_times = [
            (f"v{n}", batch * SECONDS_PER_BATCH + step)
            for n in range(3)
            for step in (0, 15)
        ]
        vehicle_times += [("v0", 50)] if batch == BATCHES - 1 else []
        rows = [
            make_observation(
                vehicle,
                second,
                x=21.91 if second % 105 < 50 else 21.8,
                y=43.32,
                lane="a_0",
                speed=1.0,
                co2=2.0,
            )
            for vehicle, second in vehicle_times
        ]
        messages = [
            make_message(10 * batch + n, row["timestep_time"], location_id="a", **row)
            for n, row in enumerate(rows)
        ]
        for table, records in {
            "messages": messages,
            "motion_export": rows,
            "emission_export": rows,
        }.items():
            write_parquet(
                feed_dir / f"{table}.parquet" / f"{batch:02d}.parquet",
                records,
                schemas.TABLES[table],
            )


@pytest.fixture(scope="module")
def long_run(spark, tmp_path_factory):
    """Return the feed directory, the completed jobs, and the maximum partitions per scan by job and batch."""
    feed_dir = tmp_path_factory.mktemp("feed")
    max_partitions_scanned = Counter()
    original_scan = LiveTable._scan
    write_feed(feed_dir)

    def record_scan(table, partitions):
        key = table.versions.root.split("/")[-2], max(
            parse_partition_number(partition, "batch") for partition in partitions
        )
        max_partitions_scanned[key] = max(max_partitions_scanned[key], len(partitions))
        return original_scan(table, partitions)

    jobs = {name: StreamJob(spark, str(feed_dir / name)) for name in JOBS}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LiveTable, "_scan", record_scan)
        for name, (pipeline, _, tables) in JOBS.items():
            sources = (
                (f"{feed_dir}/{table}.parquet", schemas.TABLES[table])
                for table in tables
            )
            pipeline(
                jobs[name],
                *(
                    stream_table(spark, path, schema, files_per_batch=1)
                    for path, schema in sources
                ),
            )
        for job in jobs.values():
            job.wait()
    return feed_dir, jobs, max_partitions_scanned


@pytest.mark.parametrize("name", JOBS)
def test_partition_scans_stay_bounded_and_results_match_reference_sql(long_run, name):
    feed_dir, jobs, max_partitions_scanned = long_run
    assert jobs[name].queries[0].lastProgress["batchId"] == BATCHES - 1
    assert_matches_sql(
        jobs[name].read(JOBS[name][1]).drop("speed_count"), name, feed_dir
    )
    assert (
        max(max_partitions_scanned[name, batch] for batch in range(BATCHES - 2))
        <= SNAPSHOT_BATCHES + 3
    )


def test_latest_state_table_is_read_from_snapshot(long_run):
    states_df = long_run[1]["stream_latest_vehicle_state"].read(vehicles.VEHICLE_STATES)
    assert len(states_df.inputFiles()) <= SNAPSHOT_BATCHES + 3
