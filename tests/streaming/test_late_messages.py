"""Tests for how late-arriving messages affect stored results."""

import itertools
import time
from datetime import UTC, datetime, timedelta
from functools import partial
from unittest import mock

import pytest

from lanewise import schemas
from lanewise.plans.windows import Windows
from lanewise.sources.streams import EARLIEST, LATEST, stream_messages, stream_table
from lanewise.streaming import (
    alerts,
    crossings,
    monitor,
    silences,
    speeds,
    statistics,
    vehicles,
    visits,
)
from lanewise.streaming.job import STATE_SETTINGS, StreamJob
from tests.builders import at, make_dataframe, make_message, write_parquet
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends messages to the topic and runs a job until it has caught up."""
    file_numbers = itertools.count()

    def publish_and_run(
        pipeline, messages, starting_offsets=EARLIEST, mirrors=()
    ) -> StreamJob:
        write_parquet(
            tmp_path / "topic" / f"{next(file_numbers)}.parquet",
            messages,
            schemas.MESSAGES,
        )
        job = StreamJob(spark, str(tmp_path / "job"), mirrors=mirrors)
        pipeline(
            job,
            stream_messages(
                spark,
                str(tmp_path / "topic"),
                starting_offsets,
                state_folder=job.state_folder,
            ),
        )
        return job.wait()

    return publish_and_run


def test_speeds_compare_numerically_and_window_end_is_exclusive(spark, deliver):
    readings = [(0, "9.5"), (5, "52.9"), (9.999, "100.0"), (10, "1")]
    messages = [
        make_message(n, second, location_id="a", vehicle_speed=speed)
        for n, (second, speed) in enumerate(readings)
    ]
    statistics_df = deliver(statistics.keep_statistics, messages).read(
        statistics.STATISTICS
    )
    assert_same_rows(
        statistics_df.select(
            "start_time", "min_vehicle_speed", "max_vehicle_speed", "count"
        ),
        [(at(0), 9.5, 100.0, 3), (at(10), 1.0, 1.0, 1)],
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_watermark_closes_old_windows_and_evicts_their_state(deliver):
    pipeline = partial(statistics.keep_statistics, windows=Windows(lateness="1 minute"))
    deliver(
        pipeline,
        [make_message(0, 0, location_id="a"), make_message(1, 500, location_id="a")],
    )
    job = deliver(
        pipeline,
        [make_message(2, 1, location_id="a"), make_message(3, 495, location_id="a")],
    )
    counts_df = job.read(statistics.STATISTICS).select("start_time", "count")
    assert_same_rows(counts_df, [(at(0), 1), (at(490), 1), (at(500), 1)])
    assert job.queries[0].lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_starting_from_latest_offset_skips_only_the_backlog(deliver):
    deliver(
        vehicles.keep_vehicle_states,
        [make_message(5, 0, vehicle_id="old", timestep_time=0)],
        LATEST,
    )
    job = deliver(
        vehicles.keep_vehicle_states,
        [make_message(6, 0, vehicle_id="new", timestep_time=0)],
        LATEST,
    )
    assert [row.vehicle_id for row in job.read(vehicles.VEHICLE_STATES).collect()] == [
        "new"
    ]


def test_ranking_promotes_unchanged_location_when_top_score_drops(deliver):
    pipeline = partial(
        monitor.keep_window_tables, tables=[monitor.POLLUTION_DATA], top=1
    )
    deliver(
        pipeline,
        [
            make_message(0, 0, location_id="a", vehicle_co2=9),
            make_message(1, 0, location_id="b", vehicle_co2=5),
        ],
    )
    ranking_df = deliver(
        pipeline, [make_message(2, 0, location_id="a", vehicle_co2=-8)]
    ).read(monitor.POLLUTION_DATA.spec)
    assert_same_rows(
        ranking_df.select("rank", "location_id", "pollution"), [(1, "b", 5.0)]
    )


def test_late_message_merges_two_visits(deliver):
    def update_visits(*seconds):
        messages = [
            make_message(int(second), second, vehicle_id="v", location_id="a")
            for second in seconds
        ]
        return (
            deliver(visits.keep_visits, messages)
            .read(visits.VISITS)
            .select("first_seen", "last_seen")
        )

    assert_same_rows(
        update_visits(70, 100, 130.001), [(at(70), at(100)), (at(130.001), at(130.001))]
    )
    assert_same_rows(update_visits(130), [(at(70), at(130.001))])


def test_alert_is_raised_extended_and_retracted(deliver):
    offsets = itertools.count()

    def update_alerts(seconds, speed, copies):
        messages = [
            make_message(next(offsets), second, location_id="a", vehicle_speed=speed)
            for second in seconds * copies
        ]
        return (
            deliver(alerts.keep_alerts, messages)
            .read(alerts.ALERTS)
            .select("start_time", "end_time")
        )

    assert update_alerts([60, 70], speed=0, copies=5).isEmpty()
    assert_same_rows(
        update_alerts([80, 90, 100], speed=0, copies=5), [(at(60), at(110))]
    )
    assert_same_rows(update_alerts([110, 120], speed=0, copies=5), [(at(60), at(130))])
    assert_same_rows(update_alerts([100], speed=50, copies=16), [(at(60), at(100))])
    assert update_alerts([70], speed=50, copies=16).isEmpty()


def test_late_reading_updates_entry_time_and_replay_writes_nothing(deliver):
    def make_reading(offset, second, x):
        return make_message(
            offset,
            0,
            vehicle_id="v",
            timestep_time=second,
            vehicle_x=x,
            vehicle_y=43.32,
        )

    deliver(
        crossings.keep_crossings,
        [make_reading(0, 10, 21.8), make_reading(1, 4000, 21.91)],
    )
    deliver(crossings.keep_crossings, [make_reading(2, 8000, 21.8)])
    job = deliver(crossings.keep_crossings, [make_reading(3, 3000, 21.91)])
    assert_same_rows(
        job.read(crossings.CROSSINGS),
        [("v", 3000.0, "enter", 3, None), ("v", 8000.0, "exit", 2, 5000.0)],
    )
    mirror = mock.Mock()
    deliver(crossings.keep_crossings, [make_reading(4, 3000, 21.8)], mirrors=[mirror])
    mirror.assert_not_called()


def test_vehicles_are_counted_once_across_batches(deliver):
    def make_messages(first_offset, vehicle_ids):
        return [
            make_message(first_offset + n, n, vehicle_id=vehicle_id, location_id="a")
            for n, vehicle_id in enumerate(vehicle_ids)
        ]

    deliver(speeds.keep_vehicle_counts, make_messages(0, ["v", "v", "V"]))
    counts_df = deliver(speeds.keep_vehicle_counts, make_messages(3, ["v", ""])).read(
        speeds.VEHICLE_COUNTS
    )
    assert_same_rows(counts_df, [(at(0), at(60), "a", 5, 3)])


def test_wall_clock_monitor_ignores_event_time(deliver):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    messages = [
        make_message(n, second, location_id="a", vehicle_speed=n)
        for n, second in enumerate([0, 1e6, -1e6])
    ]
    ((start, end, *totals),) = collect_rows(
        monitor.monitor_overview(deliver(monitor.keep_wall_clock_monitor, messages))
    )
    assert (
        started_at < end
        and start <= datetime.now(UTC).replace(tzinfo=None)
        and end - start == timedelta(seconds=10)
    )
    assert totals == ["a", 2.0, 0.0, 1.0, None, 3, 1, 1, 0.0]


def test_wall_clock_monitor_reads_source_once_and_is_stateless(deliver):
    pipeline = partial(monitor.keep_wall_clock_monitor, windows=Windows(seconds=1))
    deliver(pipeline, [make_message(0, 0, location_id="a")])
    time.sleep(1)
    job = deliver(pipeline, [make_message(1, 0, location_id="a")])
    assert job.read(monitor.AVG_DATA.spec).count() == 2
    (query,) = job.queries
    assert (
        query.lastProgress["numInputRows"],
        query.lastProgress["stateOperators"],
    ) == (1, [])


@pytest.mark.parametrize(
    ("keep", "first", "others"),
    [
        (statistics.keep_statistics, None, [3]),
        (statistics.keep_top_visits, 2, [1, 3]),
        (monitor.keep_monitor, 2, [1, 3]),
    ],
)
def test_rejects_restart_with_different_top_n(deliver, keep, first, others):
    deliver(partial(keep, top=first), [make_message(0, 0, location_id="a")])
    for top_n in others:
        with pytest.raises(ValueError, match=f"started with top={first or 0}"):
            deliver(partial(keep, top=top_n), [])
    deliver(partial(keep, top=first), [])


def test_single_table_decodes_only_required_fields(spark):
    job = mock.Mock()
    monitor.keep_window_tables(
        job, make_dataframe(spark, [], schemas.MESSAGES), [monitor.VISITS_DATA]
    )
    assert set(job.start.call_args.args[1].columns) & set(schemas.READING_COLUMNS) == {
        "location_id"
    }


def test_silence_is_reported_withdrawn_then_deleted_by_late_message(
    spark, deliver, tmp_path
):
    write_parquet(tmp_path / "ends" / "none.parquet", [], schemas.TRIP_ENDS)
    pipeline = partial(
        silences.keep_silences,
        trip_ends=stream_table(spark, str(tmp_path / "ends"), schemas.TRIP_ENDS),
    )

    def update_silences(*messages):
        return (
            deliver(pipeline, messages)
            .read(silences.SILENCES)
            .select("last_seen", "back_at", "status")
        )

    assert update_silences(
        make_message(0, 0, vehicle_id="v"), make_message(1, 5)
    ).isEmpty()
    assert_same_rows(update_silences(make_message(2, 6)), [(at(0), None, "silent")])
    assert_same_rows(
        update_silences(make_message(3, 9, vehicle_id="v")),
        [(at(0), at(9), "withdrawn")],
    )
    assert update_silences(make_message(4, 4, vehicle_id="v")).isEmpty()


def test_rejects_writing_to_existing_table_without_checkpoints(
    spark, deliver, tmp_path
):
    states_table = StreamJob(spark, str(tmp_path / "job")).table(
        vehicles.VEHICLE_STATES
    )
    states_table.upsert(
        make_dataframe(
            spark, [{"vehicle_id": "left by another job"}], states_table.schema
        ),
        7,
    )
    with pytest.raises(ValueError, match="no checkpoints"):
        deliver(vehicles.keep_vehicle_states, [])
