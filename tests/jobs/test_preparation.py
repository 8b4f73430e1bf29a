"""Tests for the output of each preparation job and its compatibility with the downstream job."""

import re

from pyspark.sql import functions as F

from lanewise import schemas
from lanewise.functions.clock import Period
from lanewise.jobs.backfill import backfill_windows
from lanewise.jobs.preparation import (
    count_dropped_rows,
    write_compact,
    write_labelled,
    write_observations,
)
from lanewise.jobs.publish import export_points, build_history_points, publish_readings
from lanewise.plans.readings import decode_messages, pair_logs
from lanewise.sinks.points import read_points
from lanewise.sources.tables import load, read_table, table_path
from tests.builders import make_dataframe, make_observation, write_parquet
from tests.compare import assert_same_rows, get_physical_plan

EMISSION_VALUES = {"co2": 3000.0, "co": 0.0, "hc": 0.0, "pmx": 0.0, "noise": 60.0}


def test_write_observations_overwrites_only_affected_partitions(spark, tmp_path):
    def combine_logs(name, motion, emission):
        motion_path = write_parquet(
            tmp_path / f"{name}-motion.parquet", motion, schemas.MOTION
        )
        emission_path = write_parquet(
            tmp_path / f"{name}-emission.parquet", emission, schemas.EMISSION
        )
        table = write_observations(
            spark, motion_path, emission_path, str(tmp_path / "out")
        )
        return table.select("vehicle_id", "timestep_time", "vehicle_co2", "sim_hour")

    combine_logs(
        "first",
        [make_observation("a", 5), make_observation("a", 3600)],
        [
            make_observation("a", 5, co2=1.0),
            make_observation("early", 6),
            make_observation("gone", 3600),
        ],
    )
    table = combine_logs(
        "rerun",
        [make_observation("b", 3601)],
        [
            make_observation("b", 3601, co2=2.0),
            make_observation("orphan", 3601, co2=3.0),
        ],
    )
    assert_same_rows(table, [("a", 5.0, 1.0, 0.0), ("b", 3601.0, 2.0, 1.0)])
    unmatched = read_table(
        spark, str(tmp_path / "out/unmatched_emissions"), schemas.EMISSION
    )
    assert sorted(row.vehicle_id for row in unmatched.collect()) == ["early", "orphan"]

    second_hour = read_table(
        spark,
        str(tmp_path / "out/observations"),
        schemas.OBSERVATIONS,
        Period(3600, 60),
    )
    assert re.search(r"PartitionFilters: .*run_hour", get_physical_plan(second_hour))
    assert [row.vehicle_id for row in second_hour.collect()] == ["b"]


def test_dropped_rows_are_counted_by_reason(spark):
    position = {"x": 21.9, "y": 43.3}
    motion = [make_observation("kept", 0, **position)] * 3 + [
        make_observation(None, 0),
        make_observation("alone", 0),
        make_observation("lost", 0),
    ]
    motion.append(make_observation("unscored", 0, **position))
    emission = [make_observation("kept", 0, **EMISSION_VALUES)] * 2 + [
        make_observation(None, 0),
        make_observation("lost", 0, **EMISSION_VALUES),
        make_observation("unscored", 0),
    ]
    drop_counts = count_dropped_rows(
        pair_logs(
            make_dataframe(spark, motion, schemas.MOTION),
            make_dataframe(spark, emission, schemas.EMISSION),
        )
    )
    assert drop_counts == {
        "no_vehicle": 2,
        "repeated": 3,
        "no_partner": 1,
        "no_position": 1,
        "no_score": 1,
        "kept": 1,
    }


def test_compact_readings_round_trip_through_csv_and_publishing(
    spark, awkward_dir, tmp_path
):
    folder = str(tmp_path / "compact")
    topic = str(tmp_path / "topic")
    compact = write_compact(spark, table_path(awkward_dir, "observations"), folder)
    publish_readings(spark, folder, topic)
    publish_readings(spark, folder, topic)
    messages = read_table(spark, topic, schemas.MESSAGES)
    expected = compact.withColumn(
        "timestep_time", F.col("timestep_time").cast("double")
    )
    assert_same_rows(
        decode_messages(messages).select(*schemas.READING_COLUMNS),
        expected.union(expected),
    )
    assert messages.select("msg_offset").distinct().count() == messages.count()


def test_labelled_and_unlabelled_rows_are_written_to_separate_tables(
    spark, awkward_dir, tmp_path
):
    readings = write_labelled(spark, table_path(awkward_dir, "readings"), str(tmp_path))
    labelled = read_table(spark, str(tmp_path / "labelled"), schemas.LABELLED)
    unlabelled = read_table(spark, str(tmp_path / "unlabelled"), schemas.READING)
    assert {row.pollution_index for row in labelled.collect()} == {0, 1, 2}
    assert labelled.count() == readings.filter("label is not null").count()
    assert_same_rows(
        unlabelled, readings.filter("label is null").select(*schemas.READING_COLUMNS)
    )


def test_backfill_overwrites_only_requested_hours(spark, tmp_path):
    def backfill(name, seconds, hours=()):
        readings = [
            {"timestep_time": second, "location_id": name} for second in seconds
        ]
        path = write_parquet(
            tmp_path / f"{name}.parquet", readings, schemas.READING_TEXT
        )
        return backfill_windows(spark, path, str(tmp_path / "windows"), hours=hours)

    backfill("old", ["5", "3605", "7205"])
    table = backfill("new", ["15", "3615"], hours=[1, 2])
    assert_same_rows(
        table.select("window_start", "location_id"), [(0.0, "old"), (3610.0, "new")]
    )


def test_points_are_serialized_as_line_protocol(spark):
    rows = [
        {
            **make_observation("a b,c", 2, speed=1e-7),
            "location_id": 'x "y"',
            "pollution_index": 1,
        }
    ] * 2 + [make_observation("", 3)]
    points = (
        build_history_points(make_dataframe(spark, rows, schemas.LABELLED))
        .orderBy("point_time")
        .collect()
    )
    assert [(row.field_count, row.location_field) for row in points] == [
        (4, r'location_id="x \"y\""'),
        (1, None),
    ]
    assert [row.point for row in points] == [
        r'vehicle_reading,vehicle_id=a\ b\,c timestep_time=2,vehicle_speed=1.0E-7,location_id="x \"y\"",'
        "pollution_index=1i 2000000000",
        "vehicle_reading timestep_time=3 3000000000",
    ]


def test_export_points_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        points = export_points(
            spark, table_path(awkward_dir, "labelled_readings"), str(tmp_path)
        )
    assert_same_rows(read_points(spark, str(tmp_path)), points.select("point"))
    assert (
        points.count()
        == load(spark, awkward_dir, "labelled_readings").distinct().count()
    )
    assert (
        sum(file.read_bytes().count(b"\n") for file in tmp_path.rglob("*.txt"))
        == points.count()
    )


def test_modified_file_is_reexported(spark, tmp_path):
    for row_count in (1, 2):
        path = write_parquet(
            tmp_path / "data.parquet",
            [make_observation("a", n) for n in range(row_count)],
            schemas.LABELLED,
        )
        export_points(spark, path, str(tmp_path / "points"))
    assert read_points(spark, str(tmp_path / "points")).count() == 2
