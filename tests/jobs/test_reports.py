"""Tests for printed reports and extracts, with Parquet and CSV input."""

import csv

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise import schemas
from lanewise.functions.clock import Period
from lanewise.functions.geo import CITY_CENTRE
from lanewise.jobs.reports import run_report, write_extract
from lanewise.jobs.running_report import RunningLaneReport
from lanewise.plans.congestion import congestion_findings
from lanewise.sources.tables import read_csv, read_table, table_path
from tests.builders import make_dataframe, make_observation, write_parquet
from tests.compare import assert_same_rows


@pytest.fixture
def csv_file(tmp_path) -> str:
    rows = [
        make_observation(
            "a",
            1,
            x=21.91,
            y=43.32,
            speed=2.0,
            angle=350.0,
            pos=5.0,
            route="one, two",
            sim_hour=0.0,
        ),
        make_observation(
            "a", 2, x=21.911, y=43.32, speed=4.0, angle=10.0, sim_hour=0.0
        ),
        make_observation("b", 2, x=21.95, y=43.32, speed=30.0, sim_hour=0.0),
    ]
    with open(tmp_path / "run.csv", "w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow([*schemas.OBSERVATIONS.names[:-1], "hour"])
        writer.writerows(
            [row.get(name) for name in schemas.OBSERVATIONS.names] for row in rows
        )
    return str(tmp_path / "run.csv")


def test_area_report_from_csv(spark, csv_file, capsys):
    assert_same_rows(
        run_report(spark, csv_file, 1, 21.91, 43.32, "SMALL"),
        [
            ("speed", 4.0, 2.0, 3.0, 2**0.5, 2),
            ("angle", 350.0, 10.0, 180.0, 170 * 2**0.5, 2),
            ("pos", 5.0, 5.0, 5.0, None, 2),
        ],
    )
    assert "SMALL square around (21.91, 43.32)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "start, length, kept", [(1, 10, 1), (1, None, 2), (None, 10, 2), (5, 1, 0)]
)
def test_period_filter_applies_only_with_both_start_and_length(
    spark, csv_file, tmp_path, start, length, kept
):
    report = run_report(spark, str(tmp_path), 1, 21.91, 43.32, "SMALL", start, length)
    assert [row.row_count for row in report.collect()] == [kept] * 3


@pytest.mark.parametrize("mode", [1, 4])
def test_report_rejects_missing_centre_or_unknown_mode(spark, csv_file, mode):
    with pytest.raises(ValueError):
        run_report(spark, csv_file, mode)


def test_read_csv_supports_schema_inference(spark, csv_file):
    dtypes = dict(read_csv(spark, csv_file, inferSchema="true").dtypes)
    assert (dtypes["vehicle_id"], dtypes["vehicle_speed"], dtypes["hour"]) == (
        "string",
        "double",
        "double",
    )


def test_csv_columns_are_resolved_by_name_and_invalid_input_is_rejected(
    spark, tmp_path
):
    (tmp_path / "other.csv").write_text("extra,hour,vehicle_CO2\nx,1,NaN\ny,2.0, 7 \n")
    schema = StructType(
        [schemas.OBSERVATIONS["vehicle_co2"], schemas.OBSERVATIONS["sim_hour"]]
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), schema), [(None, 1.0), (7.0, 2.0)]
    )
    with pytest.raises(ValueError, match="lacks the columns timestep_time"):
        run_report(spark, str(tmp_path), 2)
    with pytest.raises(FileNotFoundError):
        run_report(spark, str(tmp_path / "mistyped.csv"), 2)


def test_lane_report_prints_thirty_lanes_twice_and_returns_all(spark, tmp_path, capsys):
    rows = [
        make_observation("a", second, lane=f"street{second}_0") for second in range(45)
    ]
    assert (
        run_report(
            spark,
            write_parquet(tmp_path / "run.parquet", rows, schemas.OBSERVATIONS),
            2,
        ).count()
        == 45
    )
    assert capsys.readouterr().out.count("_0|") == 60


def test_congestion_findings_break_waiting_ties_and_keep_busiest_lane_ties(spark):
    rows = [
        make_observation("a", 0, lane="b", sim_hour=1.0, waiting=2.0),
        make_observation("a", 1, lane=None, sim_hour=1.0, waiting=2.0),
        make_observation("a", 2, lane="a", sim_hour=None, waiting=2.0),
        make_observation("a", 3, lane="never waits", sim_hour=2.0),
    ]
    assert_same_rows(
        congestion_findings(make_dataframe(spark, rows)),
        [
            ("longest_waiting_lane", None, None, 2.0, None),
            ("longest_waiting_hour", None, None, 2.0, None),
            ("busiest_lane", 1.0, "b", None, 1),
            ("busiest_lane", 1.0, None, None, 1),
            ("busiest_lane", 2.0, "never waits", None, 1),
        ],
    )
    assert congestion_findings(make_dataframe(spark, [])).isEmpty()


def test_extract_is_idempotent(spark, awkward_dir, tmp_path):
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    period = Period(300, 7200)
    extract_df = write_extract(
        spark, table_path(awkward_dir, "observations"), first_path, CITY_CENTRE, period
    )
    write_extract(spark, first_path, second_path, CITY_CENTRE, period)
    assert extract_df.count() > 100
    assert_same_rows(read_table(spark, second_path, schemas.OBSERVATIONS), extract_df)


def test_running_report_counts_each_load_exactly_once_after_failure(spark, tmp_path):
    def make_speed_df(*offsets):
        return make_dataframe(
            spark, [make_observation("a", 0, speed=1e9 + offset) for offset in offsets]
        )

    report = RunningLaneReport(spark, str(tmp_path))
    assert report.add_load("day/1", make_speed_df(1, 2))
    with pytest.raises(Exception, match="made-up failure"):
        report.add_load(
            "day/2", make_speed_df(3).filter(F.isnull(F.raise_error("made-up failure")))
        )
    assert report.read().first().row_count == 2

    restarted = RunningLaneReport(spark, str(tmp_path))
    assert [
        restarted.add_load(name, make_speed_df(3))
        for name in ("day/2", "day/2", "day/1")
    ] == [True, False, False]
    assert_same_rows(
        restarted.read(), [(None, 3, 1, 1e9 + 1, 1e9 + 3, 1e9 + 2, 1.0, None)]
    )


def test_congestion_report_prints_all_tied_lanes_without_truncation(
    spark, tmp_path, capsys
):
    lanes = [f"{'long' * 20}{number}_0" for number in range(45)]
    rows = [
        make_observation("a", second, lane=lane, sim_hour=0.0)
        for second, lane in enumerate(lanes)
    ]
    run_report(
        spark, write_parquet(tmp_path / "run.parquet", rows, schemas.OBSERVATIONS), 3
    )
    output = capsys.readouterr().out
    assert all(lane in output for lane in lanes)
