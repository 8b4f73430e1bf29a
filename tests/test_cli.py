"""Tests for the CLI, from raw logs to live tables."""

from unittest import mock

import pytest

from lanewise import schemas
from lanewise.cli.main import build_parser, main
from lanewise.sources.tables import read_table, table_path
from lanewise.streaming.job import StreamJob
from lanewise.streaming.statistics import STATISTICS, TOP_VISITS


@pytest.mark.parametrize(
    "line",
    [
        "",
        "train data",
        "train data model extra",
        "report data 4",
        "query unknown data",
        "stream monitor a b --top 0",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(line.split())


@pytest.mark.parametrize(
    "command", ["", "report", "train", "query", "stream", "stream score"]
)
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*command.split(), "--help"])
    assert "usage: lanewise" in capsys.readouterr().out


def test_end_to_end_from_raw_logs_to_live_statistics(
    spark, sample_dir, tmp_path, capsys
):
    def run_cli(command: str) -> str:
        main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    run_cli(
        f"combine {table_path(sample_dir, 'motion_export')} {table_path(sample_dir, 'emission_export')} @wide"
    )
    assert "Busiest lane of each hour" in run_cli("report @wide/observations 3")
    assert "between seconds 300 and 7500" in run_cli(
        "report @wide/observations 1 21.9 43.32 ENORMOUS 300 7200"
    )
    run_cli("compact @wide/observations @compact")
    run_cli("publish @compact @topic --start 2025-03-10T09:00")
    assert "top_visits" in run_cli(
        "stream statistics @topic @live --once --window 60 --top 2 --console"
    )
    assert "visited_count" in run_cli("table @live top_visits")

    job = StreamJob(spark, str(tmp_path / "live"))
    windows = job.read(STATISTICS).collect()
    observations_df = read_table(
        spark, str(tmp_path / "wide/observations"), schemas.OBSERVATIONS
    )
    assert sum(window["count"] for window in windows) == observations_df.count()
    assert {(window.end_time - window.start_time).seconds for window in windows} == {60}
    assert len({window.start_time for window in windows}) > 10
    assert job.read(TOP_VISITS).count() == 2


def test_named_query_writes_its_result(spark, sample_dir, tmp_path):
    main(["query", "profile_observations", sample_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "version=1")).count() == 27


def test_table_command_fails_on_missing_job_directory(spark, tmp_path):
    with pytest.raises(SystemExit, match="no streaming job has run"):
        main(["table", str(tmp_path / "mistyped"), "statistics"])


EXTRA_STREAM_ARGUMENTS = {
    "speed-ratios": ["{data}/labelled_readings.parquet"],
    "crossings": ["21.9", "43.3", "LARGE"],
    "silences": ["{data}/trip_ends.parquet"],
    "mapped-tables": ["cassandra:traffic"],
}


@pytest.mark.parametrize(
    "name",
    "top-visits monitor wall-clock-monitor archive feed-health extreme-vehicles sliding-speeds speed-ratios "
    "vehicle-counts alerts deduplicate vehicle-states visits crossings silences mapped-tables".split(),
)
def test_each_stream_command_builds_its_queries(spark, sample_dir, tmp_path, name):
    extra_args = [
        argument.format(data=sample_dir)
        for argument in EXTRA_STREAM_ARGUMENTS.get(name, [])
    ]
    with mock.patch.object(StreamJob, "start", autospec=True) as mock_start:
        main(
            [
                "stream",
                name,
                table_path(sample_dir, "messages"),
                str(tmp_path),
                *extra_args,
            ]
        )
    job, _, stream_df, _ = mock_start.call_args.args
    assert stream_df.isStreaming and job.trigger == "10 seconds"
