"""Tests for versioned output, live tables, connectors and the shared workspace."""

import uuid
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from lanewise import schemas
from lanewise.folders import VersionedOutput
from lanewise.sinks.live_tables import LiveTable, TableSpec
from lanewise.sinks.mirrors import ConnectorMirror, ConsoleMirror, cassandra
from lanewise.sinks.points import POINTS_PER_REQUEST, HttpSender, write_points
from lanewise.sinks.tables import replace_csv, replace_table
from lanewise.sources.tables import read_table
from lanewise.workspace import new_folder_path, shared_folder
from tests.builders import make_dataframe
from tests.compare import assert_same_rows, get_physical_plan

GAUGES = TableSpec(
    "gauges", "name string, second double, value int", ("name", "second"), "second", 10
)


@pytest.fixture
def gauges(spark):
    return lambda *rows: spark.createDataFrame(rows, GAUGES.columns)


def test_rerun_replaces_table_unless_interrupted(spark, gauges, tmp_path):
    path, schema = str(tmp_path), gauges().schema
    (tmp_path / "notes.txt").write_text("not ours")
    replace_table(gauges(("a", 1.0, 1)), path)
    replace_table(gauges(("a", 1.0, 2)), path)
    with pytest.raises(KeyboardInterrupt), VersionedOutput(
        spark, path
    ).new() as version_dir:
        gauges(("a", 1.0, 3)).write.parquet(version_dir)
        raise KeyboardInterrupt
    assert_same_rows(read_table(spark, path, schema), [("a", 1.0, 2)])
    assert (tmp_path / "notes.txt").exists()


def test_uncommitted_table_version_is_not_read(spark, gauges, tmp_path):
    gauges(("a", 1.0, 1)).write.parquet(str(tmp_path / "version=1"))
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), gauges().schema)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [None, "", " ", ' a,"b" \\', "two\nlines", "#é"]
    df = make_dataframe(
        spark,
        [{"timestep_time": text, "location_id": text} for text in texts],
        schemas.READING_TEXT,
    )
    replace_csv(df, str(tmp_path))
    assert_same_rows(read_table(spark, str(tmp_path), schemas.READING_TEXT), df)


def test_upsert_uses_latest_batch_and_attempt(spark, gauges, tmp_path):
    table = LiveTable(spark, str(tmp_path), GAUGES)
    assert table.read().isEmpty()
    table.upsert(gauges(("a", 1.0, 1), (None, 25.0, 1)), 9)
    table.upsert(gauges((None, 25.0, 2), ("only in the failed attempt", 25.0, 2)), 10)
    table.upsert(gauges((None, 25.0, None)), 10)
    assert_same_rows(table.read(), [("a", 1.0, 1), (None, 25.0, None)])
    assert_same_rows(table.read(before=10), [("a", 1.0, 1), (None, 25.0, 1)])


def test_lookups_prune_period_partitions(spark, gauges, tmp_path):
    table = LiveTable(spark, str(tmp_path), GAUGES)
    table.upsert(gauges(("a", -5.0, 1), ("a", 21.0, 2), ("b", 25.0, 3)), 0)
    for df in (
        table.read_since(22),
        table.read_sharing(gauges(("x", 25.0, 0)), ["second"]),
    ):
        assert_same_rows(df, [("b", 25.0, 3)])
        assert all("/period=2/" in path for path in df.inputFiles())


def test_lookback_is_per_key_and_filters_are_pushed_down(spark, gauges, tmp_path):
    table = LiveTable(spark, str(tmp_path), GAUGES)
    table.upsert(
        gauges(*((name, second, 0) for name in "abc" for second in (1.0, 50.0))), 0
    )
    df = table.read_each_since(
        spark.createDataFrame([("a", 0.0), ("b", 49.5)], "name string, since double"),
        "name",
    )
    assert_same_rows(df, [("a", 1.0, 0), ("a", 50.0, 0), ("b", 50.0, 0)])
    assert (
        "Or(And(EqualTo(name,a),GreaterThanOrEqual(second,0.0)),GreaterThanOrEqual(second,49.0))"
        in get_physical_plan(df)
    )
    assert "LessThanOrEqual(second,1.0)" in get_physical_plan(
        table.read_sharing(gauges(("a", 1.0, 0)), GAUGES.key)
    )


def test_replace_writes_only_changed_rows(spark, gauges, tmp_path):
    mirror = mock.Mock()
    table = LiveTable(spark, str(tmp_path), GAUGES, [mirror])
    table.upsert(gauges(("same", 1.0, None), ("changed", 1.0, 1), ("gone", 1.0, 1)), 0)
    new_rows = [("same", 1.0, None), ("changed", 1.0, 2), ("new", 1.0, 3)]
    table.replace(table.read(), gauges(*new_rows), 1)
    assert_same_rows(table.read(), new_rows)
    expected_changes = [
        ("changed", 1.0, 2, False),
        ("new", 1.0, 3, False),
        ("gone", 1.0, 1, True),
    ]
    assert_same_rows(mirror.call_args.args[1], expected_changes)


def test_compaction_preserves_rows_and_allows_resuming(spark, gauges, tmp_path):
    table = LiveTable(spark, str(tmp_path), GAUGES)
    for batch_id in range(5):
        table.upsert(
            gauges(("counter", 1.0, batch_id), (f"from {batch_id}", 1.0, 0)), batch_id
        )
    table.replace(gauges(("from 0", 1.0, 0)), gauges(), 5)
    current_rows = table.read().collect()
    previous_rows = table.read(before=5).collect()
    files = table.read().inputFiles()

    table.compact()
    assert_same_rows(table.read(), current_rows)
    assert_same_rows(table.read(before=5), previous_rows)
    assert (len(files), len(table.read().inputFiles())) == (6, 3)
    table.upsert(gauges(("new", 1.0, 0)), 6)
    assert_same_rows(table.read(), [*current_rows, ("new", 1.0, 0)])


def test_mirrors_receive_full_rows_including_nulls(spark, gauges, tmp_path, capsys):
    db_mirror = ConnectorMirror(
        "parquet", table_option="path", table_prefix=f"{tmp_path}/database/"
    )
    LiveTable(spark, str(tmp_path), GAUGES, [db_mirror, ConsoleMirror()]).upsert(
        gauges(("mirrored", 1.0, None)), 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/database/gauges"), [("mirrored", 1.0, None)]
    )
    assert "mirrored" in capsys.readouterr().out


def test_cassandra_mirror_fills_nulls_only_in_key_columns(spark, tmp_path):
    mirror = replace(
        cassandra("traffic"),
        source_format="parquet",
        table_option="path",
        table_prefix=f"{tmp_path}/",
    )
    df = spark.createDataFrame([(None, None)], "location_id string, vehicle_id string")
    for table_name, expected in [("statistics", "(no location)"), ("archive", None)]:
        mirror(table_name, df)
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{table_name}"), [(expected, None)]
        )


def test_write_points_limits_points_per_request(spark, tmp_path):
    def record_request(points):
        (tmp_path / uuid.uuid4().hex).write_text("\n".join(points))

    total = 2 * POINTS_PER_REQUEST + 2
    write_points(
        spark.range(total, numPartitions=2).select(
            F.col("id").cast("string").alias("point")
        ),
        record_request,
        "any",
    )
    requests = [path.read_text().split("\n") for path in tmp_path.iterdir()]
    assert sorted(map(len, requests)) == [1, 1, POINTS_PER_REQUEST, POINTS_PER_REQUEST]
    assert sorted(int(point) for request in requests for point in request) == list(
        range(total)
    )


def test_http_sender_reads_token_from_environment(monkeypatch):
    # The URL and token are dummy values, and no request is sent.
    monkeypatch.setenv("STORE_TOKEN", "made-up")
    with mock.patch("urllib.request.urlopen") as mock_urlopen:
        HttpSender("https://store.invalid/write", "STORE_TOKEN")(["m a=1 1", "m a=2 2"])
    request = mock_urlopen.call_args.args[0]
    assert (request.data, request.get_header("Authorization")) == (
        b"m a=1 1\nm a=2 2",
        "Token made-up",
    )


def mock_cluster_session(checkpoint_dir: str | None) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = checkpoint_dir
    session.sparkContext.master = "yarn"
    return session


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session(None))
    assert new_folder_path(
        mock_cluster_session("hdfs://cluster/work/"), "run"
    ).startswith("hdfs://cluster/work/lanewise/run-")
