"""Tests for ingesting and merging delivered files, with interruptions and retries. Malformed lines are synthetic."""

from contextlib import contextmanager
from unittest import mock

import pytest

from lanewise import schemas
from lanewise.jobs.ingest import DeliveryTable, validate_lines
from lanewise.jobs.merge import ObservationUpsertTable
from lanewise.sinks.tables import write_by_hour
from lanewise.sources.deliveries import read_delivered_lines
from lanewise.sources.tables import load, read_table
from tests.builders import at, make_dataframe, make_observation
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.settings import session_settings


@contextmanager
def stopped_before_commit():
    with mock.patch(
        "lanewise.folders.touch", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        yield


def make_delivery(spark, file_id: int, rows: list[dict]):
    """Build the lines of a delivered file, one per observation. Arrival time increases with `file_id`."""
    csv_lines = (
        ",".join(str(row.get(name, "")) for name in schemas.OBSERVATIONS.names)
        for row in rows
    )
    file_metadata = {"file_id": file_id, "arrived_at": at(file_id)}
    records = [
        {**file_metadata, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(csv_lines, 1)
    ]
    return make_dataframe(spark, records, schemas.DELIVERED_LINES)


def speeds(table: ObservationUpsertTable):
    return table.read().select(
        "vehicle_id", "timestep_time", "vehicle_speed", "action", "source_file_id"
    )


@pytest.fixture
def lines(spark, awkward_dir):
    return load(spark, awkward_dir, "observation_lines")


def test_ingest_loads_each_file_exactly_once(spark, lines, tmp_path):
    table = DeliveryTable(spark, str(tmp_path))
    table.ingest(lines.filter("file_id < 2"))
    with stopped_before_commit():
        table.ingest(lines.filter("file_id < 5"))
    assert table.loaded_files().count() == 2
    table.ingest(lines)
    table.ingest(lines)

    validated = validate_lines(lines)
    accepted = validated.filter("status = 'ok'").select(*schemas.OBSERVATIONS.names)
    assert_same_rows(read_table(spark, table.path, schemas.OBSERVATIONS), accepted)
    assert_same_rows(
        table.quarantined(),
        validated.filter("status != 'ok'").select(*lines.columns, "status"),
    )
    assert list(tmp_path.glob("version=1/load=1/run_hour=0/*.parquet"))


def test_merge_is_atomic_idempotent_and_order_independent(
    spark, awkward_dir, lines, tmp_path
):
    table = ObservationUpsertTable(spark, str(tmp_path))
    table.start_from(load(spark, awkward_dir, "observations"))
    with stopped_before_commit():
        table.merge(lines)
    assert [
        row.action for row in table.read().select("action").distinct().collect()
    ] == ["kept"]

    for file_filter in ("file_id >= 4", "file_id <= 4", "file_id = 0"):
        table.merge(lines.filter(file_filter))
    assert_matches_sql(table.read(), "merge_deliveries", awkward_dir)
    assert get_physical_plan(table.read()).count(
        ") Scan parquet"
    ) == 1 and "Exchange" not in get_physical_plan(table.read())
    assert (
        table.quarantined().count()
        == validate_lines(lines).filter("status != 'ok'").count()
    )


def test_merge_writes_once_and_reads_only_affected_partitions(spark, tmp_path):
    table = ObservationUpsertTable(spark, str(tmp_path))
    table.start_from(
        make_dataframe(
            spark,
            [
                make_observation("a", 0),
                make_observation("a", 3600),
                make_observation("a", 7200),
            ],
        )
    )
    with mock.patch(
        "lanewise.jobs.merge.write_by_hour", wraps=write_by_hour
    ) as write_spy:
        table.merge(
            make_delivery(
                spark,
                1,
                [
                    make_observation("a", 3600),
                    make_observation("a", 7200, speed="fast"),
                ],
            )
        )

    assert write_spy.call_count == 1
    written_df = write_spy.call_args.args[0]
    assert {path.split("/")[-2] for path in written_df.inputFiles()} == {"run_hour=1"}
    # One window deduplicates the delivery, and the other ranks the result against the existing rows.
    assert (
        get_physical_plan(written_df).count(") Scan parquet"),
        get_physical_plan(written_df).count(") Window\n"),
    ) == (1, 2)


def test_merge_handles_duplicates_nulls_and_out_of_range_times(spark, tmp_path):
    table = ObservationUpsertTable(spark, str(tmp_path))
    existing_rows = [
        make_observation("a", 0, speed=1.0),
        make_observation("a", -1, speed=2.0),
        make_observation("a", 1e300),
        make_observation("a", None),
        make_observation(None, 0),
    ]
    table.start_from(make_dataframe(spark, existing_rows * 2))
    table.merge(make_delivery(spark, 1, []))
    table.merge(make_delivery(spark, 2, [make_observation("", 0)]))
    table.merge(
        make_delivery(
            spark,
            3,
            [
                make_observation("a", -0.0),
                make_observation("b", -2),
                make_observation("b", 1e300),
            ]
            * 2,
        )
    )
    table.merge(
        make_delivery(spark, 4, [make_observation("a", 0, speed=9.0)]).filter("false")
    )

    unchanged_rows = [
        ("a", -1.0, 2.0, "kept", None),
        ("a", 1e300, None, "kept", None),
        ("a", None, None, "kept", None),
    ]
    upserted_rows = [
        ("a", 0.0, None, "updated", 3),
        ("b", -2.0, None, "inserted", 3),
        ("b", 1e300, None, "inserted", 3),
    ]
    assert_same_rows(speeds(table), unchanged_rows + upserted_rows)
    assert_same_rows(table.quarantined().select("file_id", "status"), [(2, "no_key")])


def test_initial_load_after_merge_preserves_upserts(spark, tmp_path):
    table = ObservationUpsertTable(spark, str(tmp_path))
    table.merge(
        make_delivery(
            spark,
            1,
            [
                make_observation("a", 0, speed=2.0),
                make_observation("b", 0),
                make_observation("b", 3600),
            ],
        )
    )
    table.start_from(
        make_dataframe(
            spark, [make_observation("a", 0, speed=1.0), make_observation("a", 7200)]
        )
    )
    inserted_rows = [("b", second, None, "inserted", 1) for second in (0.0, 3600.0)]
    assert_same_rows(
        speeds(table),
        [
            ("a", 0.0, 2.0, "updated", 1),
            ("a", 7200.0, None, "kept", None),
            *inserted_rows,
        ],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"long {number}\n" for number in range(1, 2001))
    )
    (tmp_path / "short.csv").write_text("short 1\n\nshort 3")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        rows = read_delivered_lines(spark, str(tmp_path)).collect()
    assert len({row.file_id for row in rows}) == 2
    expected = [(number, f"long {number}") for number in range(1, 2001)] + [
        (1, "short 1"),
        (2, ""),
        (3, "short 3"),
    ]
    assert_same_rows([(row.line_no, row.line_text) for row in rows], expected)
