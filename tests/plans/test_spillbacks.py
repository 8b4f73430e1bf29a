"""Tests for spillback detection on edge cases and skewed tracks, and for its shuffle volume."""

import random
from unittest import mock

import pytest

from lanewise import schemas
from lanewise.plans import spillbacks
from tests.builders import make_dataframe, make_observation, write_parquet
from tests.compare import assert_matches_sql, assert_same_rows, count_shuffled_rows


def turn(from_lane: str, to_lane: str) -> list[dict]:
    """Build observations of a vehicle driving from the end of `from_lane`, at 100 m, onto `to_lane`."""
    vehicle = f"{from_lane} to {to_lane}"
    return [
        make_observation(vehicle, 0, lane=from_lane, pos=100.0, speed=5.0),
        make_observation(vehicle, 1, lane=to_lane, pos=1.0, speed=5.0),
    ]


def make_stopped_vehicles(lane: str, second: int, *positions: float) -> list[dict]:
    return [
        make_observation(f"{lane} {n}", second, lane=lane, pos=pos, speed=0.0)
        for n, pos in enumerate(positions)
    ]


@pytest.fixture(params=[None, 5], ids=["ordinary", "crowded"])
def any_crowding(request):
    """Run a test with the default threshold, then with one that treats all but the sparsest lanes as skewed."""
    with mock.patch.object(
        spillbacks, "FULLEST_MINUTE", request.param or spillbacks.FULLEST_MINUTE
    ):
        yield


def test_queue_ignores_duplicates_and_rows_with_nulls(spark, any_crowding):
    rows = turn("side_0", "main_0") + [
        row
        for second in range(59, 63)
        for row in make_stopped_vehicles("side_0", second, 90.0)
    ]
    rows += make_stopped_vehicles("main_0", 59, 5.0, 5.0, 5.0) + make_stopped_vehicles(
        "main_0", 60, -9.0, -8.0, -7.0, 14.0, 15.0, 19.0, 39.0
    )
    rows += make_stopped_vehicles("main_0", 61, 5.0, 6.0) + make_stopped_vehicles(
        "main_0", 62, 5.0, 6.0, 26.5
    )
    rows += [
        make_observation("odd", 61, lane="main_0", pos=7.0, speed=0.0) | {name: None}
        for name in schemas.TRACKS.names
    ]
    spillbacks_df = spillbacks.find_spillbacks(
        make_dataframe(spark, rows * 2, schemas.TRACKS)
    )
    assert_same_rows(spillbacks_df, [("main_0", "side", 59, 60, 4, 1)])


def test_empty_input_returns_no_spillbacks(spark):
    assert (
        spillbacks.find_spillbacks(make_dataframe(spark, [], schemas.TRACKS)).count()
        == 0
    )


def test_random_tracks_match_reference_sql(
    spark, like_a_cluster, any_crowding, tmp_path
):
    rng = random.Random(1)
    lanes = ["a_0", "a_1", "b_0", "b", ""]
    speeds = [0.0, 0.0, 0.0, 0.1, None]
    rows = [
        make_observation(
            f"v{index}",
            second,
            lane=rng.choice(lanes),
            pos=5.0 * rng.randrange(20),
            speed=rng.choice(speeds),
        )
        for index in range(50)
        for second in range(45, 75)
    ]
    write_parquet(tmp_path / "rush_tracks.parquet", rows + rows[::3], schemas.TRACKS)
    spillbacks_df = spillbacks.queue_spillbacks(spark, str(tmp_path))
    assert spillbacks_df.count() > 20
    assert_matches_sql(spillbacks_df, "queue_spillbacks", str(tmp_path))


def test_waiting_vehicles_are_not_shuffled_once_per_turn(spark, like_a_cluster):
    rows = [
        row for exit_road in range(10) for row in turn("side_0", f"exit{exit_road}_0")
    ]
    rows += make_stopped_vehicles("exit0_0", 10, 1.0, 8.0, 15.0)
    rows += [
        row
        for second in range(10, 310)
        for row in make_stopped_vehicles("side_0", second, 85.0, 92.0, 99.0)
    ]
    tracks_df = make_dataframe(spark, rows, schemas.TRACKS)
    # Expect three shuffles per row: by vehicle, by lane, and to match against the full lanes.
    assert count_shuffled_rows(
        spark, lambda: spillbacks.find_spillbacks(tracks_df).collect()
    ) < 4 * len(rows)
