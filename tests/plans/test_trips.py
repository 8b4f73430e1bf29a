"""Tests for per-vehicle track analyses, with hand-computed expected results."""

from lanewise.plans.roads import top_corridors, turn_counts
from lanewise.plans.tracks import interpolate_gaps, track_faults
from lanewise.plans.trips import (
    find_stops,
    load_timeline,
    summarise_trips,
    trips_between_cells,
)
from tests.builders import make_observation
from tests.compare import assert_same_rows
from tests.plans.cases import EAST, WEST, position_east, make_trip, twice


def test_trip_summary_uses_first_and_last_non_null_lanes(spark):
    rows = [
        make_observation("v", 9, odometer=50.0, speed=0.0, co2=1.0),
        make_observation("v", 3, speed=0.1),
        make_observation("v", 7, lane="a"),
        make_observation("v", 5, lane="b", odometer=10.0, speed=5.9, co2=2.0),
    ]
    assert_same_rows(
        summarise_trips(twice(spark, rows)),
        [("v", 3, 9, 4, "b", "a", 40.0, 2.0, 5.9, 3.0, None, 1)],
    )


def test_stop_ends_on_time_gap_or_null_speed_but_not_on_lane_change(spark):
    speeds = {0: 0.0, 1: 0.0, 3: 0.0, 4: None, 5: 0.0, 6: 0.1}
    rows = [
        make_observation(
            "v", second, lane=f"lane {second}", pos=float(second), speed=speed, co2=2.0
        )
        for second, speed in speeds.items()
    ]
    expected = [
        (0, 1, 2, "lane 0", 0.0, 4.0),
        (3, 3, 1, "lane 3", 3.0, 2.0),
        (5, 5, 1, "lane 5", 5.0, 2.0),
    ]
    assert_same_rows(find_stops(twice(spark, rows)).drop("vehicle_id"), expected)


def test_trips_are_grouped_by_departure_hour(spark):
    rows = [
        make_observation("a", 3590, **WEST),
        make_observation("a", 3620, **EAST),
        make_observation("a", 3700),
    ]
    rows += [
        make_observation("b", 0, **WEST),
        make_observation("b", 10, **EAST),
        make_observation("c", 3600, **EAST),
    ]
    expected = [(0, "-1_0", "0_0", 2, 20.0, 30), (1, "0_0", "0_0", 1, 0.0, 0)]
    assert_same_rows(trips_between_cells(twice(spark, rows)), expected)


def test_timeline_includes_empty_minutes_and_weights_mean_by_observations(spark):
    rows = [
        make_observation("a", 0, speed=2.0),
        make_observation("a", 1, speed=4.0),
        make_observation("a", 120, speed=9.0),
        make_observation("b", 125),
    ]
    expected = [
        (0, 1, 1, 0, 1, 3.0, 3.0),
        (1, 0, 0, 0, 1, None, 3.0),
        (2, 2, 1, 2, 0, 9.0, 5.0),
    ]
    assert_same_rows(load_timeline(twice(spark, rows)), expected)


def test_turn_counts_exclude_lane_changes_and_gaps(spark):
    rows = make_trip("u", "a_0 a_1 b_0 a_0 b_0") + make_trip("v", "a_0 c_0 - d_0")
    expected = [
        ("a", "b", 2, 1, 2 / 3, 3.0),
        ("a", "c", 1, 1, 1 / 3, 1.0),
        ("b", "a", 1, 1, 1.0, 3.0),
    ]
    assert_same_rows(turn_counts(twice(spark, rows)), expected)


def test_corridors_overlap_span_gaps_and_rank_by_vehicle_count_first(spark):
    rows = (
        make_trip("u", "a b a b a")
        + make_trip("v", "x - x y - z")
        + make_trip("w", "x y z")
    )
    expected = [
        (1, "x", "y", "z", 2, 2),
        (2, "a", "b", "a", 1, 2),
        (3, "b", "a", "b", 1, 1),
    ]
    assert_same_rows(top_corridors(twice(spark, rows)), expected)


def test_position_outlier_is_reported_as_two_jumps(spark):
    rows = [
        make_observation("v", second, **position_east(metres))
        for second, metres in {0: 0, 1: 10, 2: 500, 3: 30, 6: 230}.items()
    ]
    expected = [
        ("v", 1, 2, 0, 490.0, True),
        ("v", 2, 3, 0, 470.0, True),
        ("v", 3, 6, 2, 200.0, False),
    ]
    assert_same_rows(track_faults(twice(spark, rows)), expected)


def test_interpolates_gaps_of_at_most_nine_seconds(spark):
    rows = [
        make_observation(
            "v",
            second,
            lane=f"lane {second}",
            x=float(second),
            y=1.0,
            speed=2.0 * second,
        )
        for second in (0, 10, 21)
    ]
    rows.append(make_observation("v", 5, lane="without a speed", x=99.0, y=99.0))
    observed = [
        ("v", second, f"lane {second}", float(second), 1.0, 2.0 * second, False)
        for second in (0, 10, 21)
    ]
    interpolated = [
        ("v", second, "lane 0", float(second), 1.0, 2.0 * second, True)
        for second in range(1, 10)
    ]
    assert_same_rows(interpolate_gaps(twice(spark, rows)), observed + interpolated)
