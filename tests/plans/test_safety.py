"""Tests for vehicle proximity analyses, with hand-computed expected results."""

from lanewise.plans.safety import braking_by_lane, encounters, gaps_to_leader
from lanewise.plans.standstills import find_stop_sites, trace_jams
from tests.builders import make_observation
from tests.compare import assert_same_rows
from tests.plans.cases import position_east, cell_centre, twice


def test_time_to_collision_requires_faster_follower(spark):
    queue = [("a", 0.0, 10.0), ("b", 20.0, 5.0), ("c", 20.0, 0.0), ("d", 50.0, None)]
    rows = [
        make_observation(vehicle, 0, lane="x", pos=pos, speed=speed)
        for vehicle, pos, speed in queue
    ]
    rows.append(make_observation("beside", 0, lane="X", pos=10.0, speed=1.0))
    expected = [
        ("a", "b", 20.0, 2.0, 4.0),
        ("b", "c", 0.0, 0.0, 0.0),
        ("c", "d", 30.0, None, None),
    ]
    assert_same_rows(
        gaps_to_leader(twice(spark, rows)).drop("timestep_time", "vehicle_lane"),
        expected,
    )


def test_encounter_requires_two_moving_vehicles_on_different_lanes(spark):
    rows = [
        make_observation("a", second, lane="x", speed=0.1, **position_east(0))
        for second in range(3)
    ]
    rows += [
        make_observation("b", second, lane="y", speed=7.0, **position_east(metres))
        for second, metres in enumerate([9.9, 3, 10.1])
    ]
    rows += [
        make_observation("behind", 0, lane="x", speed=5.0, **position_east(-5)),
        make_observation("parked", 0, lane="z", speed=0.0, **position_east(1)),
    ]
    assert_same_rows(encounters(twice(spark, rows)), [("a", "b", 2, 0, 1, 3.0)])


def test_braking_event_is_attributed_to_its_starting_lane(spark):
    track = {
        0: ("a", -3.0),
        1: ("b", -5.0),
        2: ("a", None),
        3: ("a", -4.0),
        5: ("a", -3.5),
        6: ("b", -2.9),
    }
    rows = [
        make_observation("v", second, lane=lane, acceleration=acceleration)
        for second, (lane, acceleration) in track.items()
    ]
    assert_same_rows(
        braking_by_lane(twice(spark, rows)), [("a", 3, 1, -5.0, 4, 2700.0)]
    )


def test_jam_spreads_diagonally_until_cell_is_below_threshold(spark):
    rows = [
        make_observation(
            "v", 60 * minute + second, speed=0.0, **cell_centre(5 - minute, 5 + minute)
        )
        for minute, stopped_seconds in enumerate([10, 10, 10, 9, 10])
        for second in range(stopped_seconds)
    ]
    assert_same_rows(
        trace_jams(twice(spark, rows)), [(0, 5, 5, 2, 3, 30, 1), (4, 1, 9, 4, 1, 10, 1)]
    )


def test_stop_site_includes_only_points_with_three_stopped_vehicles_nearby(spark):
    rows = [
        make_observation(f"at {metres}", 0, speed=0.0, **position_east(metres))
        for metres in (0, 10, 20, 30)
    ]
    rows += [
        make_observation("alone", second, speed=0.0, **position_east(500 + second))
        for second in range(5)
    ]
    expected_site = (*position_east(10).values(), 2, 2, 2, *position_east(15).values())
    assert_same_rows(find_stop_sites(twice(spark, rows)), [expected_site])
