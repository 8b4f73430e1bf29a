"""Small hand-computed examples that serve as a check on both the queries and their reference SQL."""

import math

from lanewise import schemas
from lanewise.plans.comparison import compare_road_speeds
from lanewise.plans.map_matching import nearest_lanes
from lanewise.plans.noise import noise_indicators
from lanewise.plans.road_use import cost_of_stops, lane_changes, peak_hours
from lanewise.plans.roads import travel_times
from lanewise.plans.spillbacks import find_spillbacks
from tests.builders import make_dataframe, make_observation
from tests.compare import assert_same_rows


def make_trip_via_main(vehicle: str, speeds: list[float], **measures) -> list[dict]:
    """Build a trip with one second on the road before `main`, one per speed on `main`, and one on the road after."""
    steps = [
        ("before_0", 9.0),
        *(("main_0", speed) for speed in speeds),
        ("after_0", 9.0),
    ]
    return [
        make_observation(vehicle, second, lane=lane, speed=speed, **measures)
        for second, (lane, speed) in enumerate(steps)
    ]


def test_stop_cost_is_unaffected_by_other_emission_classes(spark):
    car = {"eclass": "petrol", "co2": 2000.0}
    lorry = {"eclass": "diesel", "co2": 40_000.0}
    rows = make_trip_via_main("free", [9.0] * 5, **car) + make_trip_via_main(
        "held", [9.0] * 5 + [0.0] * 10, **car
    )
    rows += make_trip_via_main("lorry", [9.0] * 5, **lorry)
    assert_same_rows(
        cost_of_stops(make_dataframe(spark, rows)), [("main", 1, 1, 10.0, 20.0, 20.0)]
    )


def test_travel_times_exclude_first_and_last_road_of_each_trip(spark):
    rows = [
        row
        for seconds in (2, 4, 12)
        for row in make_trip_via_main(f"v{seconds}", [9.0] * seconds)
    ]
    travel_times_df = travel_times(make_dataframe(spark, rows)).drop("p95_seconds")
    assert_same_rows(travel_times_df, [("main", 3, 2, 6.0, 12, 4)])


def test_peak_hour_is_busiest_four_consecutive_quarter_hours(spark):
    entry_counts = {0: 1, 900: 2, 1800: 4, 3600: 2, 7200: 5}
    rows = [
        make_observation(f"{second} {n}", second + n, lane="a_0")
        for second, count in entry_counts.items()
        for n in range(count)
    ]
    assert_same_rows(
        peak_hours(make_dataframe(spark, rows * 2)), [("a", 900, 8, 4, 0.5)]
    )


def test_lane_change_is_signalled_only_if_indicator_matches_direction(spark):
    right, left, brake = 1, 2, 8
    changes = [
        (0, left, 1, 0),
        (0, right, 1, brake),
        (1, 0, 0, right + brake),
        (1, None, 0, 0),
    ]
    rows = [
        make_observation(
            f"v{index}",
            second,
            lane=f"a_{change[2 * second]}",
            signals=change[2 * second + 1],
            speed=25.0,
        )
        for index, change in enumerate(changes)
        for second in (0, 1)
    ]
    assert_same_rows(
        lane_changes(make_dataframe(spark, rows)), [("a", 2, 2, 1, 0.2, 20.0)]
    )


def test_noise_levels_are_summed_as_energy(spark):
    measures = {"x": 21.88, "y": 43.29, "noise": 60.0}
    rows = [make_observation(f"v{index}", 0, **measures) for index in range(10)] + [
        make_observation("v0", 1, **measures)
    ] * 2
    hourly_level = 10 * math.log10(11e6 / 3600)
    assert_same_rows(
        noise_indicators(make_dataframe(spark, rows)),
        [("0_0", 0, 2, hourly_level, 70.0, 69.0, 65.0, 61.0)],
    )


def test_spillback_lasts_only_while_queue_reaches_lane_start(spark):
    rows = [
        make_observation("scout", 0, lane="side_0", pos=100.0, speed=5.0),
        make_observation("scout", 1, lane="main_0", pos=1.0, speed=5.0),
    ]
    for second, tail_pos in {10: 20.0, 11: 5.0, 12: 20.5, 13: 5.0}.items():
        rows += [
            make_observation(
                f"queue{n}", second, lane="main_0", pos=tail_pos + 20 * n, speed=0.0
            )
            for n in range(3)
        ]
        rows += [
            make_observation(f"at {pos}", second, lane="side_0", pos=pos, speed=0.0)
            for pos in (79.0, 80.0, 95.0)
        ]
    spillbacks_df = find_spillbacks(make_dataframe(spark, rows, schemas.TRACKS))
    assert_same_rows(
        spillbacks_df,
        [("main_0", "side", 10, 11, 3, 2), ("main_0", "side", 13, 13, 3, 2)],
    )


def test_run_is_faster_only_if_speed_difference_is_significant(spark):
    def make_run(base_speeds):
        rows = [
            make_observation(f"{road}{n}", 0, lane=road, speed=base_speed + n)
            for road, base_speed in base_speeds.items()
            for n in range(5)
        ]
        return make_dataframe(spark, rows)

    comparison_df = compare_road_speeds(
        make_run({"a": 0.0, "b": 0.0}), make_run({"a": 2.5, "b": 2.0, "c": 0.0})
    )
    expected = [
        ("a", 5, 5, 2.0, 4.5, 1.0, "faster"),
        ("b", 5, 5, 2.0, 4.0, 1.0, "unclear"),
    ]
    assert_same_rows(
        comparison_df, [*expected, ("c", 0, 5, None, 2.0, None, "unclear")]
    )


def test_reading_is_matched_to_nearest_lane_within_max_distance(spark):
    def position_east(metres):
        return {"x": 21.9 + metres / 81_000, "y": 43.3}

    lane_points = [
        make_observation(None, 0, lane=lane, **position_east(metres))
        for lane, metres in [("b", 0), ("a", 2)]
    ]
    readings = [
        make_observation(str(metres), 0, **position_east(metres))
        for metres in (0.1, 1, 17, 17.01)
    ] + [make_observation("nowhere", 0)]
    matched_df = nearest_lanes(
        make_dataframe(spark, readings, schemas.READING),
        make_dataframe(spark, lane_points),
    )
    expected = [
        ("0.1", "b", 0.1),
        ("1", "a", 1.0),
        ("17", "a", 15.0),
        ("17.01", None, None),
        ("nowhere", None, None),
    ]
    assert_same_rows(
        matched_df.select("vehicle_id", "vehicle_lane", "metres"), expected
    )
