"""Tests for lane and area statistics against hand-computed results."""

import math

from lanewise import schemas
from lanewise.plans.areas import answer_requests
from lanewise.plans.congestion import queue_peaks, worst_bottlenecks
from lanewise.plans.lanes import (
    flow_and_density,
    lane_courses,
    speed_percentiles,
    traffic_by_lane_and_hour,
)
from tests.builders import make_dataframe, make_observation
from tests.compare import assert_same_rows
from tests.plans.cases import twice


def test_grain_distinguishes_totals_from_null_lane_or_hour(spark):
    rows = [
        make_observation("a", 0, lane="x", sim_hour=0.0, speed=2.0, waiting=1.0)
    ] * 2
    rows += [
        make_observation("b", 0, lane="x", sim_hour=0.0, speed=8.0),
        make_observation(None, 0),
    ]
    non_null_groups = [
        ("lane_hour", "x", 0.0),
        ("lane", "x", None),
        ("hour", None, 0.0),
    ]
    expected = [(*group, 3, 2, 4.0, 1.0) for group in non_null_groups] + [
        ("all", None, None, 4, 2, 4.0, 1.0)
    ]
    expected += [
        (grain, None, None, 1, 0, None, None) for grain, _, _ in non_null_groups
    ]
    assert_same_rows(traffic_by_lane_and_hour(make_dataframe(spark, rows)), expected)


def test_speed_percentiles_use_nearest_rank(spark):
    rows = [
        make_observation("v", second, lane="x", speed=float(second))
        for second in range(20)
    ] + [make_observation("v", 20, lane="x")]
    assert_same_rows(
        speed_percentiles(twice(spark, rows)), [("x", 20, 2.0, 9.0, 16.0, 18.0)]
    )


def test_delay_uses_free_flow_speed_across_all_hours(spark):
    rows = [
        make_observation(lane, second, lane=lane, speed=speed)
        for lane in "aB"
        for second, speed in enumerate([10.0, 10.0, 5.0, 0.0])
    ]
    rows += [
        make_observation("a", 3600, lane="a", speed=2.5),
        make_observation("parked", 0, lane="car park", speed=0.0),
    ]
    expected = [
        (0, 1, "B", 10.0, 4, 1.5),
        (0, 2, "a", 10.0, 4, 1.5),
        (1, 1, "a", 10.0, 1, 0.75),
    ]
    assert_same_rows(worst_bottlenecks(twice(spark, rows)), expected)


def test_density_uses_lane_length_inferred_across_all_time_windows(spark):
    rows = [
        make_observation("v", second, lane="x", pos=100.0, speed=10.0)
        for second in range(270, 300)
    ]
    rows += [
        make_observation("v", 300, lane="x", pos=200.0, speed=5.0),
        make_observation("w", 0, lane="stub", pos=0.0, speed=1.0),
    ]
    expected = [
        ("x", 0, 200.0, 30, 0.5, 36.0, 18.0),
        ("x", 300, 200.0, 1, 1 / 60, 18.0, 0.3),
    ]
    assert_same_rows(flow_and_density(twice(spark, rows)), expected)


def test_queue_peaks_breaks_ties_by_earliest_time(spark):
    stationary_readings = [
        ("a", 5, 10.0),
        ("b", 5, 30.0),
        ("a", 7, 50.0),
        ("b", 7, 60.0),
        ("a", 9, 70.0),
    ]
    rows = [
        make_observation(vehicle, second, lane="x", pos=pos, speed=0.09)
        for vehicle, second, pos in stationary_readings
    ]
    rows += [
        make_observation("creeping", 7, lane="x", speed=0.1),
        make_observation("unmeasured", 7, lane="x"),
    ]
    assert_same_rows(queue_peaks(twice(spark, rows)), [("x", 0, 2, 5, 10.0, 30.0, 3)])


def test_lane_geometry_is_robust_to_position_outliers(spark):
    points = [
        (0.0, 1.0, 8.0),
        (1.0, 4.0, 5.0),
        (2.0, 2.0, 6.0),
        (24.9, 0.0, 99.0),
        (75.0, 9.0, 9.0),
    ]
    rows = [
        make_observation("v", second, lane="x", pos=pos, x=x, y=y)
        for second, (pos, x, y) in enumerate(points)
    ]
    assert_same_rows(
        lane_courses(twice(spark, rows)),
        [("x", 0, 1, 4, 1.0, 6.0), ("x", 75, 2, 1, 9.0, 9.0)],
    )


def test_request_bounding_box_and_time_bounds_are_exclusive(spark):
    readings = [(10, 0.0, 1.0), (11, 0.004, 3.0), (11, 0.005, 5.0), (12, 0.0, None)]
    rows = [
        make_observation(f"at {x}", second, x=x, y=0.0, speed=speed)
        for second, x, speed in readings
    ]
    requests = [
        (1, 0.0, 0.0, "medium", 10.0, None),
        (2, 0.0, 0.0, "MEDIUM", 10.0, 2.0),
        (3, 9.0, 9.0, None, None, None),
    ]
    schema = schemas.TABLES["area_requests"]
    requests_df = make_dataframe(
        spark, [dict(zip(schema.names, request)) for request in requests], schema
    )
    speeds_df = (
        answer_requests(make_dataframe(spark, rows), requests_df)
        .filter("measure = 'speed'")
        .drop("measure")
    )
    stddev = math.sqrt(2)
    assert_same_rows(
        speeds_df,
        [
            (1, 3.0, 1.0, 2.0, stddev, 3),
            (2, 5.0, 3.0, 4.0, stddev, 2),
            (3, *[None] * 4, 0),
        ],
    )
