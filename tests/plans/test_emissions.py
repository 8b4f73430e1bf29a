"""Tests for pollution and emission analyses against hand-computed results."""

import math

from lanewise.plans import emissions
from tests.builders import make_observation
from tests.compare import assert_same_rows
from tests.plans.cases import EAST, WEST, cell_centre, twice


def test_previous_value_uses_only_immediately_preceding_hour(spark):
    rows = [
        make_observation("a", 0, co2=20.0, noise=60.0, **WEST),
        make_observation("a", 1, noise=70.0, **WEST),
        make_observation("a", 7200, **WEST),
    ]
    rows += [
        make_observation("b", 0, co=50.0, nox=999.0, **EAST),
        make_observation("b", 3600, hc=4.0, pmx=1.0, **EAST),
    ]
    expected = [
        ("-1_0", 0, 2, 150.0, 10 * math.log10(5.5e6), 0.75, None),
        ("-1_0", 2, 1, 0.0, None, None, None),
        ("0_0", 0, 1, 50.0, None, 0.25, None),
        ("0_0", 1, 1, 5.0, None, 1.0, 50.0),
    ]
    assert_same_rows(
        emissions.pollution_by_location_and_hour(twice(spark, rows)), expected
    )


def test_hotspots_are_local_maxima_of_block_totals_not_cell_totals(spark):
    co2_by_cell = {
        (0, 0): 1.0,
        (1, 0): 2.0,
        (2, 0): 4.0,
        (9, 9): 7.0,
        (20, 0): 1.0,
        (21, 1): 2.0,
    }
    rows = [
        make_observation(str(cell), 0, co2=co2, **cell_centre(*cell))
        for cell, co2 in co2_by_cell.items()
    ]
    expected = [
        (1, 0, 2.0, 7.0, 3, 1),
        (9, 9, 7.0, 7.0, 1, 2),
        (20, 0, 1.0, 3.0, 2, 3),
        (21, 1, 2.0, 3.0, 2, 4),
    ]
    assert_same_rows(emissions.pollution_peaks(twice(spark, rows)), expected)


def test_co2_per_km_excludes_distance_with_null_co2(spark):
    petrol_car = {"type": "car", "eclass": "petrol"}
    rows = [
        make_observation("a", 0, speed=10.0, co2=2000.0, fuel=500.0, **petrol_car),
        make_observation("a", 1, speed=30.0, **petrol_car),
    ]
    rows.append(
        make_observation("b", 0, type="car", speed=0.0, co2=1000.0, electricity=-500.0)
    )
    zero_totals = [0.0] * 4
    expected = [
        ("class", "car", "petrol", 1, 0.04, 2.0, *zero_totals, 0.5, 0.0, 200.0),
        ("class", "car", None, 1, 0.0, 1.0, *zero_totals, 0.0, -0.5, None),
        ("type", "car", None, 2, 0.04, 3.0, *zero_totals, 0.5, -0.5, 300.0),
        ("all", None, None, 2, 0.04, 3.0, *zero_totals, 0.5, -0.5, 300.0),
    ]
    assert_same_rows(emissions.inventory_by_class(twice(spark, rows)), expected)


def test_steady_acceleration_bounds_are_inclusive(spark):
    readings = [
        (2.0, 0.5, 100.0, 3.0),
        (3.0, -0.5, 300.0, None),
        (0.0, 0.6, 50.0, None),
        (4.0, -0.6, 8.0, None),
    ]
    rows = [
        make_observation(
            "v",
            second,
            eclass="petrol",
            speed=speed,
            acceleration=acceleration,
            co2=co2,
            nox=nox,
        )
        for second, (speed, acceleration, co2, nox) in enumerate(readings)
    ]
    expected = [
        ("petrol", 2, "steady", 2, 200.0, math.sqrt(20_000), 3.0, 80.0),
        ("petrol", 0, "accelerating", 1, 50.0, None, None, None),
        ("petrol", 4, "braking", 1, 8.0, None, None, 2.0),
    ]
    assert_same_rows(emissions.emission_curves(twice(spark, rows)), expected)


def test_heaviest_emitters_stops_when_cumulative_share_reaches_half(spark):
    rows = [
        make_observation(vehicle, 0, co2=co2)
        for vehicle, co2 in zip("abcdefg", [30.0, 20.0, 20.0, 20.0, 10.0, 0.0, None])
    ]
    expected = [(1, "a", 1, 30.0, 0.3, 0.2), (2, "b", 1, 20.0, 0.5, 0.4)]
    assert_same_rows(emissions.heaviest_emitters(twice(spark, rows)), expected)
