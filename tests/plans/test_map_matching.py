"""Tests for map matching: cell boundaries, edge-case rows and shuffle volume."""

import math
import random
from unittest import mock

import pytest

from lanewise import schemas
from lanewise.operators import hot_keys
from lanewise.plans.map_matching import nearest_lanes
from tests.builders import make_dataframe, make_observation
from tests.compare import assert_same_rows, count_shuffled_rows


def position_from_metres(east: float, north: float) -> dict:
    """Convert offsets in metres from a reference point in the city to coordinates."""
    return {"x": 21.9 + east / 81_000, "y": 43.3 + north / 111_000}


def matched(spark, readings: list[dict], points: list[dict]):
    matches_df = nearest_lanes(
        make_dataframe(spark, readings, schemas.READING), make_dataframe(spark, points)
    )
    return matches_df.select("vehicle_id", "metres", "vehicle_lane")


def test_finds_nearest_point_at_any_map_density(spark, like_a_cluster):
    rng = random.Random(1)

    def sample_positions() -> list[tuple[float, float]]:
        """Sample positions from grids with different spacings, so that many distances tie."""
        steps = (0.0004, 0.05, 0.5, 8.0)
        return [
            (step * rng.randrange(40), step * rng.randrange(40))
            for step in steps
            for _ in range(150)
        ]

    lane_points = [(point, rng.choice("abcdef")) for point in sample_positions()]
    positions = sample_positions()
    nearest = [
        min((round(math.dist(position, point), 3), lane) for point, lane in lane_points)
        for position in positions
    ]
    expected = [
        (str(n), *(best_match if best_match[0] <= 15 else (None, None)))
        for n, best_match in enumerate(nearest)
    ]
    readings = [
        make_observation(str(n), 0, **position_from_metres(*position))
        for n, position in enumerate(positions)
    ]
    assert_same_rows(
        matched(
            spark,
            readings,
            [
                make_observation(None, 0, lane=lane, **position_from_metres(*point))
                for point, lane in lane_points
            ],
        ),
        expected,
    )


@pytest.mark.parametrize(
    "summary_bytes", [hot_keys.SMALL_SUMMARY_BYTES, 0], ids=["broadcast", "salted"]
)
def test_preserves_unmatched_duplicate_and_edge_case_readings(spark, summary_bytes):
    points = [
        make_observation(None, 0, lane=lane, x=x, y=0.0)
        for lane, x in [("b", 0.0), ("", -0.0), ("c", None), ("d", 1e308)]
    ]
    points += [make_observation("no lane", 0, **position_from_metres(0, 0))]
    readings = [
        make_observation(None, 0, x=-0.0, y=0.0),
        make_observation("huge", 0, x=1e308, y=0.0),
        make_observation("off the map", 0, **position_from_metres(0, 0)),
    ]
    readings += [
        make_observation("no x", 0, y=0.0),
        make_observation("no y", 0, x=0.0),
        make_observation("nowhere", None),
    ]
    unmatched = [(row["vehicle_id"], None, None) for row in readings]
    with mock.patch.object(hot_keys, "SMALL_SUMMARY_BYTES", summary_bytes):
        matches_df = matched(spark, readings * 2, points * 2)
    assert_same_rows(
        matches_df, [(None, 0.0, ""), ("huge", 0.0, "d"), *unmatched[2:]] * 2
    )


def test_handles_empty_readings_or_map_points(spark):
    assert_same_rows(
        matched(spark, [make_observation("v", 0, **position_from_metres(0, 0))], []),
        [("v", None, None)],
    )
    assert_same_rows(
        matched(
            spark,
            [],
            [make_observation("v", 0, lane="a", **position_from_metres(0, 0))],
        ),
        [],
    )


def test_exact_match_is_not_replicated_to_neighbouring_cells(spark, like_a_cluster):
    rows = [
        make_observation(str(n), 0, lane="a", **position_from_metres(1.7 * n, 0.3 * n))
        for n in range(500)
    ]
    # Each point is shuffled for deduplication and for three search steps; each reading for a count and for one step.
    assert count_shuffled_rows(
        spark, lambda: matched(spark, rows, rows).collect()
    ) < 7 * len(rows)
