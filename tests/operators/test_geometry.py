"""Tests for proximity joins and density clustering against a brute-force pairwise comparison."""

import itertools
import random

import pytest

from lanewise.operators import proximity
from lanewise.operators.density import density_clusters
from lanewise.operators.proximity import near_pairs
from tests import brute_force
from tests.brute_force import metres_between
from tests.compare import assert_same_rows


def place(east: float, north: float) -> tuple[float, float]:
    """Convert offsets in metres to coordinates around the origin, to cover cells on both sides of zero."""
    return east / 81_000, north / 111_000


@pytest.mark.parametrize("crowd_size", [1000, 20, 0])
def test_near_pairs_with_no_some_or_all_hot_cells(spark, monkeypatch, crowd_size):
    monkeypatch.setattr(proximity, "POINTS_PER_TILE", 8)
    rng = random.Random(5)
    positions = [place(rng.uniform(-90, 90), rng.uniform(-70, 70)) for _ in range(300)]
    positions += [
        place(rng.uniform(57, 64), rng.uniform(-2, 2)) for _ in range(120)
    ] + [place(0, 0)] * 30
    points = [
        (point_id, rng.randrange(2), rng.choice("aaaabc"), *position)
        for point_id, position in enumerate(positions)
    ]
    expected = [
        (a[0], b[0], metres_between(a[3:], b[3:]))
        for a, b in itertools.permutations(points, 2)
        if a[1] == b[1] and a[2] < b[2] and metres_between(a[3:], b[3:]) <= 10
    ]
    points_df = spark.createDataFrame(
        points, "id int, second int, lane string, x double, y double"
    )
    pairs_df = near_pairs(
        points_df, 10, same="second", different="lane", crowd_size=crowd_size
    )
    assert_same_rows(pairs_df.select("a.id", "b.id", "distance"), expected)


def scattered_visits(draw: random.Random) -> list[tuple]:
    return [
        (
            *place(draw.uniform(-170, 170), draw.uniform(-170, 170)),
            draw.choice("abcdef"),
        )
        for _ in range(400)
    ]


def facing_queues(draw: random.Random) -> list[tuple]:
    """Generate three diagonal queues, with the first gap just above the clustering radius and the second just below."""
    return [
        (
            *place(along + offset * 0.5**0.5, along - offset * 0.5**0.5),
            draw.choice("abcdef"),
        )
        for offset in (0, 15.02, 30.01)
        for along in (draw.uniform(0, 12) for _ in range(90))
    ]


@pytest.mark.parametrize(
    "layout, pairs_per_box", [(scattered_visits, 10_000), (facing_queues, 50)]
)
def test_density_clusters(spark, layout, pairs_per_box):
    visits = layout(random.Random(6)) + [
        (*place(900, 900), visitor) for visitor in "abc"
    ]
    points = {visit[:2] for visit in visits}
    core_points = [
        point
        for point in points
        if len(
            {
                visitor
                for *position, visitor in visits
                if metres_between(point, position) <= 15
            }
        )
        >= 3
    ]
    edges = [
        pair
        for pair in itertools.combinations(core_points, 2)
        if metres_between(*pair) <= 15
    ]
    expected = brute_force.pieces(core_points, edges)
    assert len(expected) >= 3

    visits_df = spark.createDataFrame(visits, "x double, y double, visitor string")
    actual = density_clusters(visits_df, 15, 3, pairs_per_box).collect()
    assert len(actual) == len(core_points)
    assert (
        brute_force.group_by_label(((x, y), cluster) for x, y, cluster in actual)
        == expected
    )
