"""Tests for estimating cycle lengths from queues at traffic signals with known timing."""

import random

from lanewise.plans.signals import signal_cycles
from tests.builders import make_dataframe, make_observation


def test_distinguishes_fixed_cycles_from_random_stops(spark):
    rng = random.Random(9)
    release_times = {
        "fast light": [
            7 + 45 * cycle + rng.randint(0, 2) for cycle in rng.sample(range(300), 25)
        ],
        "slow light": [31 + 120 * cycle for cycle in rng.sample(range(300), 25)],
        "crossing": [rng.randrange(30_000) for _ in range(25)],
        "hardly used": [100, 200],
    }
    rows = [
        make_observation(
            f"{road} {second} {queue_index}",
            second + 2 * queue_index + moving,
            lane=f"{road}_0",
            speed=2.0 * moving,
        )
        for road, seconds in release_times.items()
        for second in seconds
        for queue_index in range(rng.randint(1, 6))
        for moving in (0, 1, 1)
    ]
    cycles_by_road = {
        row.road: row
        for row in signal_cycles(
            make_dataframe(
                spark, [*rows, make_observation(None, 0), make_observation("a", 0)]
            )
        ).collect()
    }
    assert {road: row.fixed_time for road, row in cycles_by_road.items()} == {
        "fast light": True,
        "slow light": True,
        "crossing": False,
    }
    assert (
        cycles_by_road["fast light"].cycle_seconds,
        cycles_by_road["slow light"].cycle_seconds,
    ) == (45, 120)
    assert (
        cycles_by_road["slow light"].releases,
        cycles_by_road["slow light"].regularity,
    ) == (25, 1.0)


def test_detects_cycle_from_few_releases_and_significance_grows_with_sample_size(spark):
    cycles = [0, 1, 3, 7, 12, 20, 30, 44, 65, 80]
    rows = [
        make_observation(
            f"{count} {cycle}",
            70 * cycle + moving,
            lane=f"{count:02d}_0",
            speed=2.0 * moving,
        )
        for count in range(5, 11)
        for cycle in cycles[:count]
        for moving in (0, 1)
    ]
    results = signal_cycles(make_dataframe(spark, rows)).orderBy("road").collect()
    assert [row.cycle_seconds for row in results] == [70] * 6
    assert all(
        current.chance < previous.chance
        for previous, current in zip(results, results[1:])
    )
    assert not results[0].fixed_time and results[-1].fixed_time
