"""Tests for routing on the observed road network. Fastest routes can tie, so the reference SQL only builds the graph."""

import pytest

from lanewise.plans.network import (
    fastest_routes,
    network_components,
    quickest_routes,
    rank_roads,
)
from lanewise.sql_text import sql_text
from tests import brute_force
from tests.builders import make_dataframe, make_observation
from tests.compare import assert_same_rows, connect_duckdb
from tests.plans.cases import make_trip, twice


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_fastest_routes(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    connection = connect_duckdb(data_dir)
    roads = connection.sql(
        f"""SELECT road, count(*) / count(DISTINCT vehicle_id) FROM ({sql_text("identified_observations")})
        WHERE road IS NOT NULL GROUP BY road ORDER BY count(*) DESC, road"""
    ).fetchall()
    source, cost_by_road = roads[0][0], dict(roads)
    turns = {
        row[:2] for row in connection.sql(sql_text("turning_movements")).fetchall()
    }
    expected_seconds = brute_force.shortest_distances(
        [(src, dst, cost_by_road[src]) for src, dst in turns], source
    )

    routes = fastest_routes(spark, data_dir).collect()
    assert_same_rows([route[:2] for route in routes], expected_seconds.items())
    for road, seconds, previous in routes:
        if road == source:
            assert previous is None
        else:
            assert (previous, road) in turns
            assert seconds == pytest.approx(
                expected_seconds[previous] + cost_by_road[previous]
            )


def test_routes_from_explicit_source_use_only_observed_transitions(spark):
    track = [(0, "a_0"), (1, "b_0"), (2, "b_1"), (3, "c_0"), (9, "beyond a gap_0")]
    observations_df = make_dataframe(
        spark, [make_observation("v", second, lane=lane) for second, lane in track]
    )
    assert_same_rows(
        quickest_routes(observations_df, source="b"),
        [("b", 0.0, None), ("c", 2.0, "b")],
    )


def test_components_ignore_direction_and_do_not_span_time_gaps(spark):
    components_df = network_components(
        twice(spark, make_trip("u", "b a") + make_trip("v", "c c a - d"))
    )
    assert_same_rows(
        components_df,
        [("a", "a", 3, 5), ("b", "a", 3, 5), ("c", "a", 3, 5), ("d", "d", 1, 1)],
    )


def test_pagerank_weights_transitions_and_redistributes_dangling_mass_evenly(spark):
    ranked_df = rank_roads(
        twice(
            spark, make_trip("u", "a b") + make_trip("v", "a b") + make_trip("w", "a c")
        ),
        iterations=1,
    )
    incoming_mass_ninths = [("a", 0, 3, 2), ("b", 2, 0, 4), ("c", 1, 0, 3)]
    assert_same_rows(
        ranked_df,
        [(*road, 0.05 + 0.85 * ninths / 9) for *road, ninths in incoming_mass_ninths],
    )
