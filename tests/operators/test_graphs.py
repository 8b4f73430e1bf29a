"""Tests for graph operators against brute-force results, on graphs that span multiple partitions."""

import random

import numpy as np
import pytest

from lanewise.operators import pagerank as pagerank_module
from lanewise.operators.components import connected_components
from lanewise.operators.pagerank import pagerank
from lanewise.operators.shortest_paths import shortest_paths
from tests import brute_force
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_connected_components_on_chain_star_and_sparse_subgraphs(spark):
    rng = random.Random(2)
    chain = [f"n{i}" for i in rng.sample(range(600), 600)]
    edges = list(zip(chain, chain[1:])) + [("", f"leaf{i}") for i in range(400)]
    edges += [
        (f"x{rng.randrange(150)}", f"x{rng.randrange(150)}") for _ in range(70)
    ] * 2 + [("loop", "loop")]
    actual = connected_components(
        spark.createDataFrame(edges, "src string, dst string"), edges_per_step=50
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == len(nodes)
    assert brute_force.group_by_label(actual) == brute_force.pieces(nodes, edges)


def test_connected_components_on_empty_graph(spark):
    assert connected_components(
        spark.createDataFrame([], "src long, dst long")
    ).isEmpty()


@pytest.mark.parametrize("edges_per_block", [1000, 70])
def test_shortest_paths(spark, edges_per_block):
    rng = random.Random(3)
    costs = {
        (node, node + step): rng.choice([1.0, 1.0, 2.5, 7.1])
        for node in range(80)
        for step in (-8, -1, 1, 8)
        if 0 <= node + step < 80 and rng.random() < 0.75
    }
    costs[900, 0] = 1.0
    edges = [(src, dst, cost) for (src, dst), cost in costs.items()]
    edges_df = spark.createDataFrame(
        edges, "src long, dst long, cost double"
    ).selectExpr("*", "src div 20 AS region")
    routes = shortest_paths(
        edges_df, spark.createDataFrame([(3,)], "node long"), edges_per_block
    ).collect()

    expected_distances = brute_force.shortest_distances(edges, 3)
    assert len(expected_distances) > 50
    assert_same_rows([route[:2] for route in routes], expected_distances.items())
    for node, distance, previous in routes:
        assert (
            previous is None
            if node == 3
            else distance
            == pytest.approx(expected_distances[previous] + costs[previous, node])
        )


@pytest.mark.parametrize("nodes_per_pool_part, iterations", [(1000, 20), (7, 3)])
def test_pagerank(spark, monkeypatch, nodes_per_pool_part, iterations):
    monkeypatch.setattr(pagerank_module, "NODES_PER_POOL_PART", nodes_per_pool_part)
    rng, num_nodes = random.Random(4), 30
    weights = np.zeros((num_nodes, num_nodes))
    for _ in range(50):
        weights[rng.randrange(20), rng.randrange(26)] = rng.randint(1, 9)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = 0.15 / num_nodes + 0.85 * scores @ transition_matrix

    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    edges_df = spark.createDataFrame(edges, "src long, dst long, weight long")
    assert_same_rows(
        pagerank(spark.range(num_nodes).toDF("node"), edges_df, iterations),
        enumerate(scores.tolist()),
    )
