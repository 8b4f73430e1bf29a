"""Single-source shortest paths over a graph partitioned into blocks of bounded size.

Relaxing one edge per Spark job would take as many jobs as the longest path has edges. Instead, each
block runs Dijkstra's algorithm from the nodes whose distance improved, and Spark exchanges the results
between blocks, so the number of jobs is the number of times a path crosses a block boundary.
"""

import heapq
import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.ranking import first_per_key
from lanewise.workspace import materialize, materialize_with_metrics

EDGES_PER_BLOCK = 200_000

# Even small graphs are partitioned, but coarsely, because each boundary a path crosses costs an iteration.
MIN_BLOCKS = 4


def _search_blocks(
    blocks: DataFrame, frontier: DataFrame, num_partitions: int
) -> DataFrame:
    """Find the shortest paths within each block from its `frontier` rows `(block, node, distance)`."""

    # Nested so it is serialized with the task and executors need not import this package.
    def run_dijkstra(start_nodes: pa.Table, edges: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        for src, dst, cost in zip(
            *(edges[name].to_pylist() for name in ("src", "dst", "cost"))
        ):
            adjacency[src].append((dst, cost))
        distances = dict(
            zip(start_nodes["node"].to_pylist(), start_nodes["distance"].to_pylist())
        )
        queue = sorted((distance, node) for node, distance in distances.items())
        previous = {}
        while queue:
            distance, node = heapq.heappop(queue)
            for neighbour, cost in adjacency.pop(node, ()):
                if distance + cost < distances.get(neighbour, math.inf):
                    distances[neighbour], previous[neighbour] = distance + cost, node
                    heapq.heappush(queue, (distance + cost, neighbour))
        return pa.table(
            {
                "node": pa.array(list(previous), edges["src"].type),
                "distance": pa.array(
                    [distances[node] for node in previous], pa.float64()
                ),
                "previous": pa.array(list(previous.values()), edges["src"].type),
                "found_by": pa.repeat(edges["block"][0], len(previous)),
            }
        )

    node_type = blocks.schema["src"].dataType.simpleString()
    active_blocks = blocks.join(frontier.select("block").distinct(), "block", "semi")
    start_nodes = frontier.withColumnRenamed("block", "entered").repartition(
        num_partitions, "entered"
    )
    grouped = start_nodes.groupBy("entered").cogroup(
        active_blocks.repartition(num_partitions, "block").groupBy("block")
    )
    return grouped.applyInArrow(
        run_dijkstra,
        f"node {node_type}, distance double, previous {node_type}, found_by int",
    )


def shortest_paths(
    edges: DataFrame, sources: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return `(node, distance, previous)` for every node reachable from the `(node)` rows of `sources`.

    Edges are `(src, dst, cost, region)` with positive costs. `region` only controls how edges are
    partitioned into blocks: the better it preserves locality, the fewer iterations are needed.
    """
    edges, metrics = materialize_with_metrics(edges, size=F.count("*"))
    block_count = max(MIN_BLOCKS, math.ceil(metrics["size"] / edges_per_block))
    partitioned = edges.repartitionByRange(block_count, "region", "src", "dst")
    blocks = materialize(
        partitioned.select("src", "dst", "cost", F.spark_partition_id().alias("block"))
    )
    node_blocks = blocks.select(F.col("src").alias("node"), "block").distinct()

    # `found_by` is the block that improved a node in the last iteration, or null once that has been propagated.
    null_node = F.lit(None).cast(edges.schema["src"].dataType)
    initial_state = {
        "distance": F.lit(0.0),
        "previous": null_node,
        "found_by": F.lit(-1),
    }
    best_paths = materialize(sources.select("node").withColumns(initial_state))
    while True:
        improved = best_paths.join(node_blocks, "node").filter(
            F.col("found_by") != F.col("block")
        )
        frontier, metrics = materialize_with_metrics(
            improved.select("block", "node", "distance"), size=F.count("*")
        )
        if not metrics["size"]:
            return best_paths.drop("found_by")
        new_paths = _search_blocks(blocks, frontier, block_count)
        candidates = best_paths.drop("found_by").unionByName(
            new_paths, allowMissingColumns=True
        )
        best_paths = materialize(
            first_per_key(
                candidates, ["node"], ["distance", F.asc_nulls_first("found_by")]
            )
        )
