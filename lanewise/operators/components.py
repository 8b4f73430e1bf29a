"""Connected components by iterative graph contraction.

Each task runs union-find on its partition of the edges. Each node is then merged into the lowest-hash
root that any task assigned to it, and the process repeats on the contracted graph. Reseeding the hash on
each iteration shrinks any graph by a constant factor, so the number of iterations is logarithmic in the
graph's size rather than proportional to its diameter (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020).
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.workspace import materialize, materialize_with_metrics

# Number of edges a task buffers in memory at a time.
EDGES_PER_STEP = 1_000_000

# At or below this many edges, finishing in a single task is faster than scheduling another iteration.
LAST_PASS_EDGES = 100_000


def _partition_edges(edges: DataFrame, coalesce_threshold: int) -> DataFrame:
    """Range-partition the edges, or coalesce them to one partition if the graph is small.

    Range partitioning co-locates nodes with similar IDs while still splitting the edges of a high-degree
    node across tasks.
    """
    edges, metrics = materialize_with_metrics(edges, edges=F.count("*"))
    return (
        edges.coalesce(1)
        if metrics["edges"] <= coalesce_threshold
        else edges.repartitionByRange("src", "dst")
    )


def _local_roots(edges: DataFrame, seed: int, edges_per_step: int) -> DataFrame:
    """Return `(node, root)` for the components found locally by each task. A node may have several roots."""

    # The helpers are nested so they are serialized with the task and executors need not import this package.
    def union_find(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            [*table["src"].chunks, *table["dst"].chunks]
        ).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[endpoints.indices] = np.concatenate(
            [table["src_hash"], table["dst_hash"]]
        )
        hash_order = np.argsort(hashes)
        src, dst = np.split(np.argsort(hash_order)[endpoints.indices], 2)
        root = np.arange(len(hash_order))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        nodes = endpoints.dictionary.take(hash_order)
        return pa.record_batch({"node": nodes, "root": nodes.take(root)})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_step:
                yield union_find(buffer)
                buffer = []
        if buffer:
            yield union_find(buffer)

    hashed = _partition_edges(edges, min(edges_per_step, LAST_PASS_EDGES)).withColumns(
        {
            "src_hash": F.xxhash64("src", F.lit(seed)),
            "dst_hash": F.xxhash64("dst", F.lit(seed)),
        }
    )
    node_type = edges.schema["src"].dataType.simpleString()
    return hashed.mapInArrow(process_partition, f"node {node_type}, root {node_type}")


def _replace_with_parents(df: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    parent_lookup = parents.select(F.col("node").alias(column), "parent")
    return (
        df.join(parent_lookup, column, "left")
        .withColumn(column, F.coalesce("parent", column))
        .drop("parent")
    )


def connected_components(
    edges: DataFrame, edges_per_step: int = EDGES_PER_STEP
) -> DataFrame:
    """Return `(node, component)` for every node in the undirected edge list `(src, dst)`.

    Node IDs may be strings or numbers. Each component is labelled with the ID of an arbitrary member.
    """
    edges = edges.select("src", "dst")
    labels = None
    for seed in itertools.count():
        roots = materialize(_local_roots(edges, seed, edges_per_step))
        min_hash_root = F.min(F.struct(F.xxhash64("root", F.lit(seed)), "root"))["root"]
        parents = roots.groupBy("node").agg(
            min_hash_root.alias("parent"), F.count("*").alias("roots")
        )
        parents, metrics = materialize_with_metrics(
            parents, shared_nodes=F.count_if(F.col("roots") > 1)
        )
        if labels is None:
            labels = parents.select("node", F.col("parent").alias("component"))
        else:
            labels = materialize(_replace_with_parents(labels, parents, "component"))
        if not metrics["shared_nodes"]:
            return labels.select("node", "component")

        contracted = _replace_with_parents(
            _replace_with_parents(roots, parents, "node"), parents, "root"
        ).filter("node != root")
        endpoints = F.least("node", "root").alias("src"), F.greatest(
            "node", "root"
        ).alias("dst")
        edges = contracted.select(*endpoints).distinct()
