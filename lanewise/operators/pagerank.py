"""Weighted PageRank as a chain of identical joins.

Score that is not propagated along an edge, because of damping or a dangling node, is redistributed
uniformly. This teleport pool is modelled as a virtual node, so each iteration is a single join and sum
with no total to collect between iterations, and several iterations run as one Spark plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.lookups import broadcast_if_small
from lanewise.workspace import materialize, materialize_with_metrics

ITERATIONS_PER_PLAN = 7

# Real node IDs start at 0. The pool has an edge to every node, so its source ID is salted to avoid skew.
POOL = -1
NODES_PER_POOL_PART = 100_000


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, size: int, damping: float
) -> DataFrame:
    """Build the `(src, dst, share)` transitions between node IDs and the pool.

    The pool accumulates the portion of the new scores that teleports in the next iteration.
    """
    sources = nodes.select(
        F.col("node").alias("src"), F.col("id").alias("src_id"), "leaving"
    )
    teleport_probability = F.when(F.isnull("leaving"), 1.0).otherwise(1 - damping)
    targets = nodes.select(
        F.col("node").alias("dst"), "id", teleport_probability.alias("sheds")
    )
    indexed_edges = edges.join(sources, "src").join(targets, "dst")
    to_nodes = indexed_edges.select(
        "src_id", "id", damping * F.col("weight") / F.col("leaving"), "sheds"
    )
    to_nodes = to_nodes.union(
        targets.select(F.lit(POOL), "id", F.lit(1 / size), "sheds")
    )
    to_nodes = to_nodes.toDF("src", "dst", "share", "sheds")
    to_pool = to_nodes.groupBy("src").agg(
        F.lit(POOL), F.sum(F.col("share") * F.col("sheds"))
    )
    return to_nodes.drop("sheds").union(to_pool)


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return `(node, score)`, given distinct `(node)` rows and directed edges `(src, dst, weight)`.

    A node distributes its score in proportion to its outgoing edge weights, or uniformly to all nodes if
    it has no outgoing edges. Scores are initialized uniformly and always sum to 1.
    """
    out_weights = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("leaving")
    )
    indexed_nodes = nodes.join(out_weights, "node", "left").withColumn(
        "id", F.monotonically_increasing_id()
    )
    nodes, metrics = materialize_with_metrics(indexed_nodes, size=F.count("*"))
    num_salts = 1 + metrics["size"] // NODES_PER_POOL_PART

    is_pool = F.col("src") == POOL
    salted_src = F.when(
        is_pool, POOL - F.pmod(F.xxhash64("dst"), F.lit(num_salts))
    ).otherwise(F.col("src"))
    exploded_src = F.explode(
        F.sequence("src", F.when(is_pool, -num_salts).otherwise(F.col("src")))
    ).alias("src")
    transitions = _build_transitions(nodes, edges, max(metrics["size"], 1), damping)
    transitions = broadcast_if_small(transitions.withColumn("src", salted_src))
    new_score = F.sum(F.col("score") * F.col("share"))

    # All score starts in the pool, and one extra initial iteration distributes it uniformly.
    scores = (
        nodes.sparkSession.range(POOL, POOL + 1, numPartitions=1)
        .toDF("src")
        .withColumn("score", F.lit(1.0))
    )
    for iteration in range(1, iterations + 2):
        contributions = scores.select(exploded_src, "score").join(transitions, "src")
        scores = contributions.groupBy("dst").agg(new_score).toDF("src", "score")
        if iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
    return nodes.join(scores, F.col("id") == F.col("src")).select("node", "score")
