"""An exact upper bound on Jaccard similarity that prunes most members of a large bucket in linear time.

Documents generated from one long template are too similar for a sketch to rule out, but not similar enough to
match. Comparing all pairs would take quadratic time and find nothing.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import lengths_to_offsets
from lanewise.llm.columns import add_arrow_columns
from lanewise.llm.shingles import build_shingle_sets
from lanewise.operators.hot_keys import join_summary
from lanewise.workspace import store


def _count_shared_shingles(nodes: DataFrame, shingle_words: int) -> DataFrame:
    """Return `(node, n_shingles, n_shared)` for `(node, component, text)` rows sharing shingles across components."""

    def shingle_batch(texts: pa.Array) -> tuple:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        sizes = [len(hashes) for hashes in shingle_sets]
        return sizes, pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), np.concatenate(shingle_sets)
        )

    shingled_nodes = add_arrow_columns(
        nodes, [F.col("text")], shingle_batch, "n_shingles long, shingles array<long>"
    )
    postings = shingled_nodes.select(
        "node", "component", "n_shingles", F.explode("shingles").alias("value")
    )
    is_shared = F.min("component") < F.max("component")
    shingle_stats = postings.groupBy("value").agg(
        F.count("*").alias("holders"), is_shared.alias("is_shared")
    )
    shared_postings = join_summary(
        postings,
        shingle_stats.filter("is_shared").drop("is_shared"),
        "value",
        "holders",
        ["node"],
    )
    return shared_postings.groupBy("node", "n_shingles").agg(
        F.count("*").alias("n_shared")
    )


def within_reach(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Keep the `(cell, node, component)` rows that could match a node of another component in the same bucket.

    A shingle is private if it occurs in only one component. For nodes in different components, the intersection
    excludes private shingles, and the union exceeds either set by at least the bucket's minimum private count.
    `texts` has the schema `(node, text)`.
    """
    nodes = members.select("node", "component").distinct().join(texts, "node")
    members_with_counts = store(
        members.join(_count_shared_shingles(nodes, shingle_words), "node")
    )
    min_private = F.min(F.col("n_shingles") - F.col("n_shared")).alias("least_private")
    bucket_stats = members_with_counts.groupBy("cell").agg(
        min_private, F.count("*").alias("nodes")
    )
    min_overlap = F.floor(threshold * (F.col("n_shingles") + F.col("least_private")))
    return join_summary(
        members_with_counts, bucket_stats, "cell", "nodes", ["node"]
    ).filter(F.col("n_shared") >= min_overlap)[members.columns]
