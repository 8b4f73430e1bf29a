"""Exact top-k search by inner product with MaxScore (Turtle and Flood, "Query evaluation", 1995).

Vectors are maps from terms to signed integer weights, so the same search supports sparse term weights
and quantized embeddings. Rows are partitioned into shards and queries into blocks. Each task indexes one
shard and evaluates one query block, and the per-shard results are merged for each query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import parent_indices, run_offsets
from lanewise.llm.columns import get_shuffle_partitions
from lanewise.operators.ranking import top_per_key
from lanewise.workspace import store_with_metrics

# Inner products of vectors up to this squared norm fit into 64 bits.
MAX_SQUARED_NORM = 2.0**62

# Maximum number of highest-bound terms used to pick seed rows, which are fully scored to set the initial threshold.
SEED_TERMS = 12


@dataclass(frozen=True)
class Postings:
    """A term's posting list: ascending row indices and their weights. `rows` is None if every row has the term."""

    rows: np.ndarray | None
    weights: np.ndarray
    lowest: int
    highest: int

    def bound(self, query_weight: int) -> int:
        """Return an upper bound on this term's contribution to any row's score."""
        return max(0, query_weight * self.lowest, query_weight * self.highest)

    def traverse(self, query_weight: int, scores: np.ndarray) -> None:
        """Add this term's contribution to `scores` in place for every row in the posting list."""
        scores[slice(None) if self.rows is None else self.rows] += (
            query_weight * self.weights
        )

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the weights of the given rows, returning 0 for rows without the term."""
        if self.rows is None:
            return self.weights[rows]
        positions = np.searchsorted(self.rows[:-1], rows)
        return self.weights[positions] * (self.rows[positions] == rows)


class IndexShard:
    """An inverted index over one shard of rows. `probes` counts weight lookups in non-essential posting lists."""

    def __init__(self, ids: np.ndarray, vectors: pa.MapArray):
        self.ids, self.probes, self._postings = ids, 0, {}
        offsets = vectors.offsets.to_numpy()
        terms, weights = (
            array.to_numpy()[offsets[0] : offsets[-1]]
            for array in (vectors.keys, vectors.items)
        )
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        weights = weights[order]
        rows = parent_indices(offsets)[order]
        term_offsets = run_offsets(terms)
        for start, end in zip(term_offsets, term_offsets[1:]):
            term_rows = None if end - start == len(ids) else rows[start:end]
            term_weights = weights[start:end]
            self._postings[int(terms[start])] = Postings(
                term_rows,
                term_weights,
                int(term_weights.min()),
                int(term_weights.max()),
            )

    def search(
        self, query: list[tuple[int, int]], k: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` rows among the row indices in `candidates`."""
        terms = [
            (self._postings[term], weight)
            for term, weight in query
            if weight and term in self._postings
        ]
        terms.sort(key=lambda term: term[0].bound(term[1]))
        cumulative_bounds = [0]
        for postings, weight in terms:
            cumulative_bounds.append(cumulative_bounds[-1] + postings.bound(weight))

        # Terms are popped highest bound first, so `cumulative_bounds[len(terms)]` bounds the remaining contribution.
        scores = np.zeros(len(self.ids), dtype=np.int64)
        for _ in range(min(SEED_TERMS, (len(terms) + 3) // 4)):
            postings, weight = terms.pop()
            postings.traverse(weight, scores)
        seeds = candidates[
            np.argpartition(-scores[candidates], min(8 * k, len(candidates)) - 1)[
                : 8 * k
            ]
        ]
        seed_scores = scores[seeds] + sum(
            weight * postings.probe(seeds) for postings, weight in terms
        )
        threshold = int(np.sort(seed_scores)[-k:][0])

        # A term is essential if a row could reach the threshold using only that term and those with smaller bounds.
        while terms and cumulative_bounds[len(terms)] >= threshold:
            postings, weight = terms.pop()
            postings.traverse(weight, scores)

        rows, scores = candidates, scores[candidates]
        while True:
            competitive = np.flatnonzero(
                scores >= threshold - cumulative_bounds[len(terms)]
            )
            rows = rows[competitive]
            scores = scores[competitive]
            if not terms:
                top_k = np.lexsort((self.ids[rows], -scores))[:k]
                return self.ids[rows[top_k]], scores[top_k]
            postings, weight = terms.pop()
            scores += weight * postings.probe(rows)
            self.probes += len(rows)


def quantize_embedding(embedding: Column, scale: int = 256) -> Column:
    """Quantize a numeric array into a map from each position to the weight `floor(scale * x)`.

    Return null if the array is null or contains a null, a non-finite value or one that overflows 64 bits when scaled.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    entries = F.transform(
        scaled, lambda x, position: F.struct(position.cast("long"), F.floor(x))
    )
    return F.when(
        F.forall(scaled, lambda x: F.abs(x) < 2.0**63), F.map_from_entries(entries)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("id").cast("long"), F.col("vector").cast("map<long, long>")
    )
    squared_norm = F.aggregate(
        F.map_values("vector"), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_vectors.filter(
        F.col("id").isNotNull() & (squared_norm <= MAX_SQUARED_NORM)
    )


def _assign_partitions(
    df: DataFrame, rows_per_partition: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Return the materialized rows with a partition id in `partition_col`, and the number of partitions.

    Rows are numbered before materialization, so partitions are balanced regardless of ids and stable across retries.
    """
    df, metrics = store_with_metrics(
        df.withColumn("number", F.monotonically_increasing_id()), count=F.count("*")
    )
    n_partitions = max(
        math.ceil(metrics["count"] / rows_per_partition),
        math.ceil(math.sqrt(get_shuffle_partitions(df))),
    )
    return (
        df.withColumn(
            partition_col, F.pmod(F.xxhash64("number"), n_partitions).cast("int")
        ),
        n_partitions,
    )


def find_top_k_matches(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    shard_rows: int = 16_384,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return `(query_id, rank, id, score)` for the `k` corpus rows with the highest inner product with each query.

    Both inputs have the schema `(id, vector)`. Missing terms have weight 0, so a row that shares no term with
    the query is still a candidate, with a score of 0. Ties are broken by ascending id. A row is ignored if its
    id, its vector or any weight is null, or if its norm is so large that scores could overflow.

    Duplicate corpus rows are separate candidates. Queries are deduplicated, and distinct queries that share an
    id are ranked separately. A query with fewer than `k` candidates returns them all, or no rows if it has none.
    """
    distinct_queries = (
        _filter_valid_vectors(queries)
        .withColumn("entries", F.map_entries("vector"))
        .dropDuplicates(["id", "entries"])
    )
    queries, n_blocks = _assign_partitions(
        distinct_queries.drop("entries"), block_queries, "block"
    )
    corpus, n_shards = _assign_partitions(
        _filter_valid_vectors(corpus), shard_rows, "shard"
    )
    columns = ["query", "query_id", "id", "score"]

    def search_shard(query_block: pa.Table, shard_table: pa.Table) -> pa.Table:
        results = [np.empty((len(columns), 0), dtype=np.int64)]
        if len(query_block) and len(shard_table):
            shard = IndexShard(
                shard_table["id"].to_numpy(), shard_table["vector"].combine_chunks()
            )
            for query in (
                query
                for batch in query_block.to_batches(256)
                for query in batch.to_pylist()
            ):
                candidates = np.flatnonzero(
                    (shard.ids != query["id"]) | (not exclude_own_id)
                )
                if len(candidates):
                    top_k = shard.search(query["vector"], k, candidates)
                    results.append(
                        np.stack(
                            np.broadcast_arrays(query["number"], query["id"], *top_k)
                        )
                    )
        return pa.table(list(np.concatenate(results, axis=1)), columns)

    def replicate_and_group(df: DataFrame, partition_col: str, n_partitions: int):
        replicated = df.withColumn(
            partition_col, F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
        )
        return replicated.repartition(
            get_shuffle_partitions(df), "block", "shard"
        ).groupBy("block", "shard")

    cogrouped = replicate_and_group(queries, "shard", n_shards).cogroup(
        replicate_and_group(corpus, "block", n_blocks)
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, ", ".join(f"{name} long" for name in columns)
    )
    return top_per_key(shard_results, ["query"], [F.desc("score"), "id"], k).select(
        "query_id", "rank", "id", "score"
    )
