"""Tests for MaxScore top-k search against brute-force scoring."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanewise.llm.maxscore import IndexShard, quantize_embedding, find_top_k_matches
from lanewise.llm.queries import nearest_embeddings
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import table, with_colliding_columns

SPARSE_VECTOR_TYPE = pa.map_(pa.int64(), pa.int64())


def random_vectors(n_vectors, n_terms, terms_per_vector, weights):
    rng = random.Random(n_vectors)
    return [
        [
            (term, rng.choice(weights))
            for term in rng.sample(range(n_terms), terms_per_vector)
        ]
        for _ in range(n_vectors)
    ]


def best(query, rows, k):
    scores = (
        (sum(weight * dict(vector).get(term, 0) for term, weight in query), row_id)
        for row_id, vector in rows
    )
    return [
        (row_id, score)
        for score, row_id in sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
    ]


@pytest.mark.parametrize(
    ("terms", "per_vector", "weights"),
    [
        (16, 16, range(-90, 90)),
        (4, 4, range(-1, 2)),
        (300, 5, range(1, 99)),
        (300, 5, range(-9, 9)),
        (3, 0, [1]),
    ],
    ids=["dense", "ties", "sparse", "sparse_signed", "empty"],
)
def test_shard_search_matches_brute_force(terms, per_vector, weights):
    vectors = random_vectors(400, terms, per_vector, weights)
    ids = np.arange(400)[::-1]
    shard = IndexShard(ids, pa.array(vectors, SPARSE_VECTOR_TYPE))
    for vector in vectors[:15]:
        for query in (vector, [(term, -weight) for term, weight in vector]):
            assert list(zip(*shard.search(query, 5, np.arange(400)))) == best(
                query, zip(ids, vectors), 5
            )


def test_pruning_limits_probes_of_non_essential_terms():
    vectors = [
        [(0, 1), *([(1, 50 + row_id)] if row_id % 100 == 0 else [])]
        for row_id in range(2000)
    ]
    shard = IndexShard(np.arange(2000), pa.array(vectors, SPARSE_VECTOR_TYPE))
    assert shard.search([(0, 1), (1, 1)], 2, np.arange(2000))[0].tolist() == [
        1900,
        1800,
    ]
    assert 0 < shard.probes <= 20


def test_handles_edge_cases_across_shards_and_query_blocks(spark):
    rows = list(enumerate(random_vectors(120, 8, 6, range(-3, 4))))
    rows += [rows[10], rows[11], (200, []), (210, [(term, 1) for term in range(5000)])]
    invalid_rows = [
        (None, [(0, 9)]),
        (300, None),
        (310, [(0, None)]),
        (320, [(0, 2**40)]),
    ]
    vectors_df = with_colliding_columns(
        table(spark, rows + invalid_rows, id=pa.int64(), vector=SPARSE_VECTOR_TYPE)
    )
    matches_df = find_top_k_matches(
        vectors_df.filter("id % 10 = 0"),
        vectors_df,
        4,
        exclude_own_id=True,
        shard_rows=25,
        block_queries=5,
    )
    expected = [
        (query_id, rank, *match)
        for query_id, query in dict(rows).items()
        for rank, match in enumerate(
            best(query, [row for row in rows if row[0] != query_id], 4), 1
        )
        if query_id % 10 == 0
    ]
    assert_same_rows(matches_df, expected)


def test_handles_fewer_than_k_candidates(spark):
    vectors_df = table(
        spark, [(1, [(0, 2)]), (2, [(0, -3)])], id=pa.int64(), vector=SPARSE_VECTOR_TYPE
    )
    assert_same_rows(
        find_top_k_matches(vectors_df, vectors_df, 5, exclude_own_id=True),
        [(1, 1, 2, -6), (2, 1, 1, -6)],
    )
    assert (
        find_top_k_matches(vectors_df.limit(0), vectors_df.limit(0), 5).collect() == []
    )


def test_quantization_rounds_down_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    embeddings_df = table(
        spark,
        list(enumerate(embeddings)),
        id=pa.int64(),
        embedding=pa.list_(pa.float32()),
    )
    vectors = [
        row[0]
        for row in embeddings_df.orderBy("id")
        .select(quantize_embedding(F.col("embedding")))
        .collect()
    ]
    assert vectors == [{0: 128, 1: -1}, {}, None, None, None, None, None]


def test_nearest_embeddings_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir), "nearest_embeddings", sample_dir
    )
