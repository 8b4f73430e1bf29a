"""Tests for near-duplicate grouping against exact all-pairs Jaccard similarity."""

import itertools
import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm import near_duplicates
from lanewise.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from lanewise.llm.overlap_bounds import within_reach
from lanewise.llm.queries import near_duplicate_documents
from lanewise.llm.shingles import intersection_sizes, estimate_jaccard
from lanewise.operators import hot_keys
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_input_columns_preserved,
    documents,
    random_text,
    read_sample_rows,
    table,
    with_colliding_columns,
)


def brute_force(rows, shingle_size):
    """Yield the expected `(doc_id, n_shingles, component_id, kept)` for each row."""
    tokenized_texts = [tuple((text or "").encode().lower().split()) for _, text in rows]
    shingle_sets = [
        {
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size, 0) + bool(words))
        }
        for words in tokenized_texts
    ]
    components = list(range(len(rows)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            a
            and 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b))
            and 100 * len(a & b) >= 80 * len(a | b)
        ):
            components = [
                components[i] if component == components[j] else component
                for component in components
            ]
    for (doc_id, _), shingles, doc_component in zip(rows, shingle_sets, components):
        member_ids = [
            other_id
            for (other_id, _), component in zip(rows, components)
            if component == doc_component and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), min(
            member_ids, default=None
        ) == doc_id


def make_near_duplicate(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_jaccard_estimate_uses_bottom_k_of_union():
    left = np.array([[1, 2, 4, 9], [1, 2, np.inf, np.inf]])
    right = np.array([[1, 3, 4, 9], [1, 2, 5, np.inf]])
    assert estimate_jaccard(left, right).tolist() == [2 / 4, 2 / 3]


def test_intersection_sizes_with_rare_and_common_values():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.zipf(1.3, 300)) for _ in range(60)]
    sizes = intersection_sizes(sets)
    assert all(
        sizes[i, j] == len(np.intersect1d(sets[i], sets[j]))
        for i, j in itertools.combinations(range(60), 2)
    )


def test_handles_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    rows = list(EDGE_CASE_DOCUMENTS)
    for pair_index, n_shingles in enumerate(
        [5, 10, 100, 130, 160, 200, 500, 1000, 5000, 100_000]
    ):
        for id_offset, shortfall in ((0, 0), (100, 1)):
            words = [f"{pair_index + id_offset}x{i}" for i in range(n_shingles + 1)]
            prefix = words[: n_shingles * 4 // 5 + 1 - shortfall]
            rows += [
                (id_offset + 2 * pair_index, " ".join(words)),
                (id_offset + 2 * pair_index + 1, " ".join(prefix).upper()),
            ]
    chain_words = random_text(1, 400).split()
    rows += [
        (330 - step, " ".join(chain_words[10 * step : 10 * step + 100]))
        for step in range(30)
    ]
    rows += [(400, "word"), (401, " WORD\n"), (402, "é"), (403, "É"), (404, None)]
    rows += [(405, "A document that has no id at all")]
    assert_same_rows(
        find_near_duplicate_groups(
            documents(spark, rows), SimilarityConfig(shingle_words=2)
        ),
        brute_force(rows, 2),
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_large_sparse_groups_and_boilerplate_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "SMALL_SUMMARY_BYTES", 0)
    overlap_bound_spy = mock.Mock(wraps=within_reach)
    monkeypatch.setattr(near_duplicates, "within_reach", overlap_bound_spy)
    base_text = random_text(1, 100)
    boilerplate = random_text(2, 60)
    rows = [(i, make_near_duplicate(base_text, 2 + i % 9, i)) for i in range(200)]
    rows += [
        (200 + i, f"{boilerplate} {random_text(100 + i, 6 + i % 20)}")
        for i in range(80)
    ]
    rows += [(300 + i, random_text(3, 50)) for i in range(150)]
    small_tile_config = SimilarityConfig(shingle_words=2, list_nodes=6, block_nodes=10)
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows), small_tile_config),
        brute_force(rows, 2),
    )
    assert overlap_bound_spy.called


def test_overlap_bound_prunes_templates_and_distinct_groups_but_keeps_borderline_pair(
    spark,
):
    def fill_template(prefix: str, n_words: int) -> str:
        return " ".join(
            [
                *(f"form{i}" for i in range(80)),
                *(f"{prefix}{i}" for i in range(n_words)),
            ]
        )

    borderline_rows = [
        (node, node, fill_template(f"pair{node}-", 10)) for node in (0, 1)
    ]
    template_rows = [
        (node, node, fill_template(f"single{node}-", 12)) for node in range(10, 40)
    ]
    distinct_group_rows = [
        (node, node // 100 * 100, fill_template(f"group{node // 100}-", 15))
        for node in range(190, 210)
    ]
    nodes_df = table(
        spark,
        borderline_rows + template_rows + distinct_group_rows,
        node=pa.int64(),
        component=pa.int64(),
        text=pa.string(),
    )
    members_df = nodes_df.selectExpr("7L AS cell", "node", "component")
    assert_same_rows(
        within_reach(members_df, nodes_df.select("node", "text"), 1, 0.8),
        [(7, 0, 0), (7, 1, 1)],
    )


def test_deduplication_keeps_one_document_per_group(spark):
    text = random_text(1, 200)
    rows = [
        (3, text),
        (2, make_near_duplicate(text, 2, 0)),
        (2, make_near_duplicate(text, 2, 0)),
        (None, text),
        (4, make_near_duplicate(text, 30, 1)),
    ]
    deduplicated_rows = drop_near_duplicates(
        with_colliding_columns(documents(spark, rows + EDGE_CASE_DOCUMENTS))
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text) for row in deduplicated_rows],
        {rows[1], rows[4], *EDGE_CASE_DOCUMENTS},
    )
    assert_input_columns_preserved(deduplicated_rows[0])


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_duplicate_documents_on_sample_data(spark, sample_dir):
    expected = brute_force(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 2
    )
    assert_same_rows(near_duplicate_documents(spark, sample_dir), expected)
