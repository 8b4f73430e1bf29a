"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm import decontamination
from lanewise.llm.decontamination import mark_contamination
from lanewise.llm.queries import benchmark_overlap
from lanewise.llm.wu_manber import WuManber
from lanewise.workspace import store
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_input_columns_preserved,
    documents,
    random_text,
    read_sample_rows,
    table,
    with_colliding_columns,
)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items, ngram_size=10):
    """Yield the expected `(doc_id, n_words, n_hit, item_ids)` for each row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size, 0) + bool(words)):
            item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        matches = [
            (start, n)
            for n in lengths
            for start in range(len(words) - n + 1)
            if words[start : start + n] in item_ids_by_ngram
        ]
        item_ids = {
            item_id
            for start, n in matches
            for item_id in item_ids_by_ngram[words[start : start + n]]
        } - {None}
        yield doc_id, len(words), len(
            {start + offset for start, n in matches for offset in range(n)}
        ), sorted(map(str, item_ids))


def benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("length", [1, 2, 3, 6, 10])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    text = rng.integers(3, size=5000)
    patterns = np.unique(rng.integers(3, size=(8 * length, length)), axis=0)
    windows = [text[start : start + length].tolist() for start in range(5000)]
    pattern_list = patterns.tolist()
    expected = {
        (start, pattern_list.index(window))
        for start, window in enumerate(windows)
        if window in pattern_list
    }
    assert sorted(zip(*WuManber(patterns).find(text))) == sorted(expected)


def test_wu_manber_shifts_skip_most_positions():
    rng = np.random.default_rng(0)
    assert (
        len(
            WuManber(rng.integers(1000, size=(500, 10))).stops(
                rng.integers(1000, size=50_000)
            )
        )
        < 100
    )


@pytest.mark.parametrize("index_bytes", [250, 1 << 20])
def test_handles_short_overlapping_and_edge_case_items(spark, index_bytes):
    question = random_text(1, 30)
    items = [
        (2, question),
        (10, question[:90] + " ends otherwise"),
        (3, "Alpha, beta"),
        (3, "漢字"),
        (4, "twice"),
        (4, "twice"),
        (5, "..."),
        (6, None),
        (None, "no id at all"),
        (7, " ".join(random.Random(0).choices("ab", k=40))),
    ]
    rows = [
        (1, f"before {question.upper().replace(' ', '_!')} after"),
        (2, " ".join(question.split()[:9])),
        (3, "ends with alpha"),
        (4, "beta starts this one; ALPHA beta alpha-beta"),
        (5, " ".join(random.Random(1).choices("ab", k=150_000))),
        *EDGE_CASE_DOCUMENTS,
    ]
    marked_df = mark_contamination(
        documents(spark, rows), benchmark(spark, items), index_bytes=index_bytes
    )
    assert_same_rows(
        marked_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force(rows, items),
    )


def test_handles_empty_inputs_and_column_name_collisions(spark):
    assert (
        mark_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    marked_df = mark_contamination(
        with_colliding_columns(documents(spark, [(1, "a b")])),
        with_colliding_columns(benchmark(spark, [])),
    )
    (row,) = marked_df.collect()
    assert (row.n_words, row.contaminated) == (2, False)
    assert_input_columns_preserved(row, "hits")
    assert (
        get_physical_plan(marked_df.filter("contaminated")).count(") ArrowEvalPython")
        == 1
    )


def test_sharded_benchmark_materializes_only_hits(spark, monkeypatch):
    stored_dfs = []
    monkeypatch.setattr(
        decontamination,
        "store",
        lambda df: stored_dfs.append(store(df)) or stored_dfs[-1],
    )
    items = [(item_id, random_text(item_id, 12)) for item_id in range(6)]
    rows = [(1, " ".join(text for _, text in items))] * 20 + [
        (doc_id, random_text(doc_id, 30)) for doc_id in range(10, 30)
    ]
    marked_df = mark_contamination(
        with_colliding_columns(documents(spark, rows)),
        benchmark(spark, items),
        index_bytes=150,
    )
    assert_same_rows(
        marked_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force(rows, items),
    )
    assert_input_columns_preserved(marked_df.first(), "hits")
    assert stored_dfs and all(
        "text" not in hits_df.columns and hits_df.count() <= 1 for hits_df in stored_dfs
    )


def test_benchmark_overlap_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force(
            rows, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, sample_dir), expected)
