"""Tests for repeated-passage removal against brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.llm import repeats, suffix_arrays
from lanewise.llm.columns import row_key
from lanewise.llm.queries import repeated_passages
from lanewise.llm.repeats import plan_shards, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_input_columns_preserved,
    documents,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)


def brute_force(rows, length):
    """Yield the expected `(doc_id, removed spans, kept bytes)` for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        ), kept_bytes


def assert_matches_brute_force(spark, rows, length, **sharding_options):
    result_rows = remove_repeats(
        documents(spark, rows), length, **sharding_options
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == Counter(brute_force(rows, length))


def test_suffix_array_levels_merge_in_powers_of_two_and_stay_sorted(monkeypatch):
    monkeypatch.setattr(suffix_arrays, "SUFFIXES_PER_STEP", 7)
    text = bytes(random.Random(1).choices(b"\0a\xff", k=700))
    prefix_length = 7
    suffix_index = suffix_arrays.SuffixFamily(
        np.frombuffer(text, np.uint8), prefix_length
    )
    for batch in range(13):
        suffix_index.add(np.arange(50 * batch, 50 * batch + 50))
    assert {
        n_batches: len(level) for n_batches, level in suffix_index.levels.items()
    } == {8: 400, 4: 200, 1: 50}
    for level in suffix_index.levels.values():
        prefixes = [text[start : start + prefix_length] for start in level]
        assert prefixes == sorted(prefixes)
    window_counts = Counter(text[start : start + prefix_length] for start in range(650))
    assert suffix_index.matched[:650].tolist() == [
        window_counts[text[start : start + prefix_length]] > 1 for start in range(650)
    ]


def test_handles_boundary_length_passages_and_edge_cases(spark):
    passage = random_text(1, 100)
    other_passage = random_text(2, 100)
    rows = [
        (1, "<" + passage[:200] + ">"),
        (2, "[" + passage[:200] + "]"),
        (3, "<" + other_passage[:199] + ">"),
        (4, "[" + other_passage[:199] + "]"),
        (5, "a" * 201),
        (6, "b" * 200),
        (7, "é" + random_text(3, 60) + "é"),
        (8, "ũ" + random_text(3, 60) + "è"),
        (9, random_text(4, 60)),
        (9, random_text(4, 60)),
        (None, random_text(5, 60) + "|" + random_text(5, 60)),
        (10, random_text(6, 60_000) + " " + random_text(7, 50) + " " + "xy" * 100_000),
        (11, random_text(7, 50)),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize("length", [3, 12])
def test_random_small_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    alphabet = "ab" if length > 3 else "abcdefghijklmnop\0"
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(40))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(spark, rows, length, shard_bytes=1500, batch_size=16)


def test_splits_shards_skewed_by_common_line(spark):
    common_line = random_text(0, 12)
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 9)} {common_line} {random_text(-doc_id - 9000, 9)}",
        )
        for doc_id in range(1, 400)
    ]
    texts_df = documents(spark, rows).select(
        row_key().alias("key"), F.lit(0).alias("start"), F.col("text").alias("bytes")
    )
    assert len(plan_shards(texts_df, 100, 6000)) > 1
    assert_matches_brute_force(
        spark, [*rows, rows[0], rows[1]], 100, shard_bytes=6000, batch_size=64
    )


def test_shuffle_rounds_grow_logarithmically_with_shard_count():
    assert [
        repeats.plan_shuffle_strides(n_shards)
        for n_shards in (1, 8192, 8193, 25_000_000)
    ] == [[1], [1], [91, 1], [5000, 1]]


def test_multi_round_shuffle_routes_fragments_to_correct_shards(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FAN_OUT", 4)
    monkeypatch.setattr(repeats, "MOST_TASKS", 7)
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 30)} {random_text(1000 + doc_id % 45, 40)} {random_text(2000, 40)}",
        )
        for doc_id in range(60)
    ]
    assert_matches_brute_force(spark, rows, 200, shard_bytes=4000)


def test_handles_empty_input_and_column_name_collisions(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    (row,) = remove_repeats(
        with_colliding_columns(documents(spark, [(1, "a" * 300)]))
    ).collect()
    assert_input_columns_preserved(row, "removed", "kept")


def test_repeated_passages_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = {
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, removed_spans, kept_bytes) in zip(
            rows, brute_force(rows, 200)
        )
    }
    assert sorted(map(tuple, repeated_passages(spark, sample_dir).collect())) == sorted(
        expected
    )
