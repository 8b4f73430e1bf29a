"""Detect benchmark contamination in training documents with word-level Wu-Manber search.

The benchmark's n-grams are shipped to the executors, so the search itself doesn't shuffle the corpus.
"""

import math
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    parent_indices_at,
    concat_ranges,
)
from lanewise.llm.columns import (
    SPANS_TYPE,
    add_arrow_columns,
    nest_row_with_text,
    unique_column_name,
)
from lanewise.llm.texts import make_translation_table, split_words
from lanewise.llm.wu_manber import WuManber
from lanewise.operators.hot_keys import join_summary
from lanewise.workspace import store

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
WORD_TRANSLATION_TABLE = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

MATCHES_SCHEMA = f"n_words long, hits {SPANS_TYPE}, item_ids array<string>"


def _collect_distinct_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Collect the distinct values of each group in `range(num_groups)`. Group ids and values must be below 2**31."""
    pairs = np.unique(groups.astype(np.int64) << 32 | values)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(pairs >> 32, minlength=num_groups)),
        pairs & 0xFFFFFFFF,
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return each element's parent list index, and the flattened elements."""
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten()


class BenchmarkIndex:
    """An index from word n-grams to the benchmark items that contain them.

    Each pattern length has its own Wu-Manber tables, so that a one-word item doesn't reduce every shift to one.
    """

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = split_words(items["text"].combine_chunks(), WORD_TRANSLATION_TABLE)
        self._vocabulary = words.vocabulary
        self._searches: list[tuple[WuManber, pa.ListArray]] = []

        word_counts = np.diff(words.offsets)
        lengths = np.minimum(word_counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = concat_ranges(
                words.offsets[:-1][lengths == length],
                word_counts[lengths == length] - length + 1,
            )
            patterns, pattern_ids = np.unique(
                sliding_window_view(words.codes, length)[starts],
                axis=0,
                return_inverse=True,
            )
            self._searches.append(
                (
                    WuManber(patterns),
                    _collect_distinct_by_group(
                        pattern_ids,
                        parent_indices_at(words.offsets, starts),
                        len(patterns),
                    ),
                )
            )

    def search(
        self, texts: pa.Array, prior_hits: pa.ListArray
    ) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's word count, matched word spans (merged with `prior_hits`) and matched item ids."""
        words = split_words(texts, WORD_TRANSLATION_TABLE)
        symbols = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        prior_doc_idx, prior_spans = _flatten_lists(prior_hits)
        hits = [
            (prior_doc_idx, *(bounds.to_numpy() for bounds in prior_spans.flatten()))
        ]
        doc_item_pairs = [np.empty((2, 0), dtype=np.int64)]
        for matcher, items_by_pattern in self._searches:
            starts, pattern_ids = matcher.find(symbols)
            doc_idx = parent_indices_at(words.offsets, starts)
            within_doc = starts + matcher.length <= words.offsets[doc_idx + 1]
            doc_idx, pattern_ids, starts = (
                doc_idx[within_doc],
                pattern_ids[within_doc],
                (starts - words.offsets[doc_idx])[within_doc],
            )
            hits.append((doc_idx, starts, starts + matcher.length))

            doc_idx, pattern_ids = _flatten_lists(
                _collect_distinct_by_group(doc_idx, pattern_ids, len(texts))
            )
            match_idx, items = _flatten_lists(items_by_pattern.take(pattern_ids))
            doc_item_pairs.append(np.stack([doc_idx[match_idx], items.to_numpy()]))

        items = _collect_distinct_by_group(
            *np.concatenate(doc_item_pairs, axis=1), len(texts)
        )
        item_ids = pa.ListArray.from_arrays(
            items.offsets, self._item_ids.take(items.values)
        )
        return (
            np.diff(words.offsets),
            _group_spans_by_text(*np.concatenate(hits, axis=1), len(texts)),
            item_ids,
        )


def _group_spans_by_text(
    doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_texts: int
) -> pa.ListArray:
    starts, ends = merge_spans(doc_idx << 32 | starts, doc_idx << 32 | ends)
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(starts >> 32, minlength=num_texts)), spans
    )


def _add_benchmark_matches(
    docs: DataFrame, indexes: Iterable[BenchmarkIndex], name: str
) -> DataFrame:
    """Add a `(hits, item_ids)` struct column with the matches from all indexes, or null if there are none.

    Each index requires one scan, and only its hits are materialized.
    """
    digest_col, count_col, partition_col = (
        unique_column_name(docs, column) for column in ("digest", "copies", "source")
    )
    text_digest = F.unhex(F.sha2("text", 256))

    def find_matches(index: BenchmarkIndex) -> DataFrame:
        searched = add_arrow_columns(
            docs.select("text"),
            [F.col("text"), F.array().cast(SPANS_TYPE)],
            index.search,
            MATCHES_SCHEMA,
        )
        by_text = searched.filter("size(hits) > 0").groupBy(
            text_digest.alias(digest_col), "hits", "item_ids"
        )
        return store(by_text.count())

    merged_matches = F.struct(
        *(
            F.flatten(F.collect_list(column)).alias(column)
            for column in ("hits", "item_ids")
        )
    )
    all_matches = reduce(DataFrame.union, map(find_matches, indexes))
    matches_by_digest = all_matches.groupBy(digest_col).agg(
        merged_matches.alias(name), F.max("count").alias(count_col)
    )
    keyed = docs.withColumns(
        {digest_col: text_digest, partition_col: F.spark_partition_id()}
    )
    return join_summary(
        keyed, matches_by_digest, digest_col, count_col, [partition_col], "left"
    ).drop(digest_col, count_col, partition_col)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, index_bytes: int = 4 << 20
) -> DataFrame:
    """Search each `text` for every n-gram of `window` words in the benchmark `(item_id, text)`.

    A shorter item is matched as a whole, and an item with no words matches nothing. Matching ignores ASCII case
    and punctuation. Adds `n_words`, `hits` (maximal spans of matched words, as half-open ranges of word
    indices), `item_ids` (distinct, sorted strings), `n_hit` and `contaminated`.

    A null text has no words. Benchmark rows that share an id count as one item; rows with a null id produce hits
    but are omitted from `item_ids`. An empty benchmark flags nothing.

    The benchmark's size is computed first. If it exceeds `index_bytes`, it is split into shards of about that
    size, each with its own scan of the texts, to keep memory bounded. Hits from the earlier shards are joined
    to the documents before the final scan; the corpus itself is never materialized.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / index_bytes
    )

    def build_index(shard: int) -> BenchmarkIndex:
        return BenchmarkIndex(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
            ).toArrow(),
            window,
        )

    prior_col = unique_column_name(docs, "earlier")
    hits = F.array().cast(SPANS_TYPE)
    item_ids = F.array().cast("array<string>")
    if num_shards > 1:
        docs = _add_benchmark_matches(
            docs, map(build_index, range(1, num_shards)), prior_col
        )
        hits = F.coalesce(F.col(prior_col)["hits"], hits)
        item_ids = F.coalesce(F.col(prior_col)["item_ids"], item_ids)
    marked = add_arrow_columns(
        docs, [F.col("text"), hits], build_index(0).search, MATCHES_SCHEMA
    )
    summary_columns = {
        "item_ids": F.sort_array(F.array_compact(F.array_union("item_ids", item_ids))),
        "n_hit": F.aggregate(
            "hits",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "contaminated": F.size("hits") > 0,
    }
    return marked.withColumns(summary_columns).drop(prior_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by `mark_contamination`, preserving the input columns."""
    return (
        mark_contamination(nest_row_with_text(docs), benchmark, window)
        .filter("not contaminated")
        .select("row.*")
    )
