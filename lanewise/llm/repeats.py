"""Exact substring deduplication: remove long repeated passages from a corpus using suffix arrays.

Spark shuffles text fragments into shards of bounded size so that identical windows are co-located (`fragments`).
Each shard indexes its fragments in batches using a logarithmic family of suffix arrays (`suffix_arrays`),
and the matches are joined back to their documents as spans. Hashes only assign shards; matches are exact.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    parent_indices_at,
    concat_ranges,
    run_offsets,
)
from lanewise.llm.columns import (
    SPANS_TYPE,
    add_arrow_columns,
    row_key,
    get_shuffle_partitions,
    unique_column_name,
)
from lanewise.llm.fragments import (
    ShardTier,
    expansion_factor,
    generate_fragments,
    nullify_excess_duplicates,
)
from lanewise.llm.suffix_arrays import have_long_match, prefix_view
from lanewise.llm.texts import flatten_bytes
from lanewise.workspace import store

# Anchor lengths as fractions of a window. Short anchors produce fewer fragments; the last distinguishes any two windows.
ANCHOR_LENGTH_RATIOS = (0.16, 0.6, 0.9, 1.0)

# A shard is skewed if it would receive more than this multiple of its target load.
SHARD_SKEW_FACTOR = 2
MIN_SHARD_BYTES = 1 << 18
MOST_TASKS = 100_000

# Bytes of fragments that a task buffers before compressing them into one block per shard.
PACK_BUFFER_BYTES = 32 << 20
# Maximum number of blocks per buffer. With smaller blocks, serialization overhead would exceed the payload.
FAN_OUT = 8192


def _fragment_batches(
    batches: Iterable[pa.RecordBatch], length: int, tiers: Sequence[ShardTier]
) -> Iterator[pa.RecordBatch]:
    return nullify_excess_duplicates(
        chunk for batch in batches for chunk in generate_fragments(batch, length, tiers)
    )


def _find_skewed_shards(
    texts: DataFrame, length: int, tiers: Sequence[ShardTier], max_bytes: float
) -> dict[int, float]:
    """Return the load of each shard in the last tier that would receive more than `max_bytes`."""
    shards = tiers[-1].shards

    def compute_loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(shards.stop)
        for fragments in _fragment_batches(batches, length, tiers):
            non_null = fragments.select(["shard", "size"]).filter(
                fragments["bytes"].is_valid()
            )
            np.add.at(
                loads,
                non_null["shard"].to_numpy(),
                non_null["size"].to_numpy().astype(float),
            )
        used_shards = np.flatnonzero(loads)
        yield pa.record_batch({"shard": used_shards, "load": loads[used_shards]})

    loads_df = texts.mapInArrow(compute_loads, "shard long, load double").filter(
        F.col("shard") >= shards.start
    )
    return dict(
        loads_df.groupBy("shard")
        .agg(F.sum("load").alias("load"))
        .filter(F.col("load") > max_bytes)
        .collect()
    )


def plan_shards(texts: DataFrame, length: int, shard_bytes: int) -> list[ShardTier]:
    """Plan shards of about `shard_bytes` for `(key, start, bytes)` rows, splitting skewed shards into further tiers."""
    anchor_sizes = sorted({math.ceil(ratio * length) for ratio in ANCHOR_LENGTH_RATIOS})
    text_bytes = texts.agg(F.sum(F.length("bytes"))).first()[0] or 1
    load_per_partition = (
        text_bytes
        * expansion_factor(length, anchor_sizes[0])
        / get_shuffle_partitions(texts)
    )
    target_load = min(shard_bytes, max(load_per_partition, MIN_SHARD_BYTES))

    tiers: list[ShardTier] = []
    for size in anchor_sizes:
        start = tiers[-1].shards.stop if tiers else 0
        tier = ShardTier(
            size,
            range(
                start,
                start
                + math.ceil(text_bytes * expansion_factor(length, size) / target_load),
            ),
        )
        skewed = (
            _find_skewed_shards(
                texts, length, [*tiers, tier], SHARD_SKEW_FACTOR * target_load
            )
            if size < length
            else {}
        )
        tiers.append(replace(tier, crowded=np.array(sorted(skewed))))
        if not skewed:
            break
        text_bytes = sum(skewed.values()) / expansion_factor(length, size)
    return tiers


def _pack_fragments(
    fragments: pa.RecordBatch, shard_count: int, stride: int
) -> pa.RecordBatch:
    """Serialize fragments into one compressed block per `stride` adjacent shards, half the size of a row per fragment.

    The target shard within each group varies by task, which balances the work of forwarding the fragments.
    """
    # Fragments with null bytes are only passed through, so they can go to any shard.
    fallback_shards = fragments["key"].field("id_hash").to_numpy() % shard_count
    shards = np.where(
        fragments["bytes"].is_valid(), fragments["shard"], fallback_shards
    )
    shards = shards - shards % stride + TaskContext.get().partitionId() % stride
    order = np.argsort(shards, kind="stable")
    bounds = run_offsets(shards[order])
    payload = fragments.drop_columns("shard") if stride == 1 else fragments
    blocks = []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for start, end in zip(bounds, bounds[1:]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, payload.schema, options=options) as writer:
            writer.write_batch(payload.take(order[start:end]))
        blocks.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {"shard": shards[order[bounds[:-1]]], "parcel": pa.array(blocks, pa.binary())}
    )


def _unpack_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["parcel"]:
            yield pa.ipc.open_stream(block.as_buffer()).read_next_batch()


def _shuffle_fragments(
    df: DataFrame,
    extract_fragments: Callable[..., Iterator],
    shard_count: int,
    stride: int,
) -> DataFrame:
    """Shuffle the fragments in `df` to within `stride` of their target shards."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for fragments in extract_fragments(batches):
            buffer.append(fragments)
            buffered_bytes += fragments.get_total_buffer_size()
            if buffered_bytes >= PACK_BUFFER_BYTES:
                yield _pack_fragments(pa.concat_batches(buffer), shard_count, stride)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _pack_fragments(pa.concat_batches(buffer), shard_count, stride)

    return df.mapInArrow(pack_partition, "shard int, parcel binary").repartitionById(
        min(shard_count, MOST_TASKS), "shard"
    )


def plan_shuffle_strides(shard_count: int) -> list[int]:
    """Return the stride of each shuffle round, using the fewest rounds that stay within `FAN_OUT`."""
    n_rounds = max(1, math.ceil(math.log(shard_count, FAN_OUT)))
    branching_factor = math.ceil(shard_count ** (1 / n_rounds))
    return [branching_factor**remaining for remaining in reversed(range(n_rounds))]


def _shuffle_to_shards(
    texts: DataFrame, length: int, tiers: Sequence[ShardTier]
) -> DataFrame:
    shard_count = tiers[-1].shards.stop
    first_stride, *remaining_strides = plan_shuffle_strides(shard_count)
    blocks_df = _shuffle_fragments(
        texts,
        partial(_fragment_batches, length=length, tiers=tiers),
        shard_count,
        first_stride,
    )
    for stride in remaining_strides:
        blocks_df = _shuffle_fragments(
            blocks_df.sortWithinPartitions("shard"),
            _unpack_fragments,
            shard_count,
            stride,
        )
    return blocks_df


def _merge_fragment_spans(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Return the spans covered by the fragments, merging consecutive ones that overlap or are adjacent."""
    starts = fragments["start"].to_numpy()
    ends = starts + fragments["size"].to_numpy()
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = (
        (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1]) | (ends[1:] < ends[:-1])
    )
    for key_field in fragments["key"].flatten():
        is_boundary[run_offsets(key_field.to_numpy())] = True
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    return pa.record_batch(
        {
            "key": fragments["key"].filter(is_first),
            "start": starts[is_first],
            "end": ends[is_last],
        }
    )


def _find_shard_repeats(
    fragments: pa.RecordBatch, length: int, anchor_bytes: int, batch_size: int
) -> pa.RecordBatch:
    """Return spans covering the windows that occur more than once in a shard's fragments.

    Runs three passes with increasingly dense suffix array families, each indexing only the remaining candidates.
    """
    text, offsets = flatten_bytes(fragments["bytes"])
    sizes = np.diff(offsets)
    anchors = offsets[:-1] + fragments["anchor"].to_numpy()

    # Identical windows have identical anchors, so a fragment with an unmatched anchor contains no repeats.
    candidates = np.flatnonzero(
        have_long_match(text, anchors, anchor_bytes, batch_size)
    )

    # A fragment is shorter than two windows, so it is removed entirely if its first and last windows both have a match.
    outer_windows, inverse_indices = np.unique(
        [offsets[candidates], offsets[candidates + 1] - length], return_inverse=True
    )
    is_covered = have_long_match(text, outer_windows, length, batch_size)[
        inverse_indices
    ].all(axis=0)

    # Index every suffix of the remaining candidates and of the fragments that they could match.
    anchor_values = prefix_view(text, anchor_bytes)[anchors[candidates]]
    unresolved = candidates[np.isin(anchor_values, anchor_values[~is_covered])]
    windows = concat_ranges(offsets[unresolved], sizes[unresolved] - length + 1).astype(
        np.int32
    )
    repeated = windows[have_long_match(text, windows, length, batch_size)]

    runs = run_offsets(repeated - np.arange(len(repeated), dtype=np.int32))
    positions = np.concatenate([offsets[candidates[is_covered]], repeated[runs[:-1]]])
    rows = parent_indices_at(offsets, positions)
    starts = fragments["start"].to_numpy()[rows] + positions - offsets[rows]
    ends = starts + np.concatenate(
        [sizes[candidates[is_covered]], np.diff(runs) + length - 1]
    )
    return pa.record_batch(
        {"key": fragments["key"].take(rows), "start": starts, "end": ends}
    )


def _find_repeated_spans(
    docs: DataFrame, length: int, shard_bytes: int, batch_size: int
) -> DataFrame:
    """Return possibly overlapping `(key, start, end)` spans that cover the repeated windows of each `row_key`."""
    texts = docs.select(
        row_key().alias("key"),
        F.lit(0).alias("start"),
        F.col("text").cast("binary").alias("bytes"),
    )
    texts = texts.filter(F.length("bytes") >= length)
    tiers = plan_shards(texts, length, shard_bytes)

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for fragments in nullify_excess_duplicates(_unpack_fragments(batches)):
            buffer.append(fragments.filter(fragments["bytes"].is_valid()))
            if fragments["bytes"].null_count:
                yield _merge_fragment_spans(
                    fragments.filter(fragments["bytes"].is_null())
                )
        shard = pa.concat_batches(buffer)
        buffer.clear()
        yield _find_shard_repeats(shard, length, tiers[0].anchor_bytes, batch_size)

    schema = StructType([texts.schema["key"]]).add("start", "long").add("end", "long")
    return (
        _shuffle_to_shards(texts, length, tiers)
        .groupBy("shard")
        .applyInArrow(search_shard, schema)
    )


def _remove_spans(
    texts: pa.Array, spans: pa.Array
) -> tuple[pa.Array, list[bytes | None]]:
    removed_spans, cleaned_texts = [], []
    for text, doc_spans in zip(texts.to_pylist(), spans):
        if text is None:
            removed_spans.append(np.empty((2, 0), dtype=np.int64))
            cleaned_texts.append(None)
            continue
        starts, ends = merge_spans(
            *(bounds.to_numpy() for bounds in doc_spans.values.flatten())
        )
        removed_spans.append(np.stack([starts, ends]))
        cleaned_texts.append(
            b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
        )
    flat_spans = pa.StructArray.from_arrays(
        list(np.concatenate(removed_spans, axis=1)), ["start", "end"]
    )
    return (
        pa.ListArray.from_arrays(
            lengths_to_offsets([s.shape[1] for s in removed_spans]), flat_spans
        ),
        cleaned_texts,
    )


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = 16 << 20,
    batch_size: int = 1 << 16,
) -> DataFrame:
    """Remove from `(doc_id, text)` rows every byte covered by a `length`-byte substring that occurs more than once.

    Adds `removed`, the maximal removed spans as half-open offsets into the UTF-8 bytes, and `kept`, the
    remaining bytes. `kept` is binary because a span may end inside a character. All occurrences are removed,
    including those that overlap or are in the same document. Matches never cross document boundaries.

    Nothing is removed from null, empty or short texts. Duplicate rows count as repeats of each other. Rows with
    duplicate or null ids are still separate documents, and long texts are distributed across shards like any other.

    `shard_bytes` bounds a task's memory, and `batch_size` is the number of suffixes in the smallest level of
    the index. Neither affects the result. To recover from executor loss, each partition of `docs` must return its
    rows in the same order when recomputed, as a stored table does.
    """
    if length < 2:
        raise ValueError("a repeat must be at least 2 bytes long")
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    spans_df = _find_repeated_spans(docs, length, shard_bytes, batch_size)
    span_list = F.collect_list(F.struct("start", "end"))
    doc_spans_df = store(
        spans_df.groupBy(F.col("key").alias(key_col)).agg(span_list.alias(spans_col))
    )

    text = F.coalesce("text", F.lit("")).cast("binary")
    joined_df = docs.withColumn(key_col, row_key()).join(doc_spans_df, key_col, "left")
    inputs = [F.when(F.col(spans_col).isNotNull(), text), F.col(spans_col)]
    cleaned_df = add_arrow_columns(
        joined_df, inputs, _remove_spans, f"removed {SPANS_TYPE}, kept binary"
    )
    return cleaned_df.withColumn("kept", F.coalesce("kept", text)).drop(
        key_col, spans_col
    )
