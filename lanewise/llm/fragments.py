"""Split texts into overlapping fragments so that identical windows are assigned to the same shard.

A window is any `length` consecutive bytes of a text. Its anchor (minimizer) is the shorter, fixed-size substring
with the minimum hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). The anchor depends only on the window's
bytes and determines its shard. Adjacent windows usually share an anchor and are shuffled as one fragment.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lanewise.llm.arrays import parent_indices_at
from lanewise.llm.texts import flatten_bytes

# Small enough for the hashes of one step to fit in the CPU cache.
WINDOWS_PER_STEP = 1 << 17

# Number of distinct fragments that a task tracks for duplicate detection.
MAX_TRACKED_FRAGMENTS = 150_000


@dataclass(frozen=True)
class ShardTier:
    """A range of shards and the anchor size used to hash-partition windows across them.

    Windows assigned to a skewed shard (listed in `crowded`) move to the next tier, whose longer anchors separate them.
    """

    anchor_bytes: int
    shards: range
    crowded: Sequence[int] = ()


def expansion_factor(length: int, anchor_bytes: int) -> float:
    """Return the expected number of fragment bytes per byte of input text."""
    windows_per_fragment = (length - anchor_bytes + 2) / 2
    return 1 + (length - 1) / windows_per_fragment


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that widen a sliding aggregate from 1 to `width` by combining it with shifted copies of itself."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        yield shift
        current_width += shift


def _find_anchors(data: np.ndarray, length: int, anchor_bytes: int) -> np.ndarray:
    """Return the position of each window's anchor, breaking hash ties by the leftmost position."""
    multiplier = np.uint32(0x9E3779B1)
    hashes = data * multiplier
    for shift in _doubling_shifts(anchor_bytes):
        hashes = ((hashes ^ (hashes >> 15))[:-shift] + hashes[shift:]) * multiplier
    rolling_min = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    for shift in _doubling_shifts(length - anchor_bytes + 1):
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
    return rolling_min & ((1 << 31) - 1)


def _split_into_fragments(
    texts: pa.RecordBatch, length: int, tier: ShardTier
) -> Iterator[pa.RecordBatch]:
    """Split `(key, start, bytes)` rows into fragments. `start` is the row's offset in its document."""
    data, offsets = flatten_bytes(texts["bytes"])
    text_bounds = np.concatenate([offsets, offsets - length + 1])
    for chunk_start in range(0, len(data) - length + 1, WINDOWS_PER_STEP):
        chunk = data[chunk_start : chunk_start + WINDOWS_PER_STEP + length - 1]
        anchors = _find_anchors(chunk, length, tier.anchor_bytes)
        is_boundary = np.ones(len(anchors) + 1, dtype=bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[
            text_bounds[
                (text_bounds > chunk_start) & (text_bounds < chunk_start + len(anchors))
            ]
            - chunk_start
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:] + length - 1
        row_idx = parent_indices_at(offsets, chunk_start + starts)
        within_one_text = chunk_start + ends <= offsets[row_idx + 1]
        starts, ends, row_idx = (
            starts[within_one_text],
            ends[within_one_text],
            row_idx[within_one_text],
        )

        raw = chunk.tobytes()
        hashes = (
            xxhash.xxh3_64_intdigest(raw[pos : pos + tier.anchor_bytes])
            for pos in anchors[starts].tolist()
        )
        yield pa.record_batch(
            {
                "key": texts["key"].take(row_idx),
                "start": texts["start"].to_numpy()[row_idx]
                + chunk_start
                + starts
                - offsets[row_idx],
                "size": (ends - starts).astype(np.int32),
                "anchor": (anchors[starts] - starts).astype(np.int32),
                "bytes": pa.array(
                    [
                        raw[start:end]
                        for start, end in zip(starts.tolist(), ends.tolist())
                    ],
                    pa.binary(),
                ),
                "shard": (np.fromiter(hashes, np.uint64) % len(tier.shards)).astype(
                    np.int32
                )
                + tier.shards.start,
            }
        )


def generate_fragments(
    texts: pa.RecordBatch, length: int, tiers: Sequence[ShardTier]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of `(key, start, size, anchor, bytes, shard)` fragments that cover each window exactly once."""
    for fragments in _split_into_fragments(texts, length, tiers[0]):
        in_skewed_shard = np.isin(fragments["shard"], tiers[0].crowded)
        yield fragments.filter(~in_skewed_shard)
        if in_skewed_shard.any():
            yield from generate_fragments(
                fragments.filter(in_skewed_shard), length, tiers[1:]
            )


def nullify_excess_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Set `bytes` to null for fragments that have already been seen twice.

    The suffix arrays need only two copies to find every repeat, and any further copy is a full duplicate. This
    prevents shard skew from very common passages. Evicting a tracked fragment only lets more copies through.
    """
    seen_counts: dict[bytes | None, int] = {}
    for batch in batches:
        if len(seen_counts) > MAX_TRACKED_FRAGMENTS:
            seen_counts = {
                fragment: 2 for fragment, count in seen_counts.items() if count > 2
            }
        keep_mask = []
        for fragment in batch["bytes"].to_numpy(zero_copy_only=False):
            count = seen_counts[fragment] = seen_counts.get(fragment, 0) + 1
            keep_mask.append(count <= 2)
        masked_bytes = pc.if_else(pa.array(keep_mask, pa.bool_()), batch["bytes"], None)
        yield batch.set_column(
            batch.schema.get_field_index("bytes"), "bytes", masked_bytes
        )
