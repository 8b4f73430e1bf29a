"""NumPy helpers for ragged arrays, stored as flat values plus the start offset of each list."""

import numpy as np

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the list containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def pairs_within_lists(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all position pairs `i < j` within each list. The output is quadratic, so use only on short lists."""
    positions = np.arange(offsets[0], offsets[-1])
    pair_counts = np.repeat(offsets[1:], np.diff(offsets)) - positions - 1
    return np.repeat(positions, pair_counts), concat_ranges(positions + 1, pair_counts)


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total weight, excluding the last item, is below `limit`."""
    boundaries = run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the 64-bit sequence hashes after mixing one more value into each."""
    mixed = (hashes + values.astype(np.uint64, copy=False)) * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed * GOLDEN_RATIO_64


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row."""
    hashes = np.ones(len(matrix), dtype=np.uint64)
    for column in matrix.T:
        hashes = extend_hash(hashes, column)
    return hashes


def label_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given the edges `(left, right)`."""
    root = np.arange(num_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root
