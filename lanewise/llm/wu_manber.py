"""Multi-pattern matching (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lanewise.llm.arrays import hash_rows, concat_ranges

# The text is split into lanes of this many symbols. One vectorized NumPy step advances every lane's cursor.
LANE_SYMBOLS = 256


class WuManber:
    """Matches distinct, equal-length patterns (one per matrix row) against a sequence of integer symbols.

    The shift table maps the suffix block of the current window to how far the cursor can advance without
    skipping a match. On a zero shift, the block's hash selects a bucket of candidate patterns. Buckets are
    sorted by the hash of the prefix before the block, so large ones need a binary search, not a linear scan.
    """

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(3, (self.length + 1) // 2)
        self._slot_bits = min(24, (16 * patterns.size).bit_length())

        self.shifts = np.full(
            1 << self._slot_bits,
            self.length - self._block + 1,
            np.min_scalar_type(self.length),
        )
        for end in range(self._block, self.length + 1):
            self.shifts[self._slots(patterns[:, end - self._block : end])] = (
                self.length - end
            )

        keys = self._bucket_keys(patterns)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return hash_rows(blocks) >> (64 - self._slot_bits)

    def _bucket_keys(self, sequences: np.ndarray) -> np.ndarray:
        return (
            self._slots(sequences[:, -self._block :]) << 32
            | hash_rows(sequences[:, : -self._block]) >> 32
        )

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate start positions, where the shift is zero."""
        suffix_blocks = sliding_window_view(
            text[self.length - self._block :], self._block
        )
        cursors = np.arange(0, len(suffix_blocks), LANE_SYMBOLS)
        lane_ends = np.minimum(cursors + LANE_SYMBOLS, len(suffix_blocks))
        candidates = []
        while len(cursors):
            shifts = self.shifts[self._slots(suffix_blocks[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern row index of every match, including overlapping matches."""
        if len(text) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = sliding_window_view(text, self.length)
        candidates = self.stops(text)
        keys = self._bucket_keys(windows[candidates])
        left, right = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        starts = np.repeat(candidates, right - left)
        pattern_ids = self._by_key[concat_ranges(left, right - left)]
        is_match = (windows[starts] == self.patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]
