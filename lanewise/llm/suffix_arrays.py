"""A logarithmic family of suffix arrays (Bentley and Saxe, "Decomposable searching problems", 1980)."""

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np

# Number of suffixes per array that are materialized in memory at a time.
SUFFIXES_PER_STEP = 1 << 14


def prefix_view(text: np.ndarray, prefix_length: int) -> np.ndarray:
    """Return a view whose entry `i` is the first `prefix_length` bytes of the suffix at `i`."""
    return np.ndarray(
        max(len(text) - prefix_length + 1, 0), f"S{prefix_length}", text, strides=(1,)
    )


class SuffixFamily:
    """Finds the suffixes of a text that share their first `prefix_length` bytes with another suffix.

    Suffixes are added in batches. Each batch gets its own suffix array, which is merge-scanned against every
    existing level and then becomes a level itself. Levels with the same batch count are merged, like carries in
    a binary counter, so the number of levels is logarithmic. A level stores only positions; bytes are compared
    in the text.
    """

    def __init__(self, text: np.ndarray, prefix_length: int):
        self._prefixes = prefix_view(text, prefix_length)
        self.levels: dict[int, np.ndarray] = {}
        self.matched = np.zeros(len(text), dtype=bool)

    def add(self, positions: np.ndarray) -> None:
        """Index the suffixes at `positions`, and mark both sides of each prefix match in `matched`."""
        prefixes = self._prefixes[positions]
        order = np.argsort(prefixes, kind="stable")
        suffix_array = positions[order]
        prefixes = prefixes[order]
        self._mark(suffix_array[:-1], suffix_array[1:], prefixes[:-1] == prefixes[1:])
        for level in self.levels.values():
            self._scan(level, suffix_array)

        n_batches = 1
        while n_batches in self.levels:
            suffix_array = self._merge(self.levels.pop(n_batches), suffix_array)
            n_batches *= 2
        self.levels[n_batches] = suffix_array

    def _mark(self, left: np.ndarray, right: np.ndarray, is_match: np.ndarray) -> None:
        self.matched[left[is_match]] = self.matched[right[is_match]] = True

    def _side_by_side(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over two suffix arrays in order, yielding pairs of small chunks that cover the same suffix range."""
        prefix_at = self._prefixes.item
        while len(left) or len(right):
            heads = left[:SUFFIXES_PER_STEP], right[:SUFFIXES_PER_STEP]
            upper_bound = min(prefix_at(head[-1]) for head in heads if len(head))
            left_end, right_end = (
                bisect_right(head, upper_bound, key=prefix_at) for head in heads
            )
            yield left[:left_end], right[:right_end]
            left, right = left[left_end:], right[right_end:]

    def _scan(self, level: np.ndarray, suffix_array: np.ndarray) -> None:
        for old, new in self._side_by_side(level, suffix_array):
            if len(old) and len(new):
                old_prefixes = self._prefixes[old]
                new_prefixes = self._prefixes[new]
                nearest = np.searchsorted(old_prefixes[:-1], new_prefixes)
                self._mark(old[nearest], new, old_prefixes[nearest] == new_prefixes)

    def _merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # The stable sort detects the two sorted runs in each chunk and merges them in one pass.
        chunks = map(np.concatenate, self._side_by_side(left, right))
        merged = [
            chunk[np.argsort(self._prefixes[chunk], kind="stable")] for chunk in chunks
        ]
        return np.concatenate(merged) if merged else left


def have_long_match(
    text: np.ndarray, positions: np.ndarray, prefix_length: int, batch_size: int
) -> np.ndarray:
    """Return whether the `prefix_length` bytes at each position also occur at another of the given positions."""
    family = SuffixFamily(text, prefix_length)
    for start in range(0, len(positions), batch_size):
        family.add(positions[start : start + batch_size])
    return family.matched[positions]
