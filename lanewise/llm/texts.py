"""Split a batch of texts into words without allocating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm.arrays import lengths_to_offsets


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, count=len(texts) + 1, offset=8 * texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets. The texts must be valid UTF-8."""
    data, offsets = flatten_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(~is_continuation(data))[offsets]


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def make_translation_table(separators: bytes) -> bytes:
    """Build a translation table for `split_words` that lowercases A-Z and maps `separators` to spaces."""
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text `i` is `vocabulary[codes[offsets[i] : offsets[i + 1]]]`.

    Per-word processing runs once per entry of the vocabulary, which is much smaller than the texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class WordTokenCache:
    """Caches the token ids of the words a task has encoded, up to `max_bytes`. Frequent words tend to be cached first."""

    def __init__(self, max_bytes: int = 24 << 20):
        self._limit = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, words: Words, encode_uncached: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each text. `encode_uncached` returns a list of ids for each word not in the cache."""
        cache_indices = (
            pc.index_in(words.vocabulary, self._words).fill_null(-1).to_numpy()
        )
        is_miss = cache_indices < 0
        new_words = words.vocabulary.filter(is_miss)
        ids = pa.concat_arrays([self._ids, encode_uncached(new_words)])
        ids_per_word = ids.take(
            np.where(is_miss, len(self._ids) + np.cumsum(is_miss) - 1, cache_indices)[
                words.codes
            ]
        )
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= self._limit:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Normalize texts with a table from `make_translation_table` and split them on its separators."""
    data, offsets = flatten_bytes(texts)
    normalized = data.tobytes().translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word)
    word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
    return Words.of(
        to_binary_array(word_bytes, lengths_to_offsets(ends + 1 - starts)),
        np.searchsorted(starts, offsets),
    )


def cut_words(data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray) -> Words:
    """Split the output of `flatten_bytes` before each byte marked in `split_mask`. No bytes are dropped."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return Words.of(to_binary_array(data, bounds), np.searchsorted(bounds, offsets))
