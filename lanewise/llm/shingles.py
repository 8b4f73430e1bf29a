"""Word shingle sets, bottom-k sketches, and pairwise similarity within a bounded group of documents."""

import numpy as np
import pyarrow as pa
import xxhash

from lanewise.llm.arrays import (
    extend_hash,
    hash_rows,
    lengths_to_offsets,
    parent_indices,
    pairs_within_lists,
    slice_by_weight,
    run_offsets,
)
from lanewise.llm.texts import make_translation_table, split_words

WORD_TRANSLATION_TABLE = make_translation_table(b"\t\n\v\f\r")

# Shingles shared by at least this many documents in a group are counted with a matrix product instead of pairwise.
FREQUENT_SHINGLE_THRESHOLD = 24
SHINGLES_PER_PRODUCT = 2048
PAIRS_PER_STEP = 1 << 20


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 63-bit hashes of each text's `shingle_size`-word shingles.

    A text with fewer words yields one shingle, or none if it has no words. The first k hashes are its bottom-k sketch.
    """
    words = split_words(texts, WORD_TRANSLATION_TABLE)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    hashes = np.ones(max(len(word_hashes) - shingle_size + 1, 0), dtype=np.uint64)
    for shift in range(shingle_size):
        hashes = extend_hash(hashes, word_hashes[shift : shift + len(hashes)])

    shingle_sets = []
    for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if end - start >= shingle_size:
            doc_hashes = hashes[start : end - shingle_size + 1]
        else:
            doc_hashes = hash_rows(word_hashes[None, start:end])[: end - start]
        doc_hashes = np.sort(doc_hashes >> 1).view(np.int64)
        shingle_sets.append(doc_hashes[run_offsets(doc_hashes)[:-1]])
    return shingle_sets


def estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity for pairs of sketches, given as rows of k ascending values padded with infinity.

    The k smallest values across both sketches form a sketch of the union, and the estimate is the fraction of them
    present in both (Broder, "On the resemblance and containment of documents", 1997).
    """
    merged = np.sort(np.concatenate([left, right], axis=1), axis=1)
    is_valid = np.isfinite(merged)
    is_duplicate = np.zeros_like(is_valid)
    is_duplicate[:, 1:] = (merged[:, 1:] == merged[:, :-1]) & is_valid[:, 1:]
    rank = np.cumsum(is_valid & ~is_duplicate, axis=1, dtype=np.int16)
    k = left.shape[1]
    return np.count_nonzero(is_duplicate & (rank <= k), axis=1) / np.minimum(
        rank[:, -1], k
    )


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the exact intersection size of each pair of sets as a strictly upper triangular matrix."""
    n_sets, values = len(sets), np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    set_indices = parent_indices(lengths_to_offsets([len(s) for s in sets]))[order]
    doc_freqs = np.diff(run_offsets(values[order]))
    overlaps = np.zeros((n_sets, n_sets), dtype=np.int64)

    is_rare = (doc_freqs > 1) & (doc_freqs < FREQUENT_SHINGLE_THRESHOLD)
    rows = set_indices[np.repeat(is_rare, doc_freqs)]
    offsets = lengths_to_offsets(doc_freqs[is_rare])
    for chunk in slice_by_weight(doc_freqs[is_rare] ** 2, PAIRS_PER_STEP):
        left, right = pairs_within_lists(offsets[chunk.start : chunk.stop + 1])
        overlaps += np.bincount(
            rows[left] * n_sets + rows[right], minlength=n_sets * n_sets
        ).reshape(n_sets, n_sets)

    is_frequent = doc_freqs >= FREQUENT_SHINGLE_THRESHOLD
    rows = set_indices[np.repeat(is_frequent, doc_freqs)]
    offsets = lengths_to_offsets(doc_freqs[is_frequent])
    for start in range(0, len(offsets) - 1, SHINGLES_PER_PRODUCT):
        chunk = offsets[start : start + SHINGLES_PER_PRODUCT + 1]
        incidence = np.zeros((n_sets, len(chunk) - 1), dtype=np.float32)
        incidence[rows[chunk[0] : chunk[-1]], parent_indices(chunk)] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return np.triu(overlaps, 1)
