"""Segment words into subword pieces with the Viterbi algorithm, batching words by length."""

import functools
import math

import numpy as np

from lanewise.llm.arrays import run_offsets
from lanewise.llm.piece_model import BPE, PieceModel, extend_rolling_hashes
from lanewise.llm.piece_neighbours import BpePairChecker

# SentencePiece's penalty for an out-of-vocabulary character, subtracted from the lowest piece score.
UNKNOWN_PENALTY = 10.0

# Longer words rarely share a length, so NumPy's per-call overhead would outweigh the benefit of batching.
MAX_BATCHED_WORD_LENGTH = 64
WORDS_PER_BATCH = 1 << 13
CHARACTERS_PER_PROBE = 1 << 14


class Viterbi:
    """Finds the best path through the piece lattice. The batched and single-word implementations give the same path."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._neighbours = BpePairChecker(model) if model.kind == BPE else None
        scores = (
            np.where(self._neighbours.reachable, 0.0, -np.inf)
            if self._neighbours
            else model.scores
        )
        # Append a sentinel score for piece -1, which denotes an out-of-vocabulary substring.
        self._scores = np.append(scores, -np.inf)
        self._scores[model.unknown] = model.scores[model.normal].min() - UNKNOWN_PENALTY

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece that ends at each code point, or -1 if none does. Words must be non-empty."""
        piece_ids = np.full(len(code_points), -1)
        lengths = np.diff(offsets)
        order = np.argsort(lengths, kind="stable")
        bounds = np.union1d(
            run_offsets(lengths[order]), np.arange(0, len(lengths), WORDS_PER_BATCH)
        )
        for batch_start, batch_end in zip(bounds, bounds[1:]):
            starts = offsets[order[batch_start:batch_end]]
            length = int(lengths[order[batch_start]])
            if length > MAX_BATCHED_WORD_LENGTH:
                for start in starts:
                    piece_ids[start : start + length] = self._walk_alone(
                        code_points[start : start + length]
                    )
            else:
                positions = starts[:, None] + np.arange(length)
                piece_ids[positions] = self._walk_together(code_points[positions])
        return piece_ids

    def _candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Look up piece ids for rows of substring hashes. The last hash in each row is for a single character."""
        pieces = self._model.probe(hashes)
        pieces[pieces[:, -1] < 0, -1] = self._model.unknown
        return pieces

    def _walk_together(self, words: np.ndarray) -> np.ndarray:
        (n_words, length), unknown_id = words.shape, self._model.unknown
        rows = np.arange(n_words)
        hashes = np.zeros((n_words, length), dtype=np.uint64)
        best_scores = np.zeros((n_words, length + 1))
        backpointers = np.full((n_words, length + 1), unknown_id)
        for end in range(1, length + 1):
            starts = slice(max(0, end - self._model.longest), end)
            hashes[:, starts] = extend_rolling_hashes(
                hashes[:, starts], words[:, end - 1, None]
            )
            pieces = self._candidates(hashes[:, starts])
            prev_pieces = backpointers[:, starts]
            if self._neighbours:
                pairs = np.nonzero(
                    (pieces >= 0) & (pieces != unknown_id) & (prev_pieces != unknown_id)
                )
                pieces[pairs] = np.where(
                    self._neighbours.allowed(prev_pieces[pairs], pieces[pairs]),
                    pieces[pairs],
                    -1,
                )
            path_scores = best_scores[:, starts] + self._scores[pieces]
            best_indices = path_scores.argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                path_scores[rows, best_indices],
                pieces[rows, best_indices],
            )

        piece_ids = np.full((n_words, length), -1)
        ends = np.full(n_words, length)
        while len(rows):
            piece_ids[rows, ends - 1] = pieces = backpointers[rows, ends]
            ends = ends - self._model.lengths[pieces]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return piece_ids

    def _lattice(self, word: np.ndarray, chunk_start: int) -> zip:
        """Return `(start, end, piece, score)` for the pieces that end in one chunk of a long word, ordered by end."""
        max_length = self._model.longest
        positions = np.arange(
            chunk_start, min(chunk_start + CHARACTERS_PER_PROBE, len(word))
        )
        hashes = np.zeros((len(positions), max_length), dtype=np.uint64)
        for i in range(1, max_length + 1):
            hashes[:, :i] = extend_rolling_hashes(
                hashes[:, :i],
                word.take(positions + i - max_length, mode="clip")[:, None],
            )
        pieces = self._candidates(hashes)
        starts = positions[:, None] + np.arange(1 - max_length, 1)
        is_valid = (pieces >= 0) & (starts >= 0)
        pieces = pieces[is_valid]
        starts = starts[is_valid]
        columns = (
            starts,
            starts + self._model.lengths[pieces],
            pieces,
            self._scores[pieces],
        )
        return zip(*(column.tolist() for column in columns))

    @functools.cached_property
    def _may_follow(self):
        @functools.lru_cache(maxsize=1 << 18)
        def is_allowed_pair(left: int, right: int) -> bool:
            if not self._neighbours or self._model.unknown in (left, right):
                return True
            return self._neighbours.allowed(np.array([left]), np.array([right]))[0]

        return is_allowed_pair

    def _walk_alone(self, word: np.ndarray) -> np.ndarray:
        best_scores = [0.0] + [-math.inf] * len(word)
        backpointers = [self._model.unknown] * (len(word) + 1)
        for chunk_start in range(0, len(word), CHARACTERS_PER_PROBE):
            for start, end, piece, score in self._lattice(word, chunk_start):
                if best_scores[start] + score > best_scores[end] and self._may_follow(
                    backpointers[start], piece
                ):
                    best_scores[end], backpointers[end] = (
                        best_scores[start] + score,
                        piece,
                    )

        piece_ids, end = np.full(len(word), -1), len(word)
        while end:
            piece_ids[end - 1] = backpointers[end]
            end -= self._model.lengths[backpointers[end]]
        return piece_ids
