"""Check which pieces of a BPE model may be adjacent.

BPE scores are merge ranks, so maximizing the total score does not reproduce the BPE encoding. However, a piece
sequence is the BPE encoding of its text if and only if every piece and every adjacent pair encodes to itself
in isolation (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). With this transition
constraint, Viterbi has exactly one valid path to each position, and that path is the BPE encoding.
"""

import math

import numpy as np

from lanewise.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets
from lanewise.llm.piece_model import PieceModel

CACHE_BITS = 20


def _merge_history(
    text: str, piece_ids: dict[str, int], scores: dict[str, float]
) -> list[tuple[float, int, int]]:
    """Return `(next merge score, first symbol id, last symbol id)` for each step of BPE-encoding the text."""
    symbols, history = list(text), []
    while True:
        merge_scores = [
            scores.get(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        best_score = max(merge_scores, default=-math.inf)
        history.append((best_score, piece_ids[symbols[0]], piece_ids[symbols[-1]]))
        if best_score == -math.inf:
            return history
        i = merge_scores.index(best_score)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


class BpePairChecker:
    """Validates a pair of pieces by replaying their merges and checking whether a cross-boundary merge applies first."""

    def __init__(self, model: PieceModel):
        piece_ids = {
            model.texts[piece_id]: piece_id for piece_id in model.normal.tolist()
        }
        scores = dict(zip(piece_ids, model.scores[model.normal].tolist()))
        histories = [[(-math.inf, -1, -1)] for _ in model.texts]
        for text, piece_id in piece_ids.items():
            histories[piece_id] = _merge_history(text, piece_ids, scores)
        states = zip(*(state for history in histories for state in history))
        self._next_merge, self._first_symbol, self._last_symbol = map(np.array, states)
        self._starts = lengths_to_offsets([len(history) for history in histories])
        self._model = model
        self._key_shifts = GOLDEN_RATIO_64 ** model.lengths.astype(np.uint64)
        self._verdicts = np.empty(0, dtype=np.int64)
        self.reachable = self._first_symbol[self._starts[1:] - 1] == np.arange(
            len(histories)
        )

    def allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `right` may follow its `left`. Both must be normal pieces. Recent results are cached."""
        if not len(self._verdicts):
            self._verdicts = np.full(1 << CACHE_BITS, -1)
        pair_keys = left * len(self.reachable) + right
        slots = (pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - CACHE_BITS)).view(
            np.int64
        )
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        self._verdicts[slots[misses]] = entries[misses] = pair_keys[
            misses
        ] << 1 | self._replay(left[misses], right[misses])
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        model = self._model
        allowed = np.ones(len(left), dtype=bool)
        pair_indices = np.arange(len(left))
        left = self._starts[left]
        right = self._starts[right]
        while len(pair_indices):
            left_symbol = self._last_symbol[left]
            right_symbol = self._first_symbol[right]
            merged_ids = model.probe(
                model.keys[left_symbol] * self._key_shifts[right_symbol]
                + model.keys[right_symbol]
            )
            boundary_score = np.where(
                merged_ids >= 0, model.scores[merged_ids], -np.inf
            )
            left_score = self._next_merge[left]
            right_score = self._next_merge[right]
            # Break score ties in favor of the leftmost merge.
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[pair_indices[crosses_boundary]] = False
            active = ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
        return allowed
