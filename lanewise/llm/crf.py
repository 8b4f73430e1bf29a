"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), batched over many chains.

Chains are concatenated. `scores[i, y]` is the emission score for label `y` at position `i`, and
`transitions[x, y]` is the score of `y` following `x`.
"""

import numpy as np

from lanewise.llm.arrays import lengths_to_offsets


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones(matrix.shape[1], matrix.dtype))[:, None]


def potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate scores into potentials, scaled so that the maximum of each row is 1."""
    return np.exp(scores - scores.max(axis=1, keepdims=True))


class Posterior:
    """Forward-backward inference, given the `potentials` of all positions and the chain offsets.

    Positions are packed in time-major order, longest chains first, so that one time step across all chains is
    a product of two contiguous blocks.
    """

    def __init__(
        self, factors: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
    ):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        step_offsets = lengths_to_offsets(batch_sizes)
        self._positions = (
            offsets[longest_first][np.arange(len(factors)) - step_offsets[steps]]
            + steps
        )
        self._links = [
            (slice(prev, prev + count), slice(curr, curr + count))
            for prev, curr, count in zip(
                step_offsets.tolist(),
                step_offsets[1:].tolist(),
                batch_sizes[1:].tolist(),
            )
        ]

        self._moves, self._factors = (
            np.exp(transitions).astype(factors.dtype),
            factors[self._positions],
        )
        self._forward = self._factors.copy()
        self._backward = np.ones_like(factors)
        for prev, curr in self._links:
            self._forward[curr] = _normalize_rows(
                (self._forward[prev] @ self._moves) * self._factors[curr]
            )
        for prev, curr in reversed(self._links):
            self._backward[prev] = _normalize_rows(
                (self._backward[curr] * self._factors[curr]) @ self._moves.T
            )

    def labels(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        marginals = np.empty_like(self._forward)
        marginals[self._positions] = _normalize_rows(self._forward * self._backward)
        return marginals

    def transition_counts(self) -> np.ndarray:
        """Return the expected number of transitions between each pair of labels."""
        counts = np.zeros(self._moves.shape)
        for prev, curr in self._links:
            left = self._forward[prev]
            right = self._factors[curr] * self._backward[curr]
            counts += (
                left / ((left @ self._moves) * right).sum(axis=1, keepdims=True)
            ).T @ right
        return counts * self._moves
