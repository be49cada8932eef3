"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from dataclasses import dataclass

import numpy as np

from daybook.llm.fitting import minimise_with_adam
from daybook.llm.ragged import Ragged

# Weight of the Gaussian prior (L2 penalty) on all parameters, relative to the summed
# log-likelihood.
PRIOR = 1.0


@dataclass(frozen=True)
class ChainCrf:
    """Binary linear-chain CRF. A label sequence scores ``features @ weights`` for each item
    labelled true, plus ``transitions[a, b]`` for each transition from label ``a`` to ``b``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, features: Ragged, labels: np.ndarray, steps: int = 150) -> "ChainCrf":
        """Fit by maximising label likelihood on short sequences. No data gives zero parameters."""
        pair_starts = features.windows(2)
        observed = np.bincount(
            2 * labels[pair_starts] + labels[pair_starts + 1], minlength=4
        ).reshape(2, 2)

        def compute_gradients(
            weights: np.ndarray, transitions: np.ndarray
        ) -> list[np.ndarray]:
            marginals, expected = cls(weights, transitions).expectations(features)
            return [
                features.values.T @ (marginals - labels) + PRIOR * weights,
                expected - observed + PRIOR * transitions,
            ]

        initial_params = [np.zeros(features.values.shape[1]), np.zeros((2, 2))]
        return cls(
            *minimise_with_adam(
                compute_gradients, initial_params, steps if len(labels) else 0, rate=0.3
            )
        )

    def expectations(self, features: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-item marginals P(true) and expected transition counts by forward-backward."""
        odds = np.exp(np.clip(features.values @ self.weights, -50, 50))
        emissions = np.stack([np.ones_like(odds), odds], axis=1)
        exp_transitions = np.exp(self.transitions)
        lengths = features.lengths
        indices_by_step = [
            features.starts[lengths > t] + t for t in range(1, lengths.max())
        ]

        forward = _normalise_rows(emissions)
        backward = np.ones_like(emissions)
        for idx in indices_by_step:
            forward[idx] = _normalise_rows(
                forward[idx - 1] @ exp_transitions * emissions[idx]
            )
        expected = np.zeros((2, 2))
        for idx in reversed(indices_by_step):
            weighted_backward = emissions[idx] * backward[idx]
            prev_backward = weighted_backward @ exp_transitions.T
            normaliser = (forward[idx - 1] * prev_backward).sum(axis=1, keepdims=True)
            expected += (
                (forward[idx - 1] / normaliser).T @ weighted_backward * exp_transitions
            )
            backward[idx - 1] = _normalise_rows(prev_backward)
        return _normalise_rows(forward * backward)[:, 1], expected

    def decode(self, features: Ragged) -> np.ndarray:
        """Return each sequence's most likely labels by Viterbi decoding. Ties resolve to false."""
        scores = Ragged(features.values @ self.weights, features.bounds)
        return np.array(
            [label for row in scores for label in self._best_path(row.tolist())], bool
        )

    def _best_path(self, emission_scores: list[float]) -> list[bool]:
        if not emission_scores:
            return []
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions.tolist()
        )
        best_false = 0.0
        best_true = emission_scores[0]
        backpointers = []
        for emission_score in emission_scores[1:]:
            false_scores = best_false + false_to_false, best_true + true_to_false
            true_scores = best_false + false_to_true, best_true + true_to_true
            backpointers.append(
                (false_scores[1] > false_scores[0], true_scores[1] > true_scores[0])
            )
            best_false = max(false_scores)
            best_true = max(true_scores) + emission_score
        path = [best_true > best_false]
        for prev_labels in reversed(backpointers):
            path.append(prev_labels[path[-1]])
        return path[::-1]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
