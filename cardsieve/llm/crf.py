"""A linear-chain conditional random field with two labels, 0 and 1.

A label sequence scores ``features @ emission`` at each position labelled 1, plus ``transition[a, b]`` for each
transition from label a to label b. Its probability is proportional to the exponential of that score.
"""

import numpy as np

from cardsieve.llm.adam import Weights, minimize

UNKNOWN = -1

# For training, sequences are concatenated and split into this many vector lanes, which are processed in parallel.
_LANES = 256


def viterbi(emissions: list[float], transition: list[list[float]]) -> list[bool]:
    """Return the highest-scoring label sequence, given the emission scores for label 1. Ties resolve to label 0."""
    if not emissions:
        return []
    (trans_00, trans_01), (trans_10, trans_11) = transition
    best_0 = 0.0
    best_1 = emissions[0]
    backpointers = []
    for emission in emissions[1:]:
        to_0 = (best_0 + trans_00, best_1 + trans_10)
        to_1 = (best_0 + trans_01, best_1 + trans_11)
        backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
        best_0, best_1 = max(to_0), max(to_1) + emission
    labels = [best_1 > best_0]
    for prev_labels in reversed(backpointers):
        labels.append(prev_labels[labels[-1]])
    return labels[::-1]


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    prior: Weights,
    strength: float,
    steps: int = 40,
) -> Weights:
    """Fit maximum a posteriori weights to `labels`, using a Gaussian prior with mean `prior` and precision `strength`.

    Sequence `i` spans the rows from ``bounds[i]`` to ``bounds[i + 1]``. `UNKNOWN` labels are marginalised out.
    """
    if not len(labels):
        return prior
    batch = SequenceBatch(features, bounds)

    def compute_gradient(weights: Weights, _: int) -> Weights:
        unclamped = batch.expected(weights, np.full_like(labels, UNKNOWN))
        clamped = batch.expected(weights, labels)
        return {
            name: unclamped[name]
            - clamped[name]
            + strength * (weights[name] - prior[name])
            for name in weights
        }

    return minimize(prior, compute_gradient, steps, rate=0.25)


class SequenceBatch:
    """Sequences of feature rows, arranged for the forward-backward algorithm."""

    def __init__(self, features: np.ndarray, bounds: np.ndarray):
        self._features = features
        lane_bounds = np.unique(
            bounds[np.searchsorted(bounds, np.linspace(0, bounds[-1], _LANES + 1))]
        )
        rows = lane_bounds[:-1] + np.arange(np.diff(lane_bounds).max())[:, None]
        self._used = rows < lane_bounds[1:]
        self._rows = np.where(self._used, rows, 0)
        self._continues = (self._used & ~np.isin(rows, bounds))[..., None]

    def expected(self, weights: Weights, labels: np.ndarray) -> Weights:
        """Return the expected feature and transition counts over the label sequences consistent with `labels`."""
        odds = np.exp((self._features @ weights["emission"]).clip(-50, 50))
        potentials = np.column_stack([labels != 1, odds * (labels != 0)])[self._rows]
        exp_transition = np.exp(weights["transition"])

        forward = potentials / potentials.sum(-1, keepdims=True)
        backward = np.ones_like(potentials)
        for t in range(1, len(potentials)):
            alpha = (
                np.where(self._continues[t], forward[t - 1] @ exp_transition, 1)
                * potentials[t]
            )
            forward[t] = alpha / alpha.sum(-1, keepdims=True)
        for t in range(len(potentials) - 1, 0, -1):
            beta = np.where(
                self._continues[t], (potentials[t] * backward[t]) @ exp_transition.T, 1
            )
            backward[t - 1] = beta / beta.sum(-1, keepdims=True)

        unary = (forward * backward)[self._used]
        has_edge = self._continues[1:, :, 0]
        pairwise = (
            forward[:-1][has_edge][:, :, None]
            * exp_transition
            * (potentials * backward)[1:][has_edge][:, None, :]
        )
        return {
            "emission": (unary[:, 1] / unary.sum(1))
            @ self._features[self._rows[self._used]],
            "transition": (pairwise / pairwise.sum((1, 2), keepdims=True)).sum(0),
        }
