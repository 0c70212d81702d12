"""A linear-chain conditional random field (CRF) with binary labels."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 80
_LEARNING_RATE = 1.4
_REGULARIZATION_STRENGTH = 1.0

Chain = Sequence[tuple[Collection[str], bool]]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with feature weights for the True label and a 2x2 matrix of transition scores."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, chains: Sequence[Chain]) -> "ChainCrf":
        """Maximize the L2-regularized likelihood of ``(features, label)`` chains using RMSProp."""
        items = [item for chain in chains for item in chain]
        feature_names = sorted({name for features, _ in items for name in features})
        name_to_index = {name: index for index, name in enumerate(feature_names)}
        feature_indices = np.array(
            [name_to_index[name] for features, _ in items for name in features], int
        )
        item_indices = np.repeat(
            np.arange(len(items)), [len(features) for features, _ in items]
        )
        labels = np.array([label for _, label in items], int)
        positions = np.array(
            [position for chain in chains for position in range(len(chain))], int
        )
        non_initial = np.flatnonzero(positions)
        observed_transitions = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )
        timesteps = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]

        parameters = np.zeros(4 + len(feature_names))
        squared_gradients = 1e-8
        # Decay the learning rate, since a constant rate would oscillate around the optimum.
        for learning_rate in np.linspace(
            _LEARNING_RATE, 0, _TRAINING_STEPS, endpoint=False
        ):
            scores = np.bincount(
                item_indices, parameters[4:][feature_indices], len(items)
            )
            marginals, expected_transitions = forward_backward(
                scores, parameters[:4].reshape(2, 2), timesteps
            )
            weight_gradient = np.bincount(
                feature_indices, (marginals - labels)[item_indices], len(feature_names)
            )
            gradient = (
                np.concatenate(
                    [
                        expected_transitions.ravel() - observed_transitions,
                        weight_gradient,
                    ]
                )
                + _REGULARIZATION_STRENGTH * parameters
            )
            squared_gradients = 0.9 * squared_gradients + gradient**2
            parameters -= learning_rate * gradient / np.sqrt(squared_gradients)
        return cls(
            dict(zip(feature_names, parameters[4:].tolist())),
            parameters[:4].reshape(2, 2).tolist(),
        )

    def score(self, features: Collection[str]) -> float:
        """Return the emission score for the True label, ignoring unknown features."""
        return math.fsum(self.weights.get(name, 0.0) for name in features)

    def best_labels(self, scores: Sequence[float]) -> list[bool]:
        """Decode the most likely labels from emission scores using the Viterbi algorithm."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions
        )
        if not scores:
            return []
        false_score = 0.0
        true_score = scores[0]
        backpointers = []
        for score in scores[1:]:
            to_false = (false_score + false_to_false, true_score + true_to_false)
            to_true = (false_score + false_to_true, true_score + true_to_true)
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            false_score = max(to_false)
            true_score = max(to_true) + score
        labels = [true_score > false_score]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, timesteps: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each item's marginal probability of True and the expected transition counts.

    The chains are concatenated in ``scores``. ``timesteps`` holds the indices of the second item of
    each chain, then the third, and so on, so that each step is vectorized across all chains.
    Forward and backward messages are stored as log odds of True.
    """
    (false_to_false, false_to_true), (true_to_false, true_to_true) = transitions
    forward = scores.astype(float)
    backward = np.zeros(len(scores))
    for indices in timesteps:
        alpha = forward[indices - 1]
        forward[indices] += np.logaddexp(false_to_true, alpha + true_to_true)
        forward[indices] -= np.logaddexp(false_to_false, alpha + true_to_false)
    for indices in reversed(timesteps):
        beta = backward[indices] + scores[indices]
        backward[indices - 1] += np.logaddexp(true_to_false, beta + true_to_true)
        backward[indices - 1] -= np.logaddexp(false_to_false, beta + false_to_true)

    non_initial = np.concatenate([np.empty(0, int), *timesteps])
    alpha = forward[non_initial - 1]
    beta = backward[non_initial] + scores[non_initial]
    pair_scores = np.stack([0 * beta, beta, alpha, alpha + beta]) + transitions.reshape(
        4, 1
    )
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    marginals = (1 + np.tanh((forward + backward) / 2)) / 2
    return marginals, (pair_scores / pair_scores.sum(axis=0)).sum(axis=1).reshape(2, 2)
