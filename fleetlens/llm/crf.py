"""A linear-chain conditional random field (CRF) with two labels and named binary features."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from fleetlens.llm.arrays import parent_indices, local_indices
from fleetlens.llm.viterbi import PackedSequences, viterbi

# The active feature names for each element of a sequence.
Features = Sequence[Sequence[str]]


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF: `weights` score the True label, and `moves[a, b]` the transition from a to b."""

    weights: dict[str, float]
    moves: np.ndarray

    def decode(self, sequences: Sequence[Features]) -> np.ndarray:
        """Return the concatenated Viterbi labels of all sequences, ignoring unknown features."""
        lengths = np.array([len(sequence) for sequence in sequences], np.int64)
        scores = np.zeros((2, lengths.sum()))
        get_weight = self.weights.get
        scores[1] = [
            sum(filter(None, map(get_weight, names))) for names in chain(*sequences)
        ]
        return viterbi(scores, lengths, self.moves) == 1


def fit_crf(
    sequences: Sequence[Features],
    labels: Sequence[Sequence[bool]],
    l2: float = 1.0,
    iterations: int = 200,
) -> LinearChainCRF:
    """Fit a CRF by maximizing L2-regularized conditional log-likelihood with full-batch Adam."""
    elements = list(chain(*sequences))
    feature_index = {name: i for i, name in enumerate(sorted(set(chain(*elements))))}
    feature_ids = np.array([feature_index[name] for name in chain(*elements)], np.int64)
    element_ids = parent_indices(np.array([len(names) for names in elements], np.int64))
    lengths = np.array([len(sequence) for sequence in sequences], np.int64)
    packed = PackedSequences(lengths)
    y_true = np.array(list(chain(*labels)), np.int64)
    successors = np.flatnonzero(local_indices(lengths))
    observed_transitions = np.bincount(
        2 * y_true[successors - 1] + y_true[successors], minlength=4
    )

    params, momentum, variance = np.zeros((3, len(feature_index) + 4))
    for step in range(1, iterations + 1):
        scores = np.zeros((2, len(elements)))
        scores[1] = np.bincount(element_ids, params[feature_ids], len(elements))
        marginals, expected_transitions = compute_marginals(
            scores, packed, params[-4:].reshape(2, 2)
        )
        feature_gradient = np.bincount(
            feature_ids, (y_true - marginals)[element_ids], len(feature_index)
        )
        gradient = (
            np.append(
                feature_gradient, observed_transitions - expected_transitions.ravel()
            )
            - l2 * params
        )
        momentum += 0.1 * (gradient - momentum)
        variance += (gradient**2 - variance) / min(step, 20)
        params += 0.3 * (1 - step / iterations) * momentum / (np.sqrt(variance) + 1e-9)
    return LinearChainCRF(
        dict(zip(feature_index, params.tolist())), params[-4:].reshape(2, 2)
    )


def compute_marginals(
    scores: np.ndarray, packed: PackedSequences, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get each element's P(True) and the expected transition counts."""
    forward = packed.arrange(np.exp(scores - scores.max(axis=0)))
    factors = np.exp(transitions)
    for step, next_step in packed.steps():
        forward[:, next_step] *= factors.T @ (
            forward[:, step] / forward[:, step].sum(axis=0)
        )
    forward /= forward.sum(axis=0)
    marginals = forward.copy()
    expected_transitions = np.zeros((2, 2))
    for step, next_step in packed.steps(-1):
        ratio = marginals[:, next_step] / (factors.T @ forward[:, step])
        marginals[:, step] *= factors @ ratio
        expected_transitions += factors * (forward[:, step] @ ratio.T)
    return marginals[1, packed.slots], expected_transitions
