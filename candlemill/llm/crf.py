"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

Sequences are concatenated into one array. With only the labels 0 and 1, each forward or backward
message is a scalar: the log odds of label 1.
"""

from dataclasses import dataclass

import numpy as np

from candlemill.llm.arrays import offsets
from candlemill.llm.optimize import minimize, sigmoid


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    The emission score of label 1 is ``features @ weights + bias``, and the transition score from
    label ``a`` to label ``b`` is ``transitions[a, b]``.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its full sequence."""
        emissions = np.einsum("ij,j->i", features, self.weights) + self.bias
        forward, backward, _ = _forward_backward(emissions, self.transitions, lengths)
        return sigmoid(forward + backward - emissions)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float = 1e-3
) -> ChainCrf:
    """Fit a CRF by maximizing the L2-regularized mean conditional log likelihood.

    Empty input produces a model with all-zero parameters.
    """
    n_samples, n_features = features.shape
    if not n_samples:
        return ChainCrf(np.zeros(n_features), 0.0, np.zeros((2, 2)))
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 0.05
    inputs = np.column_stack([(features - mean) / scale, np.ones(n_samples)])
    non_start_idx = np.setdiff1d(np.arange(n_samples), offsets(lengths))
    transition_counts = np.bincount(
        2 * labels[non_start_idx - 1] + labels[non_start_idx], minlength=4
    )
    observed = np.concatenate([labels @ inputs, transition_counts])

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = inputs @ parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        forward, backward, log_partition = _forward_backward(
            emissions, transitions, lengths
        )
        alpha = forward[non_start_idx - 1]
        beta = backward[non_start_idx]
        joint = np.stack([0 * beta, beta, alpha, alpha + beta]) + parameters[-4:, None]
        joint = np.exp(joint - joint.max(axis=0))
        marginals = sigmoid(forward + backward - emissions)
        expected = np.concatenate(
            [marginals @ inputs, (joint / joint.sum(axis=0)).sum(axis=1)]
        )
        mean_nll = (log_partition - observed @ parameters) / n_samples
        gradient = (expected - observed) / n_samples
        return (
            mean_nll + penalty / 2 * parameters @ parameters,
            gradient + penalty * parameters,
        )

    fitted = minimize(loss, np.zeros(len(observed)))
    weights = fitted[:n_features] / scale
    return ChainCrf(
        weights, float(fitted[n_features] - weights @ mean), fitted[-4:].reshape(2, 2)
    )


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the forward messages, the backward messages and the total log partition.

    Both messages include the emission score at their own position.
    """
    forward, log_partition = _forward_pass(emissions, transitions, lengths)
    backward, _ = _forward_pass(emissions[::-1], transitions.T, lengths[::-1])
    return forward, backward[::-1], log_partition


def _forward_pass(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run the forward algorithm on all sequences together, one position at a time."""
    bounds = offsets(lengths[lengths > 0])
    log_odds, log_partition = emissions.copy(), 0.0
    positions, ends = bounds[:-1] + 1, bounds[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        messages = np.logaddexp(
            transitions[0], log_odds[positions - 1, None] + transitions[1]
        )
        log_odds[positions] += messages[:, 1] - messages[:, 0]
        log_partition += messages[:, 0].sum()
        positions += 1
    return log_odds, log_partition + np.logaddexp(0, log_odds[bounds[1:] - 1]).sum()
