"""Numerical optimization for fitting small convex models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 20
_TOLERANCE = 1e-9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_weights: np.ndarray,
    max_iterations: int = 100,
) -> np.ndarray:
    """Minimize ``loss`` using L-BFGS with a backtracking line search.

    ``loss`` must return its value and gradient.
    """
    weights = initial_weights
    history = deque(maxlen=_HISTORY_SIZE)
    value, gradient = loss(weights)
    for _ in range(max_iterations):
        step = -_precondition(gradient, history)
        while (trial := loss(weights + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        loss_decrease = value - trial[0]
        gradient_delta = trial[1] - gradient
        weights, (value, gradient) = weights + step, trial
        if loss_decrease <= _TOLERANCE * max(abs(value), 1):
            break
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
    return weights


def _precondition(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
