"""Numerical helpers for fitting small models on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize a smooth convex loss with L-BFGS until the relative improvement is at most ``tolerance``.

    ``objective`` must return the loss and its gradient.
    """
    x, (loss, gradient) = x0, objective(x0)
    history = deque(maxlen=10)
    while gradient.any():
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if not improvement > tolerance * max(abs(loss), 1):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent (step, gradient difference) pairs."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - (grad_diff @ direction) / (step @ grad_diff))
    return direction
