"""Minimisation of a smooth convex function subject to lower bounds, for models fitted on a bounded sample."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

log = logging.getLogger(__name__)

LBFGS_HISTORY_SIZE = 10
MAX_STEPS = 1000


def _lbfgs_direction(
    grad: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion (Nocedal, 1980).

    ``history`` holds recent ``(s, y)`` pairs: the change in position and the corresponding change in gradient.
    """
    valid_pairs = [(s, y) for s, y in history if s @ y > 1e-12]
    direction, alphas = grad.copy(), []
    for s, y in reversed(valid_pairs):
        alphas.append(s @ direction / (s @ y))
        direction -= alphas[-1] * y
    for s, y in valid_pairs[-1:]:
        direction *= s @ y / (y @ y)
    for s, y in valid_pairs:
        direction += (alphas.pop() - y @ direction / (s @ y)) * s
    return direction


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    floor: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run projected L-BFGS from zero until every component of the projected gradient is within ``tolerance``.

    ``loss`` returns the objective value and its gradient, and ``floor`` holds the lower bounds.
    """
    point = np.zeros(len(floor))
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    value, grad = loss(point)
    for _ in range(MAX_STEPS):
        free_mask = (point > floor) | (grad < 0)
        if np.abs(grad * free_mask).max() < tolerance:
            return point
        step = _lbfgs_direction(
            grad * free_mask, [(s * free_mask, y * free_mask) for s, y in history]
        )
        while True:
            trial = np.maximum(point - step, floor)
            trial_value, trial_grad = loss(trial)
            if trial_value <= value + 1e-4 * grad @ (trial - point):
                break
            step /= 2
        history.append((trial - point, trial_grad - grad))
        point = trial
        value = trial_value
        grad = trial_grad
    log.warning("The weights were still moving after %d steps", MAX_STEPS)
    return point
