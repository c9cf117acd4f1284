"""Minimize a smooth convex loss over non-negative weights in few passes over the data.

Implements projected quasi-Newton (Schmidt et al., 2009). Each pass runs a Spark job, so each step
first finds the constrained minimum of an L-BFGS approximation of the loss, which needs no job.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

MEMORY = 30
MODEL_STEPS = 60
MAX_PASSES = 500
# Armijo condition: accept a step if it achieves this fraction of the decrease its slope predicts.
SUFFICIENT_DECREASE = 1e-4


class Loss(NamedTuple):
    """A loss evaluation: its value, its gradient, and a positive curvature for each weight."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def minimize(
    loss_fn: Callable[[np.ndarray], Loss], n_weights: int, tolerance: float
) -> tuple[np.ndarray, int]:
    """Return the weights and pass count once the predicted relative decrease is <= `tolerance`."""
    weights = np.zeros(n_weights)
    history = deque(maxlen=MEMORY)
    loss = loss_fn(weights)
    step = _solve_quadratic_model(weights, loss, history)
    for n_passes in range(1, MAX_PASSES):
        slope = loss.gradient @ step
        if -slope <= tolerance * loss.value:
            return weights, n_passes
        trial_loss = loss_fn(weights + step)
        if trial_loss.value > loss.value + SUFFICIENT_DECREASE * slope:
            step = step / 4
            continue
        history.append((step, trial_loss.gradient - loss.gradient))
        weights, loss = weights + step, trial_loss
        step = _solve_quadratic_model(weights, loss, history)
    raise ArithmeticError(f"the loss has not settled within {MAX_PASSES} passes")


def _solve_quadratic_model(
    weights: np.ndarray, loss: Loss, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Minimize the model by accelerated projected gradient descent, preconditioned by curvature."""
    scale = np.sqrt(loss.curvature)
    pairs = [
        (step * scale, grad_diff / scale)
        for step, grad_diff in history
        if step @ grad_diff > 0
    ]
    identity_scale, factors, signs = _approximate_hessian(pairs, len(weights))
    positive_factors = factors[signs > 0]
    lipschitz_bound = identity_scale + np.linalg.eigvalsh(
        positive_factors @ positive_factors.T
    ).max(initial=0)
    gradient = loss.gradient / scale
    lower_bound = -weights * scale
    step = lookahead = np.zeros(len(weights))
    for iteration in range(MODEL_STEPS):
        model_gradient = (
            gradient
            + identity_scale * lookahead
            + (signs * (factors @ lookahead)) @ factors
        )
        next_step = np.maximum(
            lookahead - model_gradient / lipschitz_bound, lower_bound
        )
        step, lookahead = next_step, next_step + iteration / (iteration + 3) * (
            next_step - step
        )
    return np.maximum(step / scale, -weights)


def _approximate_hessian(
    pairs: Sequence[tuple[np.ndarray, np.ndarray]], size: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the BFGS matrix as a scaled identity plus signed outer products of factors."""
    identity_scale = (
        np.divide(*(pairs[-1][1] @ vector for vector in reversed(pairs[-1])))
        if pairs
        else 1.0
    )
    factors = np.zeros((2 * len(pairs), size))
    signs = np.tile([1.0, -1.0], len(pairs))
    for row, (step, grad_diff) in zip(range(0, len(factors), 2), pairs):
        predicted_diff = (
            identity_scale * step
            + (signs[:row] * (factors[:row] @ step)) @ factors[:row]
        )
        factors[row : row + 2] = [
            vector / np.sqrt(vector @ step) for vector in (grad_diff, predicted_diff)
        ]
    return identity_scale, factors, signs
