"""Tests for the quasi-Newton solver used by the toxicity classifier."""

from __future__ import annotations

import numpy as np
import pytest

from stargauge.llm import quasi_newton
from stargauge.llm.quasi_newton import Loss, minimize

MATRIX = np.random.default_rng(0).random((80, 30))
TARGETS = MATRIX @ np.random.default_rng(1).normal(0.5, 1, 30)


def squared_error(weights: np.ndarray) -> Loss:
    residuals = MATRIX @ weights - TARGETS
    return Loss(residuals @ residuals / 2, residuals @ MATRIX, np.ones(len(weights)))


def test_solution_is_optimal_under_non_negativity_constraint():
    weights, n_passes = minimize(squared_error, 30, 1e-12)
    gradient = squared_error(weights).gradient
    is_free = weights > 1e-9
    assert weights.min() == 0 and 5 < is_free.sum() < 30 and n_passes < 100
    assert (
        gradient[is_free] == pytest.approx(0, abs=1e-3)
        and (gradient[~is_free] > 0).all()
    )


def test_raises_when_loss_does_not_converge(monkeypatch):
    monkeypatch.setattr(quasi_newton, "MAX_PASSES", 3)
    with pytest.raises(ArithmeticError):
        minimize(squared_error, 30, 1e-12)
