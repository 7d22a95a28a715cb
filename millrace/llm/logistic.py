"""Logistic regression for small tables of features."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 50) -> np.ndarray:
    """Intercept and weights that minimise the mean log loss plus ``penalty`` times their squares.

    Newton's method; the intercept is not penalised.  With one class only, the
    intercept says so and the weights are zero.
    """
    design = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(design.shape[1])
    if not len(y) or y.min() == y.max():
        weights[0] = -6.0 if not len(y) or not y[0] else 6.0
        return weights
    ridge = np.diag([1e-9] + [penalty] * x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - y) / len(y) + ridge @ weights
        curve = (design.T * (p * (1 - p))) @ design / len(y) + ridge + 1e-9 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5.0 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights
