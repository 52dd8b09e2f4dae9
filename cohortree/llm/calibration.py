"""Turning raw measures of texts into probabilities."""

from __future__ import annotations

import numpy as np


def fit_curve(x: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Slopes and, last, offset of a logistic regression with a weak penalty, by Newton steps."""
    design = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = probabilities(x, weights)
        slope = design.T @ (positive - p) - 0.1 * weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(len(weights)), slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def probabilities(x: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ curve[:-1] + curve[-1], -40, 40)))
