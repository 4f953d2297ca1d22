"""Platt scaling: convert a classifier's raw scores into probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50
_L2_PENALTY = 1e-3


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class Calibration:
    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)

    def sql(self, score: str) -> str:
        return f"1 / (1 + exp(-({self.slope!r}D * ({score}) + {self.intercept!r}D)))"


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
) -> Calibration:
    """Fit a logistic curve. Label smoothing keeps the coefficients finite on separable classes."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (probs - targets)) + _L2_PENALTY * coefs
        hessian = design.T * (
            weights * probs * (1 - probs)
        ) @ design + _L2_PENALTY * np.eye(2)
        coefs -= np.linalg.solve(hessian, gradient)
    return Calibration(*coefs.tolist())
