"""Calibrate raw scores into probabilities with logistic regression."""

from typing import NamedTuple

import numpy as np

_L2_PENALTY = 0.1
_NEWTON_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class LogisticModel(NamedTuple):
    """A logistic regression model over a few features, with its training `loss`."""

    intercept: float
    slopes: np.ndarray
    loss: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + features @ self.slopes)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray | int = 1
) -> LogisticModel:
    """Fit a logistic regression, where `sample_weights` is the number of observations that each row represents.

    L2 regularization keeps the coefficients finite, and zero for empty input.
    """
    design_matrix = np.column_stack([np.ones(len(features)), features])

    def compute_loss(coefs: np.ndarray) -> float:
        return (
            sample_weights * np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ coefs))
        ).sum() + _L2_PENALTY / 2 * coefs @ coefs

    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ coefs)
        hessian = design_matrix.T * (
            sample_weights * probs * (1 - probs)
        ) @ design_matrix + _L2_PENALTY * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (sample_weights * (probs - labels)) + _L2_PENALTY * coefs,
        )
        while compute_loss(coefs - step) > compute_loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-8:
            break
    return LogisticModel(coefs[0], coefs[1:], compute_loss(coefs))
