"""Logistic regression on a small, dense feature matrix."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    penalty: float = 1.0,
) -> np.ndarray:
    """Fit logistic regression coefficients by Newton's method. ``targets`` may be soft labels.

    The L2 ``penalty`` shrinks the coefficients towards ``prior``, so empty input returns ``prior``.
    """

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + penalty / 2 * np.sum((coefficients - prior) ** 2)

    coefficients = np.array(prior, float)
    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (sample_weights * (predicted - targets)) + penalty * (
            coefficients - prior
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(prior)), gradient)
        current_loss = compute_loss(coefficients)
        while (
            compute_loss(coefficients - step) > current_loss
            and np.abs(step).max() >= 1e-9
        ):
            step /= 2
        if np.abs(step).max() < 1e-9:
            break
        coefficients -= step
    return coefficients
