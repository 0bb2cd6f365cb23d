"""Logistic regression on a few features, for calibrating raw scores into probabilities."""

import numpy as np

_TOLERANCE = 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Prepend an intercept column of ones to the features."""
    return np.column_stack([np.ones(len(features)), features])


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray | float = 1,
    l2_penalty: float = 1,
) -> np.ndarray:
    """Return the coefficients that minimise the weighted log loss plus an L2 (ridge) penalty.

    Uses Newton's method with backtracking line search, stopping once the step is within tolerance.
    """

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        log_losses = np.logaddexp(0, logits) - targets * logits
        return np.sum(weights * log_losses) + l2_penalty * candidate @ candidate / 2

    coefficients = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probs - targets)) + l2_penalty * coefficients
        )
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(
            hessian + l2_penalty * np.eye(len(coefficients)), gradient
        )
        while np.abs(step).max() > _TOLERANCE and loss(coefficients - step) >= loss(
            coefficients
        ):
            step /= 2
        if not np.abs(step).max() > _TOLERANCE:
            return coefficients
        coefficients -= step
