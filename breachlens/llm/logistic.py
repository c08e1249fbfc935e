"""In-memory logistic regression for converting an operator's features into probabilities."""

from typing import NamedTuple

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-9


class LogisticFit(NamedTuple):
    """Fitted log-odds coefficients and their regularized log loss."""

    coefficients: np.ndarray
    loss: float


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> LogisticFit:
    """Minimize the weighted log loss plus a ridge penalty. Targets may lie between 0 and 1."""

    def evaluate(coefficients: np.ndarray) -> LogisticFit:
        log_odds = features @ coefficients
        loss = weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return LogisticFit(
            coefficients, loss + penalty / 2 * coefficients @ coefficients
        )

    fit = evaluate(np.zeros(features.shape[1]))
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ fit.coefficients)
        gradient = (
            features.T @ (weights * (predicted - targets)) + penalty * fit.coefficients
        )
        hessian = features.T * (weights * predicted * (1 - predicted)) @ features
        step = np.linalg.lstsq(hessian + penalty * np.eye(len(gradient)), gradient)[0]
        while (candidate := evaluate(fit.coefficients - step)).loss > fit.loss:
            step /= 2
        fit = candidate
        if np.abs(step).max(initial=0) < _TOLERANCE:
            break
    return fit


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))
