"""Logistic regression on a feature matrix that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of the log-odds."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        return features @ self.weights + self.bias


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weight: np.ndarray | float = 1.0,
    penalty: np.ndarray | float = 1.0,
) -> LogisticModel:
    """Fit by Newton's method, weighting rows by ``sample_weight``. ``targets`` lie in [0, 1].

    ``penalty`` is the L2 penalty on each model weight. For empty input, all log-odds are 0.
    """
    feature_means = (
        features.mean(axis=0) if len(features) else np.zeros(features.shape[1])
    )
    design = np.hstack(
        [features - feature_means, np.ones((len(features), 1))], dtype=np.float32
    )
    ridge = np.append(np.broadcast_to(penalty, features.shape[1]), 0.01)

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights.astype(np.float32)
        log_loss = sample_weight * (np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss.sum() + ridge @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = sigmoid(design @ weights.astype(np.float32))
        grad = (sample_weight * (probs - targets)).astype(
            np.float32
        ) @ design + ridge * weights
        curvature = sample_weight * probs * (1 - probs) + 1e-9
        scaled_design = design * np.sqrt(curvature, dtype=np.float32)[:, None]
        step = np.linalg.solve(scaled_design.T @ scaled_design + np.diag(ridge), grad)
        if grad @ step < 1e-3:
            break
        current_loss = loss(weights)
        weights -= next(
            (
                step / 2**n
                for n in range(20)
                if loss(weights - step / 2**n) < current_loss
            ),
            0,
        )
    return LogisticModel(
        weights[:-1], float(weights[-1] - feature_means @ weights[:-1])
    )


def calibrate(scores: np.ndarray, labels: np.ndarray) -> LogisticModel:
    """Fit Platt scaling from columns of held-out ``scores`` to log-odds, with label smoothing."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    return fit_logistic(
        scores,
        np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        ),
    )
