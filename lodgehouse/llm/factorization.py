"""A factorization machine for binary classification (Rendle, "Factorization Machines", 2010).

The log-odds of a set of terms are a bias, plus a weight for each term, plus the dot product of two
factor vectors for each pair of terms. The sum of pairwise interactions is divided by the square
root of the number of terms, so that it does not dominate in long texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lodgehouse.llm.arrays import offsets_to_row_indices, take_rows
from lodgehouse.llm.logistic import sigmoid

_BATCH_ROWS = 256


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model: ``weights`` (one per term, then the bias) and ``factors`` (a row per term)."""

    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of distinct term indices."""
        return self.evaluate(terms, offsets)[0]

    def evaluate(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each row's probability, interaction scale, and per-factor sums."""
        row_indices = offsets_to_row_indices(offsets)
        lengths = np.diff(offsets)

        def sum_by_row(values: np.ndarray) -> np.ndarray:
            return np.bincount(row_indices, values[terms], len(lengths))

        factor_sums = list(map(sum_by_row, self.factors.T))
        scale = 1 / np.sqrt(np.maximum(lengths, 1))
        interactions = (
            sum(x**2 for x in factor_sums) - sum_by_row((self.factors**2).sum(axis=1))
        ) / 2
        return (
            sigmoid(self.weights[-1] + sum_by_row(self.weights) + scale * interactions),
            scale,
            *factor_sums,
        )


def fit_factorization_machine(
    terms: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    prior_std: np.ndarray,
    rank: int = 8,
    steps: int = 600,
    factor_penalty: float = 2.0,
) -> FactorizationMachine:
    """Minimise the regularised logistic loss with Adam, using a fixed seed.

    ``prior_std`` is the standard deviation of the normal prior on each term's weight.
    """
    rng = np.random.default_rng(0)
    n_rows = len(labels)
    n_terms = len(prior_std)
    weights = np.zeros(n_terms + 1, np.float32)
    weights[-1] = np.log((labels.sum() + 0.5) / (n_rows - labels.sum() + 0.5))
    factors = rng.normal(0, 0.02, (n_terms, rank)).astype(np.float32)
    penalty = np.append(1 / prior_std**2, 0)
    step_scale = np.append(np.minimum(prior_std, 1), 1)
    model = FactorizationMachine(weights, factors)
    weight_optimizer = _Adam()
    factor_optimizer = _Adam()

    for step in range(steps if n_terms else 0):
        batch = rng.choice(n_rows, min(n_rows, _BATCH_ROWS), replace=False)
        batch_terms, batch_offsets = take_rows(terms, offsets, batch)
        batch_terms = batch_terms.astype(np.int64)
        row_indices = offsets_to_row_indices(batch_offsets)
        predicted, interaction_scale, *factor_sums = model.evaluate(
            batch_terms, batch_offsets
        )

        error = (predicted - labels[batch]) / len(batch)
        scaled_error = error * interaction_scale
        weight_grad = np.append(
            np.bincount(batch_terms, error[row_indices], n_terms), error.sum()
        )
        factor_grad = (
            -factors
            * np.bincount(batch_terms, scaled_error[row_indices], n_terms)[:, None]
        )
        for grad, factor_sum in zip(factor_grad.T, factor_sums, strict=True):
            grad += np.bincount(
                batch_terms, (scaled_error * factor_sum)[row_indices], n_terms
            )

        lr_decay = 1 - step / steps
        weights -= (
            0.1
            * lr_decay
            * step_scale
            * weight_optimizer(weight_grad + penalty * weights / n_rows)
        )
        factors -= (
            0.02
            * lr_decay
            * factor_optimizer(factor_grad + factor_penalty * factors / n_rows)
        )
    return model


class _Adam:
    """Adam optimizer that normalises each gradient to an update of roughly unit size."""

    def __init__(self):
        self.mean = self.square = self.calls = 0

    def __call__(self, grad: np.ndarray) -> np.ndarray:
        self.calls += 1
        self.mean = 0.9 * self.mean + 0.1 * grad
        self.square = 0.99 * self.square + 0.01 * grad**2
        rms = np.sqrt(self.square / (1 - 0.99**self.calls)) + 1e-8
        return self.mean / (1 - 0.9**self.calls) / rms
