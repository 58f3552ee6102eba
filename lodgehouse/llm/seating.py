"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating only through the number of tables ``t`` that serve each dish to its
``c`` customers. With discount ``d``, strength ``s`` and ``T`` tables in total, their posterior is
proportional to ``(s + d)(s + 2d)...(s + (T - 1)d)`` times, for each dish, ``S(c, t) * p ** t``.
Here ``p`` is the dish's parent probability, and the generalised Stirling number ``S`` sums over
seating arrangements (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006).

The first product is a Gamma integral. Given the auxiliary variable ``g ~ Gamma(s / d + T)``, dishes
are independent with ``P(t) ~ S(c, t) * (d * g * p) ** t``. Each Gibbs sweep therefore samples ``g``
per restaurant, then samples each dish's table count in one step, at a cost that does not grow with
the customer count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from lodgehouse.llm.arrays import mix64

# Maximum customer count for which table counts are sampled using precomputed Stirling numbers.
STIRLING_TABLE_LIMIT = 1024
_MAX_BATCH_CELLS = 1 << 17


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    @classmethod
    def from_counts(cls, n1: int, n2: int, strength: float) -> PitmanYor:
        """Use Ney's discount estimate, given ``n1`` dishes with one customer and ``n2`` with two."""
        return cls(min(max((n1 + 1) / (n1 + 2 * n2 + 2), 0.1), 0.95), strength)

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return a dish's predictive probability. Accepts arrays or Spark columns."""
        new_table_mass = self.strength + self.discount * total_tables
        existing_table_mass = customers - self.discount * tables
        return (existing_table_mass + new_table_mass * parent_prob) / (
            self.strength + total_customers
        )

    def draw_openness(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample ``d * g`` for each restaurant, given its total table count."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, customers: np.ndarray, weight: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample each dish's table count, given ``weight = d * g * p`` and a uint64 seed."""
        tables = np.ones(len(customers), np.int64)
        seeds = mix64(seeds)
        log_stirling = _log_stirling(self.discount)
        for width in (
            1 << bits for bits in range(1, STIRLING_TABLE_LIMIT.bit_length())
        ):
            bucket = np.flatnonzero((customers > width // 2) & (customers <= width))
            for dishes in np.array_split(
                bucket, len(bucket) * width // _MAX_BATCH_CELLS + 1
            ):
                logits = log_stirling[1 : width + 1, : width + 1].take(
                    customers[dishes], axis=1
                )
                logits += np.arange(width)[:, None] * np.log(weight[dishes])
                cumulative = np.exp(
                    np.maximum(logits - logits.max(axis=0), -60)
                ).cumsum(axis=0)
                uniform = (seeds[dishes] + 0.5) * 2.0**-64
                tables[dishes] += (cumulative[:-1] < cumulative[-1] * uniform).sum(
                    axis=0
                )
        frequent_dishes = np.flatnonzero(customers > STIRLING_TABLE_LIMIT)
        moments = self._large_count_limit(
            customers[frequent_dishes] - 1, weight[frequent_dishes]
        )
        for dish, mean, std in zip(frequent_dishes, *moments, strict=True):
            rng = np.random.default_rng(seeds[dish])
            extra_tables = (
                rng.poisson(mean) if mean < 20 else round(rng.normal(mean, std))
            )
            tables[dish] += min(max(extra_tables, 0), customers[dish] - 1)
        return tables

    def _large_count_limit(self, customers: np.ndarray, weight: np.ndarray) -> tuple:
        """Approximate the mean and standard deviation of the number of tables beyond the first.

        The sum of ``S(c, t) * w ** t * z ** c / c!`` is ``exp(w / d * (1 - (1 - z) ** d))``. Both
        moments are evaluated at the saddle point, which solves ``w * z * (1 - z) ** (d - 1) = c``
        and is found by bisection on ``log(z / (1 - z))``.
        """
        d = self.discount
        log_odds = np.zeros(len(customers))
        for step in 512 / 2.0 ** np.arange(40 if len(customers) else 0):
            log_expected = np.log(weight) + log_odds - d * np.logaddexp(0, log_odds)
            log_odds += np.where(log_expected < np.log(customers), step, -step)
        mean = -weight / d * np.expm1(-d * np.logaddexp(0, log_odds))
        explained_variance = customers * np.exp(
            -np.logaddexp(0, np.log(1 - d) + log_odds)
        )
        return mean, np.sqrt(np.maximum(mean - explained_variance, 0))


@lru_cache(maxsize=2)
def _log_stirling(discount: float) -> np.ndarray:
    """Return a lookup table of ``log S(c, t)``, indexed by ``[t, c]``.

    In the recurrence, each customer either starts a new table or joins an existing one.
    """
    log_s = np.full((STIRLING_TABLE_LIMIT + 1, STIRLING_TABLE_LIMIT + 1), -np.inf)
    log_s[1, 1] = 0
    for c in range(1, STIRLING_TABLE_LIMIT):
        existing_table_term = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1 : c + 1] = np.logaddexp(log_s[c, :c], existing_table_term)
        log_s[c + 1, c + 1] = 0
    return np.ascontiguousarray(log_s.T)
