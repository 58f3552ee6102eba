"""Feature engineering helpers that convert dirty columns to finite model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgehouse.functions.columns import is_finite


def log_scale(name: str) -> Column:
    """Apply ``log1p`` to a count or amount to dampen outliers; null if negative or not finite."""
    return F.when(is_finite(name) & (F.col(name) >= 0), F.log1p(name))


def with_null_flags(names: Sequence[str]) -> list[Column]:
    """Return the columns as doubles with nulls filled with 0, followed by their null indicators.

    The indicators let a linear model learn its own imputation for missing values.
    """
    imputed = [F.expr(f"coalesce(double({name}), 0D)") for name in names]
    return [*imputed, *(F.expr(f"double({name} IS NULL)") for name in names)]


def clamp(value: Column, bound: float) -> Column:
    """Clamp a value to the range ``[-bound, bound]``."""
    return F.greatest(F.lit(-bound), F.least(F.lit(bound), value))
