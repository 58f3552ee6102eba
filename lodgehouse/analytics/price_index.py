"""A monthly price index based on within-listing price changes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lodgehouse.functions.columns import is_usable_price, month_start
from lodgehouse.operators.frames import create_small_df
from lodgehouse.scratch import materialize


def compute_repeat_price_index(versions: DataFrame) -> DataFrame:
    """Fit log price on listing and month fixed effects, and return the month effects as an index.

    ``price_index`` is 100 in the earliest month, and null for months not connected to it through
    a chain of shared listings. Subtracting each listing's mean removes the listing effects exactly,
    leaving one normal equation per month. Spark aggregates these equations, and only they are
    collected and solved on the driver.
    """
    equations = _build_normal_equations(_aggregate_observation_patterns(versions))
    price_index = _solve_price_index(equations) if equations else {}
    return create_small_df(
        versions.sparkSession,
        [
            (row.month, row.listings, price_index.get(i))
            for i, row in enumerate(equations)
        ],
        "month_start date, listings bigint, price_index double",
    )


def _aggregate_observation_patterns(versions: DataFrame) -> DataFrame:
    """Count listings and sum their demeaned log prices per month and set of observed ``months``.

    Each listing has at most one observation per month: its last usable price.
    """
    listing_window = Window.partitionBy("listing_id")
    log_prices = versions.filter(is_usable_price("price_per_night")).select(
        "listing_id",
        "ingested_at",
        month_start("ingested_at").alias("month"),
        F.log("price_per_night").alias("log_price"),
    )
    log_prices = log_prices.withColumn(
        "next_month", F.lead("month").over(listing_window.orderBy("ingested_at"))
    )
    observations = log_prices.filter("NOT (month <=> next_month)").select(
        "month",
        F.sort_array(F.collect_list("month").over(listing_window)).alias("months"),
        (F.col("log_price") - F.avg("log_price").over(listing_window)).alias(
            "deviation"
        ),
    )
    return observations.groupBy("month", "months").agg(
        F.count("*").alias("listings"), F.sum("deviation").alias("deviation")
    )


def _build_normal_equations(patterns: DataFrame) -> list[Row]:
    """Collect one normal equation per month, in chronological order.

    ``shared`` holds the weighted count of listings that the month has in common with each month.
    """
    patterns = materialize(patterns, "price-patterns")
    months = sorted(row.month for row in patterns.select("month").distinct().collect())
    overlap_weights = [
        F.expr(
            f"sum(if(array_contains(months, DATE '{month}'), listings / size(months), 0))"
        )
        for month in months
    ]
    equations = patterns.groupBy("month").agg(
        F.array(*overlap_weights).alias("shared"),
        F.sum("listings").alias("listings"),
        F.sum("deviation").alias("deviation"),
    )
    return sorted(equations.collect())


def _solve_price_index(equations: Sequence[Row]) -> dict[int, float]:
    """Return the price index of each month connected to the first, keyed by month position."""
    overlap_weights = np.array([row.shared for row in equations])
    normal_matrix = np.diag([row.listings for row in equations]) - overlap_weights
    deviations = np.array([row.deviation for row in equations])
    free_indices = _find_connected_months(overlap_weights)[1:]
    effects = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)], deviations[free_indices]
    )
    return {0: 100.0} | dict(
        zip(free_indices.tolist(), (100 * np.exp(effects)).tolist(), strict=True)
    )


def _find_connected_months(overlap_weights: np.ndarray) -> np.ndarray:
    reachable = np.arange(len(overlap_weights)) == 0
    while True:
        next_reachable = (overlap_weights[reachable] > 0).any(axis=0)
        if (next_reachable == reachable).all():
            return np.flatnonzero(reachable)
        reachable = next_reachable
