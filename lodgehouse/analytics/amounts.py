"""Booking amount analysis: pricing basis audit, outlier detection and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.analytics.revenue import LOCATION_COLUMNS, with_location
from lodgehouse.functions.money import amount_sums, combine_amount_sums
from lodgehouse.operators.joins import lookup
from lodgehouse.operators.ordered import running_total
from lodgehouse.scratch import materialize

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def audit_amount_basis(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Classify bookings by whether their amount is closer to the nightly or the full-stay price.

    ``total_amount`` multiplies the amount by the number of nights, so it overstates every
    ``per_stay`` booking. Compare ``amount_sum`` with ``total_amount_sum`` to see by how much.
    """
    with_price = lookup(
        bookings, listings.select("listing_id", "price_per_night"), ["listing_id"]
    )
    amount, nights, price = map(
        F.col, ("booking_amount", "nights_booked", "price_per_night")
    )
    basis = (
        F.when(~((amount > 0) & (nights > 0) & (price > 0)).eqNullSafe(True), "unknown")
        .when(nights == 1, "one_night")
        .when(F.abs(amount - price) < F.abs(amount - nights * price), "per_night")
        .otherwise("per_stay")
    )
    return with_price.groupBy(basis.alias("basis")).agg(
        F.count("*").alias("bookings"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount_sum"),
        combine_amount_sums(*amount_sums("total_amount")).alias("total_amount_sum"),
    )


def find_low_amounts_by_city(
    bookings: DataFrame, listings: DataFrame, num_quantiles: int = 20
) -> DataFrame:
    """Return bookings strictly below ``threshold``, their city's 1 / ``num_quantiles`` quantile.

    The threshold is exact: the k-th smallest of n amounts, where k = ceil(n / ``num_quantiles``).
    It comes from a cumulative count over distinct amounts, split into ranges so that the largest
    city is never sorted in a single task.
    """
    non_null_bookings = bookings.filter("booking_amount IS NOT NULL")
    city_amounts = with_location(non_null_bookings, listings).select(
        "booking_id", *LOCATION_COLUMNS, "booking_amount"
    )
    city_amounts = materialize(city_amounts, "placed-amounts")

    counts = city_amounts.groupBy(*LOCATION_COLUMNS, "booking_amount").count()
    cumulative_counts = running_total(
        counts, LOCATION_COLUMNS, "booking_amount", "count", "through"
    )
    target_ranks = city_amounts.groupBy(*LOCATION_COLUMNS).agg(
        F.expr(f"(count(*) + {num_quantiles - 1}) DIV {num_quantiles} AS k")
    )
    is_kth = F.expr("through - count < k AND k <= through")
    thresholds = lookup(
        cumulative_counts,
        target_ranks,
        LOCATION_COLUMNS,
        "semi",
        null_safe=LOCATION_COLUMNS,
        where=is_kth,
    )
    thresholds = thresholds.select(
        *LOCATION_COLUMNS, F.col("booking_amount").alias("threshold")
    )
    is_low = F.expr("booking_amount < threshold")
    return lookup(
        city_amounts,
        thresholds,
        LOCATION_COLUMNS,
        "inner",
        null_safe=LOCATION_COLUMNS,
        where=is_low,
    )


def approx_amount_quantiles(
    bookings: DataFrame, listings: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate amount quantiles per country, with relative rank error at most 1 / ``accuracy``."""
    enriched_bookings = with_location(
        bookings.filter("booking_amount IS NOT NULL"), listings
    )
    estimates = F.percentile_approx(
        "booking_amount", list(QUANTILES.values()), accuracy
    )
    return enriched_bookings.groupBy("country").agg(
        F.count("*").alias("bookings"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
    )
