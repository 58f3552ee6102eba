"""Revenue definitions and aggregations.

Amounts are stored as doubles but summed as decimals. This keeps totals exact to the cent,
independent of partitioning, and exactly reversible when a row is retracted.
Amounts that overflow the decimal type (magnitude of 1e26 or more, infinity or NaN) are summed
separately as doubles. Only null amounts are treated as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgehouse.functions.columns import ColumnOrName, as_column

# Output columns of ``booking_totals``.
REVENUE_COLUMNS = ("revenue", "outsized_revenue")
TOTAL_COLUMNS = ("bookings", "cancelled_bookings", *REVENUE_COLUMNS)


def clean_status(status: ColumnOrName = "booking_status") -> Column:
    """Trim and lowercase a booking status."""
    return F.lower(F.trim(status))


def is_cancelled(status: ColumnOrName = "booking_status") -> Column:
    """Return true if the normalized status is ``cancelled``. A null status returns false."""
    return clean_status(status).eqNullSafe("cancelled")


def exceeds_decimal_range(amount: ColumnOrName) -> Column:
    """Check for decimal overflow. This includes NaN, which Spark orders above all numbers."""
    return (as_column(amount) >= 1e26) | (as_column(amount) <= -1e26)


def amount_sums(amount: ColumnOrName, weight: Column | None = None) -> list[Column]:
    """Return the exact (decimal) and overflow (double) sums of ``amount``, optionally weighted."""
    exact = F.when(~exceeds_decimal_range(amount), as_column(amount)).cast(
        "decimal(28,2)"
    )
    overflow = F.when(exceeds_decimal_range(amount), as_column(amount))
    terms = [exact, overflow] if weight is None else [exact * weight, overflow * weight]
    return [F.coalesce(F.sum(term), F.lit(0)) for term in terms]


def combine_amount_sums(exact_sum: ColumnOrName, overflow_sum: ColumnOrName) -> Column:
    """Combine the exact and overflow sums into a single double."""
    return as_column(exact_sum).cast("double") + as_column(overflow_sum)


def revenue_sums(amount: ColumnOrName, weight: Column | None = None) -> list[Column]:
    """Return ``amount_sums`` aliased as ``REVENUE_COLUMNS``."""
    sums = zip(amount_sums(amount, weight), REVENUE_COLUMNS, strict=True)
    return [total.alias(name) for total, name in sums]


def with_combined_revenue(totals: DataFrame) -> DataFrame:
    """Merge ``REVENUE_COLUMNS`` into a double ``revenue`` column, after the final aggregation."""
    return totals.withColumn("revenue", combine_amount_sums(*REVENUE_COLUMNS)).drop(
        "outsized_revenue"
    )


def booking_revenue() -> Column:
    """Return a silver booking's revenue: its total amount, or null if it is cancelled."""
    return F.when(~is_cancelled(), F.col("total_amount"))


def booking_totals() -> list[Column]:
    """Return the ``TOTAL_COLUMNS`` aggregate expressions for silver bookings."""
    return [
        F.count("*").alias("bookings"),
        F.count_if(is_cancelled()).alias("cancelled_bookings"),
        *revenue_sums(booking_revenue()),
    ]
