"""Yield metrics: nightly rates, occupancy and booking lead time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.analytics.revenue import LOCATION_COLUMNS, with_location
from lodgehouse.analytics.stays import aggregate_monthly_nights
from lodgehouse.analytics.timelines import get_month_end_versions
from lodgehouse.functions.columns import month_start
from lodgehouse.functions.money import (
    REVENUE_COLUMNS,
    is_cancelled,
    combine_amount_sums,
)


def compute_city_yield(
    bookings: DataFrame, listing_versions: DataFrame, year: int
) -> DataFrame:
    """Compute available, booked and occupied nights and revenue per night, by city and month.

    A listing counts as available for the whole month in the city of its month-end version. Revenue
    is allocated to the months in which a stay's nights fall. Nights at listings not yet ingested
    by month end are excluded.
    """
    monthly_nights = aggregate_monthly_nights(bookings)
    available_listings = get_month_end_versions(listing_versions, year).select(
        "listing_id", "month_start", *LOCATION_COLUMNS
    )
    listing_months = available_listings.join(
        monthly_nights, ["listing_id", "month_start"], "left"
    )
    city_totals = listing_months.groupBy("month_start", *LOCATION_COLUMNS).agg(
        F.expr("sum(day(last_day(month_start))) AS available_nights"),
        F.expr("coalesce(sum(booked_nights), 0) AS booked_nights"),
        F.expr("coalesce(sum(occupied_nights), 0) AS occupied_nights"),
        F.coalesce(combine_amount_sums(*map(F.sum, REVENUE_COLUMNS)), F.lit(0.0)).alias(
            "revenue"
        ),
    )
    return city_totals.selectExpr(
        "*",
        "try_divide(revenue, booked_nights) AS revenue_per_booked_night",
        "revenue / available_nights AS revenue_per_available_night",
    )


def compute_booking_pace(
    bookings: DataFrame,
    listings: DataFrame,
    horizons: Sequence[int] = (0, 7, 14, 30, 60, 90),
) -> DataFrame:
    """Count uncancelled bookings made at least ``days_ahead`` days early, per country and month.

    Bookings are grouped by arrival month, and ``share`` is the count as a fraction of the group's
    total. Bookings with a null ``booking_date`` or ``created_at`` are excluded.
    """
    lead_days = F.date_diff("booking_date", "created_at")
    valid_bookings = bookings.filter(~is_cancelled() & lead_days.isNotNull())
    horizon_counts = {
        f"ahead_{days}": F.count_if(lead_days >= days) for days in horizons
    }
    counts = {"total": F.count("*"), **horizon_counts}
    month = month_start("booking_date").alias("month_start")
    per_listing = valid_bookings.groupBy("listing_id", month).agg(
        *(expr.alias(name) for name, expr in counts.items())
    )
    per_country = with_location(per_listing, listings).groupBy("country", "month_start")
    totals = per_country.agg(*(F.sum(name).alias(name) for name in counts))

    stack_args = ", ".join(f"{days}, ahead_{days}" for days in horizons)
    unpivoted = totals.selectExpr(
        "*", f"stack({len(horizons)}, {stack_args}) AS (days_ahead, bookings)"
    )
    return unpivoted.selectExpr(
        "country", "month_start", "days_ahead", "bookings", "bookings / total AS share"
    )
