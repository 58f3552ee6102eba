"""Occupancy metrics and double-booking detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgehouse.entities import MAX_NIGHTS
from lodgehouse.functions.columns import month_start
from lodgehouse.functions.money import REVENUE_COLUMNS, is_cancelled, revenue_sums
from lodgehouse.operators.joins import lookup
from lodgehouse.scratch import materialize

# The Gregorian calendar repeats every 400 years.
_CYCLE_DAYS = 146_097


def get_valid_stays(bookings: DataFrame) -> DataFrame:
    """Return uncancelled bookings with non-null ids and date, lasting 1 to ``MAX_NIGHTS`` nights.

    Adds ``arrival`` and ``checkout`` as bigint epoch days to avoid date overflow.
    """
    non_null_bookings = bookings.dropna(
        subset=["booking_id", "listing_id", "booking_date"]
    )
    valid_bookings = non_null_bookings.filter(
        ~is_cancelled() & F.col("nights_booked").between(1, MAX_NIGHTS)
    )
    arrival = F.unix_date("booking_date").cast("bigint")
    return valid_bookings.withColumns(
        {"arrival": arrival, "checkout": arrival + F.col("nights_booked")}
    )


def aggregate_monthly_nights(bookings: DataFrame) -> DataFrame:
    """Aggregate ``booked_nights``, ``revenue`` and ``occupied_nights`` per listing and month.

    A double-booked night counts as one occupied night. Each stay's nights in a month are encoded
    as a bitmask, and the masks are combined with a bitwise OR. This avoids exploding to one row per
    night and lets heavily booked listings be partially aggregated before the shuffle.

    ``month_days`` is the number of days in the month. ``month_start`` is null for months that
    begin outside the supported date range, about 5.8 million years from the epoch.
    """
    # Map dates into the 400-year cycle starting in 1970, where date arithmetic cannot overflow.
    first_day = _as_date(F.pmod("arrival", F.lit(_CYCLE_DAYS)))
    last_day = F.date_add(first_day, F.col("nights_booked") - 1)
    months = F.sequence(
        month_start(first_day), month_start(last_day), F.expr("INTERVAL 1 MONTH")
    )
    stay_months = get_valid_stays(bookings).withColumn("month", F.explode(months))
    night_ranges = stay_months.withColumn(
        "day_of_month", F.date_diff(first_day, "month")
    ).selectExpr(
        "listing_id",
        "booking_amount",
        "arrival - day_of_month AS month_start",
        "day(last_day(month)) AS month_days",
        "greatest(day_of_month, 0) AS first_night",
        "least(day_of_month + nights_booked, month_days) AS end_night",
    )
    nights = F.expr("end_night - first_night")
    night_mask = "shiftleft(1L, end_night) - shiftleft(1L, first_night)"
    totals = night_ranges.groupBy("listing_id", "month_start", "month_days").agg(
        F.sum(nights).alias("booked_nights"),
        *revenue_sums("booking_amount", nights),
        F.expr(f"bigint(bit_count(bit_or({night_mask}))) AS occupied_nights"),
    )
    return totals.withColumn("month_start", _as_date(F.col("month_start")))


def compute_listing_occupancy(bookings: DataFrame) -> DataFrame:
    """Compute booked nights, occupied nights and occupancy rate per listing and month."""
    occupancy = F.col("occupied_nights") / F.col("month_days")
    monthly = aggregate_monthly_nights(bookings).withColumn("occupancy", occupancy)
    return monthly.drop("month_days", *REVENUE_COLUMNS)


def find_overlapping_stays(bookings: DataFrame) -> DataFrame:
    """Return stays that overlap other stays at the same listing, with their ``overlap_count``.

    Uses a sweep line instead of a pairwise self-join. A stay overlaps the other stays that arrive
    before its checkout, minus those that check out by its arrival. Both are running counts over a
    listing's distinct date ranges, whose number is bounded by the calendar. A ``checkout_date``
    beyond the supported date range is null, but the stay is still counted.
    """
    interval_keys = ["listing_id", "arrival", "checkout"]
    all_stays = materialize(
        get_valid_stays(bookings).select("booking_id", *interval_keys), "stays"
    )
    events = (
        all_stays.groupBy(*interval_keys)
        .count()
        .selectExpr(
            "*", "stack(2, arrival, true, checkout, false) AS (day, is_arrival)"
        )
    )
    # Checkouts sort before arrivals on the same day, so back-to-back stays do not overlap.
    event_window = Window.partitionBy("listing_id").orderBy("day", "is_arrival")
    running_arrivals = F.sum(
        F.when(F.col("is_arrival"), F.col("count")).otherwise(0)
    ).over(event_window)
    running_checkouts = F.sum(
        F.when(~F.col("is_arrival"), F.col("count")).otherwise(0)
    ).over(event_window)
    signed_counts = events.withColumn(
        "term",
        F.when(F.col("is_arrival"), -running_checkouts).otherwise(running_arrivals),
    )
    overlaps = signed_counts.groupBy(*interval_keys).agg(
        (F.sum("term") - 1).alias("overlap_count")
    )
    return lookup(
        all_stays, overlaps.filter("overlap_count > 0"), interval_keys, "inner"
    ).select(
        "booking_id",
        "listing_id",
        _as_date(F.col("arrival")).alias("booking_date"),
        _as_date(F.col("checkout")).alias("checkout_date"),
        "overlap_count",
    )


def _as_date(epoch_day: Column) -> Column:
    return F.date_from_unix_date(epoch_day.try_cast("int"))
