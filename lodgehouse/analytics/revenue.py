"""Revenue and cancellation reports over current silver rows.

Bookings are pre-aggregated per listing before the join to listings, so a heavily booked listing
does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgehouse.functions.columns import month_start
from lodgehouse.functions.money import (
    REVENUE_COLUMNS,
    TOTAL_COLUMNS,
    amount_sums,
    booking_revenue,
    booking_totals,
    is_cancelled,
    combine_amount_sums,
    with_combined_revenue,
)
from lodgehouse.operators.frames import create_small_df
from lodgehouse.operators.joins import lookup

LOCATION_COLUMNS = ["country", "city"]


def with_location(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the ``country`` and ``city`` of each row's listing, or nulls if it is unknown."""
    return lookup(df, listings.select("listing_id", *LOCATION_COLUMNS), ["listing_id"])


def build_revenue_rollup(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Roll up bookings and revenue at each ``grain``: month, city, country and total."""
    group_columns = [*LOCATION_COLUMNS, "month_start"]
    month = month_start("booking_date").alias("month_start")
    monthly = with_location(
        bookings.groupBy("listing_id", month).agg(*booking_totals()), listings
    )
    grain = F.lit(["month", "city", "country", "total"])[F.bit_count(F.grouping_id())]
    rollup = monthly.rollup(*group_columns).agg(
        grain.alias("grain"), *_sum_columns(*TOTAL_COLUMNS)
    )
    # A rollup of empty input has no grand total row, so add a placeholder.
    total_placeholder = create_small_df(
        bookings.sparkSession, [("total",)], "grain string"
    )
    grouped = rollup.unionByName(total_placeholder, allowMissingColumns=True).groupBy(
        "grain", *group_columns
    )
    return with_combined_revenue(grouped.agg(*_sum_columns(*TOTAL_COLUMNS)))


def build_host_scorecard(
    bookings: DataFrame, listings: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Summarise listings, bookings, cancellations, revenue and last booking date per host."""
    last_date = F.max("booking_date").alias("booking_date")
    per_listing = bookings.groupBy("listing_id").agg(*booking_totals(), last_date)
    listing_hosts = listings.filter("listing_id IS NOT NULL").select(
        "listing_id", "host_id"
    )
    per_host = (
        listing_hosts.join(per_listing, "listing_id", "left")
        .groupBy("host_id")
        .agg(
            F.count("*").alias("listings"),
            *_sum_columns(*TOTAL_COLUMNS),
            F.max("booking_date").alias("last_booking_date"),
        )
    )
    valid_hosts = hosts.filter("host_id IS NOT NULL").select(
        "host_id", "is_superhost", "response_rate"
    )
    scorecard = valid_hosts.join(per_host, "host_id", "left").fillna(
        0, ["listings", *TOTAL_COLUMNS]
    )
    return with_combined_revenue(scorecard)


def get_top_listings_per_city(
    bookings: DataFrame, listings: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` listings by revenue in each city, breaking ties by smallest id.

    Spark also applies the limit before the shuffle, so no single task receives all of a large city.
    """
    per_listing = (
        bookings.filter(~is_cancelled()).groupBy("listing_id").agg(*booking_totals())
    )
    listing_revenue = with_combined_revenue(per_listing).join(
        listings.select("listing_id", *LOCATION_COLUMNS), "listing_id"
    )
    rank_window = Window.partitionBy(*LOCATION_COLUMNS).orderBy(
        F.desc("revenue"), "listing_id"
    )
    ranked = listing_revenue.withColumn("city_rank", F.row_number().over(rank_window))
    top_listings = ranked.filter(F.col("city_rank") <= top_n)
    return top_listings.select(
        *LOCATION_COLUMNS, "city_rank", "listing_id", "bookings", "revenue"
    )


def compute_city_revenue_trend(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute revenue per city and booking date, with rolling 7- and 28-calendar-day totals."""
    uncancelled = bookings.filter(~is_cancelled() & F.col("booking_date").isNotNull())
    per_listing = uncancelled.groupBy("listing_id", "booking_date").agg(
        *booking_totals()
    )
    per_day = with_location(per_listing, listings).groupBy(
        *LOCATION_COLUMNS, "booking_date"
    )
    city_window = Window.partitionBy(*LOCATION_COLUMNS).orderBy(
        F.unix_date("booking_date").cast("bigint")
    )

    def rolling_revenue(days: int) -> Column:
        rolling_window = city_window.rangeBetween(1 - days, 0)
        return combine_amount_sums(
            *(F.sum(column).over(rolling_window) for column in REVENUE_COLUMNS)
        )

    daily = per_day.agg(*_sum_columns(*REVENUE_COLUMNS))
    return with_combined_revenue(
        daily.withColumns({f"revenue_{n}d": rolling_revenue(n) for n in (7, 28)})
    )


def compute_segment_cancellation_rates(
    bookings: DataFrame, listings: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Compute cancellation rate and mean nights per price tag, response tag and superhost status."""
    per_listing = bookings.groupBy("listing_id").agg(
        *booking_totals(),
        F.sum("nights_booked").alias("nights"),
        F.count("nights_booked").alias("with_nights"),
    )
    segments = lookup(
        listings.select("listing_id", "host_id", "price_per_night_tag"),
        hosts.select("host_id", "response_rate_tag", "is_superhost"),
        ["host_id"],
    )
    with_segments = per_listing.join(segments, "listing_id", "left")
    return with_segments.groupBy(
        "price_per_night_tag", "response_rate_tag", "is_superhost"
    ).agg(
        F.sum("bookings").alias("bookings"),
        (F.sum("cancelled_bookings") / F.sum("bookings")).alias("cancellation_rate"),
        F.try_divide(F.sum("nights"), F.sum("with_nights")).alias("avg_nights"),
    )


def compute_revenue_restatement(states: DataFrame) -> DataFrame:
    """Compare previous and current uncancelled bookings and revenue per month.

    ``states`` is the output of ``models.build_previous_and_current``.
    """
    is_current = F.col("is_now")
    is_uncancelled = ~is_cancelled()
    previous_sums, current_sums = (
        amount_sums(F.when(condition, booking_revenue()))
        for condition in (~is_current, is_current)
    )
    deltas = (new - old for old, new in zip(previous_sums, current_sums, strict=True))
    return states.groupBy(month_start("booking_date").alias("month_start")).agg(
        F.count_if(~is_current & is_uncancelled).alias("bookings_before"),
        F.count_if(is_current & is_uncancelled).alias("bookings_now"),
        combine_amount_sums(*previous_sums).alias("revenue_before"),
        combine_amount_sums(*current_sums).alias("revenue_now"),
        combine_amount_sums(*deltas).alias("revenue_change"),
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]
