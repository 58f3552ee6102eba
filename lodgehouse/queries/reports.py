"""Business reports and machine learning models computed directly from the raw logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lodgehouse.analytics import (
    amounts,
    host_groups,
    price_index,
    revenue,
    sketches,
    stays,
    timelines,
    yields,
)
from lodgehouse.entities import BOOKINGS, HOSTS, LISTINGS
from lodgehouse.learning import cancellations, demand, prices, segments
from lodgehouse.operators.incremental import ingested_before
from lodgehouse.plans import models
from lodgehouse.queries.inputs import (
    CUTOFF,
    read_current_columns,
    read_current,
    read_raw,
    read_typed,
    read_versions,
)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bookings and revenue by country, city and month, with subtotals and a grand total."""
    return revenue.build_revenue_rollup(
        _bookings(spark, data_dir), _read_listing_locations(spark, data_dir)
    )


def host_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's listings, bookings, cancellations and revenue."""
    listings_df = read_current_columns(spark, data_dir, LISTINGS, "host_id")
    hosts_df = read_current_columns(
        spark, data_dir, HOSTS, "is_superhost", "response_rate"
    )
    return revenue.build_host_scorecard(
        _bookings(spark, data_dir), listings_df, hosts_df
    )


def top_listings_per_city(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top listings by revenue in each city."""
    bookings_df = _bookings(spark, data_dir)
    listings_df = _read_listing_locations(spark, data_dir)
    return revenue.get_top_listings_per_city(bookings_df, listings_df, count)


def city_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per city with trailing 7-day and 28-day totals."""
    return revenue.compute_city_revenue_trend(
        _bookings(spark, data_dir), _read_listing_locations(spark, data_dir)
    )


def segment_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation rate and stay length by price tag, response tag and superhost status."""
    current_dfs = read_current(spark, data_dir, BOOKINGS, LISTINGS, HOSTS)
    return revenue.compute_segment_cancellation_rates(*current_dfs)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in monthly revenue caused by loads since the cutoff."""
    raw_df = read_raw(spark, data_dir, BOOKINGS)
    states_df = models.build_previous_and_current(
        raw_df, BOOKINGS, was_known=ingested_before(CUTOFF.date())
    )
    return revenue.compute_revenue_restatement(states_df)


def amount_basis_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings that appear priced per night or per stay, and report the affected revenue."""
    bookings_df = _read_booking_amounts(
        spark, data_dir, "nights_booked", "total_amount"
    )
    listings_df = read_current_columns(spark, data_dir, LISTINGS, "price_per_night")
    return amounts.audit_amount_basis(bookings_df, listings_df)


def low_amounts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings with an amount below their city's exact fifth percentile."""
    return amounts.find_low_amounts_by_city(
        _read_booking_amounts(spark, data_dir), _read_listing_locations(spark, data_dir)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate booking amount quantiles per country to inform review thresholds."""
    return amounts.approx_amount_quantiles(
        _read_booking_amounts(spark, data_dir), _read_listing_locations(spark, data_dir)
    )


def listing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly occupancy per listing."""
    return stays.compute_listing_occupancy(_bookings(spark, data_dir))


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double bookings: stays at the same listing that overlap by at least one night."""
    return stays.find_overlapping_stays(_bookings(spark, data_dir))


def city_yield(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Compute revenue per booked night and per available night, by city and month of ``year``."""
    listings_df = read_versions(spark, data_dir, LISTINGS, *revenue.LOCATION_COLUMNS)
    return yields.compute_city_yield(_bookings(spark, data_dir), listings_df, year)


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise booking lead times by country and stay month."""
    return yields.compute_booking_pace(
        _bookings(spark, data_dir), _read_listing_locations(spark, data_dir)
    )


def bookings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booking to the listing and host versions known as of its creation time."""
    return timelines.enrich_bookings_as_of(
        read_current_columns(spark, data_dir, BOOKINGS, "listing_id", "created_at"),
        read_versions(spark, data_dir, LISTINGS, "host_id", "city", "price_per_night"),
        read_versions(spark, data_dir, HOSTS, "is_superhost", "response_rate"),
    )


def listings_month_end(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Summarise supply and prices per city at the end of each month of ``year``."""
    return timelines.summarise_month_end_listings(
        read_versions(spark, data_dir, LISTINGS), year
    )


def listing_host_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline of host, price and superhost status for each listing."""
    return timelines.build_listing_host_timeline(
        read_versions(spark, data_dir, LISTINGS, "host_id", "price_per_night"),
        read_versions(spark, data_dir, HOSTS, "is_superhost"),
    )


def listing_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field-level changes between consecutive versions of each listing."""
    return timelines.build_change_log(
        read_versions(spark, data_dir, LISTINGS), LISTINGS
    )


def booking_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise booking status transitions between loads."""
    return timelines.summarise_status_transitions(
        read_versions(spark, data_dir, BOOKINGS)
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of bookings and booked listings, per ingestion month and overall."""
    return sketches.approx_distinct_keys(read_typed(spark, data_dir, BOOKINGS))


def hot_listing_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find listing ids frequent enough in the raw bookings to skew merges and joins."""
    return sketches.find_hot_keys(
        read_typed(spark, data_dir, BOOKINGS), "listing_id", share
    )


def linked_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of host accounts connected by listing transfers."""
    return host_groups.find_linked_host_groups(read_typed(spark, data_dir, LISTINGS))


def repeat_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that controls for changes in the listing mix."""
    return price_index.compute_repeat_price_index(
        read_versions(spark, data_dir, LISTINGS)
    )


def listing_segments(spark: SparkSession, data_dir: str, count: int = 6) -> DataFrame:
    """Cluster listings into segments by size and price."""
    return segments.cluster_listings(*read_current(spark, data_dir, LISTINGS), count)


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's actual price and the price predicted from its features."""
    return prices.predict_prices(*read_current(spark, data_dir, LISTINGS))


def cancellation_model(
    spark: SparkSession, data_dir: str, holdout_from: date = date(2025, 10, 1)
) -> DataFrame:
    """Predict cancellation probability per booking, training on stays before ``holdout_from``."""
    current_dfs = read_current(spark, data_dir, BOOKINGS, LISTINGS, HOSTS)
    return cancellations.predict_cancellations(*current_dfs, holdout_from)


def booking_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 12, 1)
) -> DataFrame:
    """Forecast daily new bookings per country for four weeks from ``start``."""
    bookings_df = read_current_columns(
        spark, data_dir, BOOKINGS, "listing_id", "created_at"
    )
    return demand.forecast_demand(
        bookings_df, _read_listing_locations(spark, data_dir), start
    )


def _bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.current(read_raw(spark, data_dir, BOOKINGS), BOOKINGS)


def _read_booking_amounts(
    spark: SparkSession, data_dir: str, *further: str
) -> DataFrame:
    return read_current_columns(
        spark, data_dir, BOOKINGS, "listing_id", "booking_amount", *further
    )


def _read_listing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_current_columns(spark, data_dir, LISTINGS, *revenue.LOCATION_COLUMNS)
