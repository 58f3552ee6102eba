"""Exploratory queries and standalone examples of the pipeline's transformations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgehouse.analytics import selections
from lodgehouse.entities import BOOKINGS, HOSTS, LISTINGS
from lodgehouse.functions import columns
from lodgehouse.operators import incremental
from lodgehouse.plans import models
from lodgehouse.plans.marts import FACT_BOOKINGS, ONE_BIG_TABLE, with_listing_and_host
from lodgehouse.quality.reconcile import count_table_rows
from lodgehouse.queries.inputs import (
    before_cutoff,
    run_full_build,
    read_current_columns,
    read_current,
    read_raw,
    read_staged,
    read_typed,
)
from lodgehouse.sources.datasets import Dataset
from lodgehouse.sources.warehouse import SOURCE, Warehouse
from lodgehouse.streaming.flows import append_flow


def min_nights_filter(
    spark: SparkSession, data_dir: str, min_nights: int = 2
) -> DataFrame:
    """Return current bookings of at least ``min_nights`` nights."""
    return selections.filter_by_min_nights(
        read_staged(spark, data_dir, BOOKINGS), min_nights
    )


def flag_filter(spark: SparkSession, data_dir: str, flag: int = 2) -> DataFrame:
    """Return current multi-night (flag 1) or single-night bookings, shortest first."""
    return selections.filter_by_stay_length(
        read_staged(spark, data_dir, BOOKINGS), flag
    )


def project_columns(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("booking_id", "nights_booked", "booking_amount"),
) -> DataFrame:
    """Select the given columns from the current bookings."""
    return models.current(read_raw(spark, data_dir, BOOKINGS), BOOKINGS, names)


def preview_rows(spark: SparkSession, data_dir: str, count: int = 7) -> DataFrame:
    """Return the ``count`` current bookings with the smallest ids."""
    subset_df = selections.filter_to_smallest_keys(
        read_raw(spark, data_dir, BOOKINGS), "booking_id", count
    )
    return selections.preview(
        models.build_staging(subset_df, BOOKINGS), "booking_id", count
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort raw listings lexicographically by id, so rows with the same id are adjacent."""
    return selections.sort_with_rank(read_raw(spark, data_dir, LISTINGS), "listing_id")


def key_lookup(
    spark: SparkSession, data_dir: str, listing_ids: Sequence[int] = (1, 501)
) -> DataFrame:
    """Look up the given listings in every layer after a full build."""
    pipeline = run_full_build(spark, data_dir)
    listing_exprs = ["listing_id", "string(NULL) AS booking_id", "city", "ingested_at"]
    booking_exprs = ["listing_id", "booking_id", "city"]
    fact_df, wide_df = (
        pipeline.mart(mart).read() for mart in (FACT_BOOKINGS, ONE_BIG_TABLE)
    )
    layers = {
        "raw_listings": read_typed(spark, data_dir, LISTINGS).selectExpr(
            *listing_exprs
        ),
        "stg_listings": pipeline.staging(LISTINGS).read().selectExpr(*listing_exprs),
        "silver_listings": pipeline.silver(LISTINGS).read().selectExpr(*listing_exprs),
        FACT_BOOKINGS.name: fact_df.selectExpr(
            *booking_exprs, "last_sync_time AS ingested_at"
        ),
        ONE_BIG_TABLE.name: wide_df.selectExpr(
            *booking_exprs, "booking_ingested_at AS ingested_at"
        ),
    }
    return selections.trace_keys(layers, "listing_id", listing_ids)


def trim_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current listings and spelling variants per normalised location."""
    return selections.count_by_normalised_location(
        read_staged(spark, data_dir, LISTINGS)
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw listing rows."""
    return count_table_rows({"raw_listings": read_raw(spark, data_dir, LISTINGS)})


def join_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wide table's row count without materializing it."""
    wide_df = with_listing_and_host(
        read_current_columns(spark, data_dir, BOOKINGS, "listing_id"),
        read_current_columns(spark, data_dir, LISTINGS, "host_id"),
        read_current_columns(spark, data_dir, HOSTS),
    )
    return wide_df.agg(F.count("*").alias("obt_rows"))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bookings as stored."""
    return read_raw(spark, data_dir, BOOKINGS)


def table_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw hosts into a warehouse table exactly once and read it back."""
    table = Warehouse.in_scratch(spark).table(HOSTS.name, SOURCE)
    append_flow(Dataset(spark, data_dir).raw_stream(HOSTS), table)
    return table.read()


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current listings to a table in the default layer and read it back."""
    table = Warehouse.in_scratch(spark).table("current_listings")
    table.replace(*read_current(spark, data_dir, LISTINGS))
    return table.read()


def cast_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw booking columns to their declared types."""
    return read_typed(spark, data_dir, BOOKINGS)


def cast_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw listing columns to their declared types."""
    return read_typed(spark, data_dir, LISTINGS)


def cast_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw host columns to their declared types."""
    return read_typed(spark, data_dir, HOSTS)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed row for each booking."""
    return read_staged(spark, data_dir, BOOKINGS)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the latest bookings load."""
    return incremental.high_water_mark(read_raw(spark, data_dir, BOOKINGS))


def high_water_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw bookings above the watermark of a target loaded up to the cutoff."""
    raw_df = read_raw(spark, data_dir, BOOKINGS)
    return incremental.filter_above_watermark(raw_df, before_cutoff(raw_df))


def rounded_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply nights by amount for each raw booking, rounding to two decimal places."""
    factor_cols = ["nights_booked", "booking_amount"]
    total = columns.rounded_product(*factor_cols).alias("total_amount")
    return read_typed(spark, data_dir, BOOKINGS).select(
        "booking_id", *factor_cols, total
    )


def price_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and its tag for each raw listing."""
    tag = columns.price_tag("price_per_night").alias("price_per_night_tag")
    return read_typed(spark, data_dir, LISTINGS).select(
        "listing_id", "price_per_night", tag
    )


def response_rate_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response rate and its tag for each raw host."""
    tag = columns.response_rate_tag("response_rate").alias("response_rate_tag")
    return read_typed(spark, data_dir, HOSTS).select("host_id", "response_rate", tag)


def underscore_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and cleaned name of each raw host."""
    clean_name = columns.underscore_name("host_name").alias("clean_name")
    return read_typed(spark, data_dir, HOSTS).select("host_id", "host_name", clean_name)


def safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw booking amount with its parsed numeric value."""
    amount = columns.safe_cast("booking_amount", "double").alias("amount")
    return read_raw(spark, data_dir, BOOKINGS).select(
        "booking_id", "booking_amount", amount
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw booking's creation time with its parsed timestamp."""
    created_ts = columns.parse_timestamp("created_at").alias("created")
    return read_raw(spark, data_dir, BOOKINGS).select(
        "booking_id", "created_at", created_ts
    )
