"""Point-in-time and history queries over ``models.build_versions`` (one row per key and load)."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import Entity
from lodgehouse.functions.columns import month_start
from lodgehouse.functions.money import clean_status
from lodgehouse.operators.history import (
    drop_unchanged_versions,
    with_previous,
    with_validity,
)
from lodgehouse.operators.joins import as_of_join, lookup

_MICROS_PER_HOUR = 3_600_000_000


def enrich_bookings_as_of(
    bookings: DataFrame, listings: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Join each current booking to the listing and host versions valid at its ``created_at``."""
    listing_history = with_validity(listings, "listing_id").selectExpr(
        "listing_id",
        "valid_from",
        "valid_to",
        "city",
        "price_per_night",
        "host_id",
        "valid_from AS listing_valid_from",
    )
    host_history = with_validity(hosts, "host_id").selectExpr(
        "host_id",
        "valid_from",
        "valid_to",
        "is_superhost",
        "response_rate",
        "valid_from AS host_valid_from",
    )
    booking_events = bookings.select("booking_id", "listing_id", "created_at")
    with_listing = as_of_join(
        booking_events, listing_history, "listing_id", "created_at"
    )
    return as_of_join(with_listing, host_history, "host_id", "created_at")


def get_month_end_versions(listings: DataFrame, year: int) -> DataFrame:
    """Return each listing's month-end version for every ``month_start`` in ``year``."""
    january = F.lit(date(year, 1, 1))
    december = F.lit(date(year, 12, 1))
    eligible_versions = listings.filter(
        F.col("ingested_at") < F.lit(datetime(year + 1, 1, 1, tzinfo=UTC))
    )
    # A version is the month-end state from its own month through the month before the next version.
    first_month = F.greatest(month_start("valid_from"), january)
    last_month = F.coalesce(F.add_months(month_start("valid_to"), -1), december)
    months = F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")))
    month_end_versions = with_validity(eligible_versions, "listing_id").filter(
        first_month <= last_month
    )
    return month_end_versions.withColumn("month_start", months)


def summarise_month_end_listings(listings: DataFrame, year: int) -> DataFrame:
    """Summarise listing count, capacity and mean price per city as of each month end."""
    month_end_versions = get_month_end_versions(listings, year)
    return month_end_versions.groupBy("month_start", "country", "city").agg(
        F.count("*").alias("listings"),
        F.sum("accommodates").alias("capacity"),
        F.avg("price_per_night").alias("avg_price"),
    )


def build_listing_host_timeline(listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Build each listing's maximal intervals of unchanged owner, price and superhost status.

    Both histories are first reduced to the versions that change these columns. Each listing
    interval is then split wherever its host's status changes.
    """
    listing_columns = ["host_id", "price_per_night"]
    listing_intervals = drop_unchanged_versions(listings, "listing_id", listing_columns)
    listing_intervals = listing_intervals.select(
        "listing_id", *listing_columns, "valid_from", "valid_to"
    )

    host_intervals = drop_unchanged_versions(
        hosts, "host_id", ["is_superhost"]
    ).selectExpr(
        "host_id", "is_superhost", "valid_from AS status_from", "valid_to AS status_to"
    )
    before_first_version = host_intervals.groupBy("host_id").agg(
        F.min("status_from").alias("status_to")
    )
    status_intervals = host_intervals.unionByName(
        before_first_version, allowMissingColumns=True
    )
    overlap_condition = F.expr(
        "(status_to <= valid_from OR valid_to <= status_from) IS NOT TRUE"
    )
    split_intervals = lookup(
        listing_intervals, status_intervals, ["host_id"], where=overlap_condition
    )
    split_intervals = split_intervals.withColumn(
        "since", F.greatest("valid_from", "status_from")
    )

    state_columns = [*listing_columns, "is_superhost"]
    timeline = drop_unchanged_versions(
        split_intervals, "listing_id", state_columns, since="since"
    )
    return timeline.select("listing_id", "valid_from", "valid_to", *state_columns)


def build_change_log(versions: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per field changed since the key's previous version, except ``created_at``.

    Int and double fields populate ``old_number`` and ``new_number``. All other fields, including
    bigint ids, populate ``old_text`` and ``new_text``. ``tracked`` indicates whether snapshots
    track changes to the field.
    """
    fields = [name for name in entity.fields if name not in (entity.key, "created_at")]

    def build_change_struct(name: str) -> Column:
        value_exprs = (f"previous.{name}", name)
        null_exprs = ("NULL", "NULL")
        is_quantity = entity.fields[name] in ("int", "double")
        text_exprs, number_exprs = (
            (null_exprs, value_exprs) if is_quantity else (value_exprs, null_exprs)
        )
        return F.expr(f"""if(previous.{name} <=> {name}, NULL, struct(
                '{name}' AS column_name,
                string({text_exprs[0]}) AS old_text, string({text_exprs[1]}) AS new_text,
                double({number_exprs[0]}) AS old_number, double({number_exprs[1]}) AS new_number,
                {name in entity.tracked} AS tracked))""")

    version_pairs = with_previous(versions, entity.key, fields).filter(
        "previous IS NOT NULL"
    )
    changes = version_pairs.select(
        entity.key,
        F.col("ingested_at").alias("changed_at"),
        F.inline(F.array(*map(build_change_struct, fields))),
    )
    return changes.filter("column_name IS NOT NULL")


def summarise_status_transitions(bookings: DataFrame) -> DataFrame:
    """Summarise the frequency and mean duration of booking status transitions between loads."""
    statuses = bookings.withColumn("status", clean_status()).filter(
        "status IS NOT NULL"
    )
    version_pairs = with_previous(statuses, "booking_id", ["status", "ingested_at"])
    transitions = version_pairs.filter("previous.status != status")
    elapsed_micros = F.unix_micros("ingested_at") - F.unix_micros(
        "previous.ingested_at"
    )
    group_columns = [
        F.col("previous.status").alias("from_status"),
        F.col("status").alias("to_status"),
    ]
    return transitions.groupBy(*group_columns).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("booking_id").alias("bookings"),
        F.avg(elapsed_micros / _MICROS_PER_HOUR).alias("avg_hours"),
    )
