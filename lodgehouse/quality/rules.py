"""Marketplace-specific data tests, in addition to the key tests."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import BOOKING_STATUSES, HOSTS, LISTINGS, MAX_NIGHTS, Entity
from lodgehouse.operators import history
from lodgehouse.quality.checks import (
    WARN,
    DataTest,
    Tables,
    accepted_values,
    fail_where,
    relationship,
)

log = logging.getLogger(__name__)

# Bookings below this amount may be valid, but should be reviewed.
LOW_AMOUNT = 200

# Rows that violate these rules are suspicious but usable, so the rules only warn.
BUSINESS_RULES = (
    accepted_values("silver_bookings", "booking_status", BOOKING_STATUSES, WARN),
    fail_where(
        "silver_bookings", "empty_stay", "nights_booked", "nights_booked < 1", WARN
    ),
    fail_where(
        "silver_bookings",
        "long_stay",
        "nights_booked",
        f"nights_booked > {MAX_NIGHTS}",
        WARN,
    ),
    fail_where(
        "silver_bookings", "free_stay", "booking_amount", "booking_amount <= 0", WARN
    ),
    fail_where(
        "silver_bookings",
        "future_dated",
        "created_at",
        "created_at > ingested_at",
        WARN,
    ),
    relationship("silver_bookings", "listing_id", "silver_listings", WARN),
    fail_where(
        "silver_listings", "free_night", "price_per_night", "price_per_night <= 0", WARN
    ),
    relationship("silver_listings", "host_id", "silver_hosts", WARN),
    fail_where(
        "silver_hosts",
        "odd_rate",
        "response_rate",
        "response_rate NOT BETWEEN 0 AND 100",
        WARN,
    ),
)


def low_amount_test(threshold: float = LOW_AMOUNT) -> DataTest:
    """Build a test that warns on each raw booking with a numeric amount below ``threshold``."""
    is_low = f"try_cast(booking_amount AS double) < {threshold}"
    return fail_where("raw_bookings", "low_amount", "booking_amount", is_low, WARN)


def warn_of_low_amounts(
    raw_bookings_df: DataFrame, threshold: float = LOW_AMOUNT
) -> DataFrame:
    """Return the bookings that fail ``low_amount_test``, with raw values, and log their count."""
    low_amount_df = low_amount_test(threshold).failing_rows(
        {"raw_bookings": raw_bookings_df}
    )
    if failure_count := low_amount_df.count():
        log.warning("%d raw bookings have an amount below %s", failure_count, threshold)
    return low_amount_df.select("booking_id", "listing_id", "booking_amount")


def snapshot_tests(entity: Entity) -> list[DataTest]:
    """Return the tests an entity's history must pass right after a snapshot of its tracked columns."""
    snapshot_table = f"{entity.name}_snapshot"
    silver_table = f"silver_{entity.name}"
    key = entity.key

    def build_history_test(
        name: str, find_failures: Callable[..., DataFrame], *args: object
    ) -> DataTest:
        return DataTest(
            snapshot_table,
            name,
            key,
            lambda tables: find_failures(tables[snapshot_table], key, *args),
        )

    def find_out_of_sync_rows(tables: Tables) -> DataFrame:
        compare_cols = [key, *entity.tracked]
        open_versions_df = (
            tables[snapshot_table].filter("valid_to IS NULL").select(compare_cols)
        )
        return (
            tables[silver_table]
            .filter(F.col(key).isNotNull())
            .select(compare_cols)
            .subtract(open_versions_df)
        )

    return [
        build_history_test("one_open_version", history.keys_not_open_once),
        build_history_test("versions_adjoin", history.misaligned_versions),
        build_history_test(
            "versions_differ", history.redundant_versions, entity.tracked
        ),
        DataTest(snapshot_table, "matches_silver", key, find_out_of_sync_rows),
    ]


SNAPSHOT_TESTS = (*snapshot_tests(LISTINGS), *snapshot_tests(HOSTS))
