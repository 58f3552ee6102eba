"""Tests that every report includes amounts that overflow a decimal. The amounts are synthetic."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from lodgehouse.entities import BOOKINGS, HOSTS, LISTINGS
from lodgehouse.functions.money import with_combined_revenue
from lodgehouse.queries import data_quality, reports, stream_path
from lodgehouse.streaming.bookings import daily_revenue
from tests.support import make_raw_df, make_raw_table, collect_rows


def make_booking(key, amount, day="2025-01-01"):
    fields = {"listing_id": "1", "booking_date": "2025-03-01", "nights_booked": "2"}
    return fields | {"booking_id": key, "booking_amount": amount, "day": day}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("outsized")
    tables = {
        BOOKINGS: [
            make_booking("A", "1e26"),
            make_booking("a", "10", "2025-01-02"),
            make_booking("b", "4e25"),
        ],
        LISTINGS: [{"listing_id": "1", "host_id": "7", "day": "2025-01-01"}],
        HOSTS: [{"host_id": "7", "day": "2025-01-01"}],
    }
    for entity, records in tables.items():
        pq.write_table(
            make_raw_table(entity, records), path / f"raw_{entity.name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (reports.revenue_rollup, "revenue", 2.8e26),
        (reports.host_scorecard, "revenue", 2.8e26),
        (reports.top_listings_per_city, "revenue", 2.8e26),
        (reports.city_revenue_trend, "revenue_7d", 2.8e26),
        (reports.revenue_restatement, "revenue_now", 2.8e26),
        (reports.amount_basis_audit, "total_amount_sum", 2.8e26),
        (reports.city_yield, "revenue", 2.8e26),
        (stream_path.stream_daily_revenue, "revenue", 2.8e26),
        (data_quality.booking_id_variants, "surplus_revenue", 2e26),
    ],
)
def test_amount_exceeding_decimal_range_is_reported(
    spark, folder, query, column, expected
):
    assert collect_rows(query(spark, folder), column)[-1] == (pytest.approx(expected),)


def test_retracting_overflow_and_nan_amounts_restores_exact_revenue(spark, warehouse):
    raw_table = warehouse.raw(BOOKINGS)

    def ingest_and_get_revenue(day, **amounts):
        raw_table.append(
            make_raw_df(
                spark, BOOKINGS, [make_booking(*item, day) for item in amounts.items()]
            )
        )
        totals_df = with_combined_revenue(
            daily_revenue(warehouse, raw_table.read_stream()).read()
        )
        ((booking_date, count, revenue),) = collect_rows(
            totals_df, "booking_date", "bookings", "revenue"
        )
        assert (booking_date, count) == (date(2025, 3, 1), 3)
        return revenue

    assert math.isnan(
        ingest_and_get_revenue("2025-01-01", a="1e26", b="NaN", c="10.01")
    )
    assert ingest_and_get_revenue("2025-01-02", b="1") == 2e26
    assert ingest_and_get_revenue("2025-01-03", a="2") == 26.02
