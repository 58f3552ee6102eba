"""Tests for result ordering and brute-force checks of reports that SQL cannot express."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from lodgehouse.analytics import amounts, price_index, sketches, stays
from lodgehouse.entities import BOOKINGS
from lodgehouse.operators.frames import create_small_df
from lodgehouse.queries import exploration, reports
from lodgehouse.queries.inputs import read_current
from lodgehouse.queries.statements import with_shared_views
from tests.support import (
    at,
    sort_nulls_first,
    collect_rows,
    run_sql,
    reference_connected_components,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, folders):
    return folders[request.param]


def select(folder, sql):
    return collect_rows(run_sql(folder, with_shared_views(sql)))


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact = select(
        folder,
        """SELECT date_trunc('month', ingested_at)::DATE AS month_start, count(*),
               count(DISTINCT booking_id), count(DISTINCT listing_id)
           FROM typed_bookings GROUP BY ROLLUP (month_start)""",
    )
    estimated = collect_rows(reports.approx_distinct_keys(spark, folder))
    for actual_row, expected_row in zip(estimated, exact, strict=True):
        assert actual_row[:2] == expected_row[:2]
        assert actual_row[2:] == pytest.approx(expected_row[2:], rel=0.03, abs=1)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = select(
        folder,
        """SELECT country, list(booking_amount ORDER BY booking_amount)
           FROM placed_bookings WHERE booking_amount IS NOT NULL GROUP BY country""",
    )
    estimated = collect_rows(reports.approx_amount_quantiles(spark, folder))
    for (country, count, *estimates), (expected_country, values) in zip(
        estimated, exact, strict=True
    ):
        assert (country, count) == (expected_country, len(values))
        for quantile, estimate in zip(
            amounts.QUANTILES.values(), estimates, strict=True
        ):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= count / 100 + 1 for rank in ranks
            )


def test_hot_key_threshold_is_inclusive(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 101 = 1 THEN -2 ELSE id END AS key"
    )
    df = spark.range(0, 200_000, numPartitions=13).selectExpr(key_expr)
    assert collect_rows(sketches.find_hot_keys(df, "key", 0.01)) == [
        (-1, 2000, 200_000)
    ]


def test_linked_host_groups_match_reference_connected_components(spark, folder):
    hosts_by_listing = defaultdict(list)
    for listing, host in select(
        folder, "SELECT DISTINCT listing_id, host_id FROM typed_listings"
    ):
        if listing is not None and host is not None:
            hosts_by_listing[listing].append(host)
    roots = reference_connected_components(
        (hosts[0], host) for hosts in hosts_by_listing.values() for host in hosts
    )
    host_counts = Counter(roots.values())
    listing_counts = Counter(roots[hosts[0]] for hosts in hosts_by_listing.values())
    expected = sort_nulls_first(
        (host, root, host_counts[root], listing_counts[root])
        for host, root in roots.items()
    )
    assert collect_rows(reports.linked_host_groups(spark, folder)) == expected


def test_price_index_matches_dense_least_squares_fit(spark, folder):
    observations = select(
        folder,
        """SELECT listing_id, date_trunc('month', ingested_at)::DATE,
               ln(arg_max(price_per_night, ingested_at))
           FROM listing_versions WHERE price_per_night > 0 GROUP BY ALL""",
    )
    month_counts = Counter(month for _, month, _ in observations)
    features = [*sorted(month_counts)[1:], *{listing for listing, _, _ in observations}]
    feature_index = {feature: index for index, feature in enumerate(features)}
    design = np.zeros((len(observations), len(features)))
    for row, (listing, month, _) in enumerate(observations):
        design[
            row,
            [feature_index[name] for name in (listing, month) if name in feature_index],
        ] = 1
    log_prices = np.array([log_price for _, _, log_price in observations])
    coefficients = np.linalg.solve(design.T @ design, design.T @ log_prices)
    effects = dict(zip(features, coefficients, strict=True))

    assert collect_rows(reports.repeat_price_index(spark, folder)) == [
        (
            month,
            month_counts[month],
            pytest.approx(100 * math.exp(effects.get(month, 0))),
        )
        for month in sorted(month_counts)
    ]


def test_price_index_links_months_transitively_and_is_null_for_disconnected_months(
    spark,
):
    prices = {
        1: {1: 100.0, 3: 110.0},
        2: {3: 50.0, 2: 60.0, 4: float("inf")},
        3: {5: 10.0, 6: 20.0, 1: float("nan")},
    }
    rows = [
        (key, at(f"2025-0{m}-09"), p) for key in prices for m, p in prices[key].items()
    ]
    schema = "listing_id int, ingested_at timestamp, price_per_night double"
    versions_df = create_small_df(spark, rows, schema)
    assert collect_rows(price_index.compute_repeat_price_index(versions_df)) == [
        (date(2025, 1, 1), 1, 100.0),
        (date(2025, 2, 1), 1, pytest.approx(132.0)),
        (date(2025, 3, 1), 2, pytest.approx(110.0)),
        (date(2025, 5, 1), 1, None),
        (date(2025, 6, 1), 1, None),
    ]


def test_occupancy_and_overlaps_support_dates_up_to_max_date(spark):
    days = [
        "2025-01-30",
        "100000-02-28",
        "100000-02-28",
        "5881580-07-11",
        "5881580-07-10",
    ]
    bookings_df = create_small_df(
        spark, enumerate(days), "booking_id int, day string"
    ).selectExpr(
        "booking_id",
        "1 AS listing_id",
        "cast(day AS date) AS booking_date",
        "3 AS nights_booked",
        "80D AS booking_amount",
        "'confirmed' AS booking_status",
    )
    occupancy_df = stays.compute_listing_occupancy(bookings_df)
    assert collect_rows(
        occupancy_df.selectExpr("string(month_start)", "booked_nights", "occupancy")
    ) == [
        ("+100000-02-01", 4, 2 / 29),
        ("+100000-03-01", 2, 1 / 31),
        ("+5881580-07-01", 6, 4 / 31),
        ("2025-01-01", 2, 2 / 31),
        ("2025-02-01", 1, 1 / 28),
    ]
    overlaps_df = stays.find_overlapping_stays(bookings_df)
    assert collect_rows(
        overlaps_df.selectExpr("booking_id", "string(checkout_date)", "overlap_count")
    ) == [
        (1, "+100000-03-02", 1),
        (2, "+100000-03-02", 1),
        (3, None, 1),
        (4, None, 1),
    ]


@pytest.mark.parametrize(
    "columns", [["booking_id", "BOOKING_AMOUNT", "Booking_Status"], ["*"]]
)
def test_projection_supports_mixed_case_names_and_wildcard(spark, folders, columns):
    (bookings_df,) = read_current(spark, folders["sample"], BOOKINGS)
    projected_df = exploration.project_columns(spark, folders["sample"], columns)
    assert collect_rows(projected_df) == collect_rows(bookings_df.selectExpr(*columns))


def test_sorted_results_are_returned_in_order(spark, folders, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = exploration.sort_rows(spark, folders["awkward"]).toArrow()
    ids = [(listing_id,) for listing_id in result["listing_id"].to_pylist()]
    assert ids == sort_nulls_first(ids)
    assert result["sort_rank"].to_pylist() == [ids.index(key) + 1 for key in ids]

    multi_night_bookings = exploration.flag_filter(
        spark, folders["awkward"], flag=1
    ).toArrow()
    nights = [(count,) for count in multi_night_bookings["nights_booked"].to_pylist()]
    sql = "SELECT nights_booked FROM current_bookings WHERE nights_booked > 1"
    assert nights == select(folders["awkward"], sql)
