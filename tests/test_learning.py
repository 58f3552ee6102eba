"""Tests for the ML models: holdout accuracy, data leakage and valid output on edge-case input."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodgehouse.entities import BOOKINGS, HOSTS, LISTINGS
from lodgehouse.learning import cancellations, demand, prices, segments
from lodgehouse.operators.frames import create_small_df
from lodgehouse.queries import reports
from lodgehouse.queries.inputs import read_current
from lodgehouse.queries.statements import with_shared_views
from tests.support import assert_same_table, data_folder, collect_rows, run_sql


@pytest.fixture
def large():
    return data_folder("sf0.1")


def select(folder, sql):
    return run_sql(folder, with_shared_views(sql)).to_pandas()


def test_clustering_converges_with_low_inertia(spark, large):
    result_pdf = (
        reports.listing_segments(spark, large)
        .toArrow()
        .to_pandas()
        .sort_values("listing_id")
    )
    features = select(
        large,
        """SELECT listing_id, accommodates, bedrooms, bathrooms, ln(price_per_night)
           FROM current_listings WHERE listing_id IS NOT NULL AND price_per_night > 0 ORDER BY 1""",
    ).dropna()
    assert result_pdf["listing_id"].tolist() == features.pop("listing_id").tolist()

    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    labels = result_pdf["segment"].to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert result_pdf["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(points)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (result_pdf["distance"] ** 2).sum() <= 0.35 * (points**2).sum()


def test_identical_listings_share_one_segment(spark):
    valid_rows = [(listing_id, 2, 0.1, 1.0, 80.1) for listing_id in range(7)]
    invalid_rows = [
        (7, 2, float("nan"), 1.0, 80.0),
        (8, 2, 1.0, 1.0, 0.0),
        (None, 2, 1.0, 1.0, 80.0),
    ]
    size_fields = "accommodates int, bedrooms double, bathrooms double"
    schema = f"listing_id bigint, {size_fields}, price_per_night double"
    listings = create_small_df(spark, valid_rows + invalid_rows, schema)
    assert collect_rows(segments.cluster_listings(listings)) == [
        (listing_id, 0, 0.0) for listing_id in range(7)
    ]


def test_size_outlier_gets_its_own_segment(spark):
    listings = spark.range(20).selectExpr(
        "id AS listing_id",
        "2 AS accommodates",
        "if(id = 0, 1e308, 1D) AS bedrooms",
        "1D AS bathrooms",
        "80D AS price_per_night",
    )
    outlier_segment, *other_segments = (
        row[1] for row in collect_rows(segments.cluster_listings(listings))
    )
    assert len(set(other_segments)) == 1
    assert outlier_segment not in other_segments


def test_price_model_beats_median_baseline_on_holdout(spark, large):
    result_pdf = (
        reports.price_model(spark, large)
        .toArrow()
        .to_pandas()
        .query("price_per_night > 0")
    )
    holdout_pdf = result_pdf[result_pdf.is_holdout]
    median = result_pdf[~result_pdf.is_holdout].price_per_night.median()
    error = (
        np.log(holdout_pdf.predicted_price / holdout_pdf.price_per_night).abs().mean()
    )
    assert error <= 0.8 * np.log(median / holdout_pdf.price_per_night).abs().mean()


def test_cancellation_model_meets_auc_threshold_on_holdout(spark, large):
    holdout_pdf = (
        reports.cancellation_model(spark, large)
        .where("is_holdout")
        .toArrow()
        .to_pandas()
    )
    positives = holdout_pdf.cancelled.sum()
    negatives = (~holdout_pdf.cancelled).sum()
    rank_sum = holdout_pdf.probability.rank()[holdout_pdf.cancelled].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.62


def test_forecast_beats_yearly_mean_baseline(spark, large):
    daily_pdf = select(
        large,
        """SELECT country, created_at::DATE AS forecast_date, count(*) AS actual
           FROM placed_bookings WHERE country IS NOT NULL AND created_at IS NOT NULL
           GROUP BY ALL""",
    )
    training_pdf = daily_pdf[daily_pdf.forecast_date < date(2025, 12, 1)]
    last_year_pdf = training_pdf[training_pdf.forecast_date >= date(2024, 12, 2)]
    result_pdf = reports.booking_demand_forecast(spark, large).toArrow().to_pandas()
    result_pdf = pd.merge(result_pdf, daily_pdf, how="left").fillna({"actual": 0})

    totals = training_pdf.groupby("country").actual.sum()
    assert len(result_pdf) == 28 * len(totals)
    assert (
        result_pdf.training_bookings.tolist() == result_pdf.country.map(totals).tolist()
    )
    yearly_mean = result_pdf.country.map(
        last_year_pdf.groupby("country").actual.sum() / 364
    ).fillna(0)
    error = (result_pdf.forecast - result_pdf.actual).abs().sum()
    assert error <= 0.85 * (yearly_mean - result_pdf.actual).abs().sum()


def test_holdout_prices_do_not_leak_into_predictions(spark, folders):
    (listings,) = read_current(spark, folders["sample"], LISTINGS)
    masked_price = F.expr("if(listing_id % 5 = 0, 1, price_per_night)")
    input_dfs = (listings, listings.withColumn("price_per_night", masked_price))
    assert_same_table(
        *(prices.predict_prices(df).drop("price_per_night") for df in input_dfs)
    )


def test_holdout_statuses_do_not_leak_into_probabilities(spark, folders):
    bookings, *dimension_dfs = read_current(
        spark, folders["sample"], BOOKINGS, LISTINGS, HOSTS
    )
    masked_status = F.expr(
        "if(booking_date < '2025-10-01', booking_status, 'cancelled')"
    )

    def predict_probabilities(df):
        predictions_df = cancellations.predict_cancellations(
            df, *dimension_dfs, date(2025, 10, 1)
        )
        return dict(collect_rows(predictions_df, "booking_id", "probability"))

    masked_df = bookings.withColumn("booking_status", masked_status)
    assert predict_probabilities(bookings) == pytest.approx(
        predict_probabilities(masked_df), abs=1e-9
    )


def test_future_bookings_do_not_leak_into_forecast(spark, folders):
    bookings, listings = read_current(spark, folders["sample"], BOOKINGS, LISTINGS)
    input_dfs = (bookings, bookings.where("created_at < '2025-12-01'"))
    assert_same_table(
        *(demand.forecast_demand(df, listings, date(2025, 12, 1)) for df in input_dfs)
    )


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize(
    ("query", "is_sane", "expected_rows"),
    [
        (
            reports.listing_segments,
            "segment BETWEEN 0 AND 5 AND distance < 100",
            """SELECT count(listing_id + accommodates + bedrooms + bathrooms)
               FROM current_listings WHERE price_per_night > 0""",
        ),
        (
            reports.price_model,
            "predicted_price > 0 AND predicted_price < 1e6",
            "SELECT count(listing_id) FROM current_listings",
        ),
        (
            reports.cancellation_model,
            "probability BETWEEN 0 AND 1",
            "SELECT count(booking_id) FROM current_bookings",
        ),
        (
            reports.booking_demand_forecast,
            "forecast BETWEEN 0 AND 1e6",
            """SELECT 28 * count(DISTINCT country)
               FROM placed_bookings WHERE created_at < '2025-12-01'""",
        ),
    ],
    ids=["segments", "prices", "cancellations", "demand"],
)
def test_every_row_gets_a_prediction_in_valid_range(
    spark, folders, data, query, is_sane, expected_rows
):
    check_results = collect_rows(query(spark, folders[data]).selectExpr(is_sane))
    assert check_results == [(True,)] * select(folders[data], expected_rows).iat[0, 0]


def test_clustering_separates_distinct_extreme_sizes(spark):
    rows = [
        (listing_id, 2, 1e150 if listing_id % 2 else 1e300, 1.0, 90.0)
        for listing_id in range(8)
    ]
    size_fields = "accommodates int, bedrooms double, bathrooms double"
    listings = create_small_df(
        spark, rows, f"listing_id int, {size_fields}, price_per_night double"
    )
    result_df = segments.cluster_listings(listings, segments=2).selectExpr(
        "listing_id % 2", "segment"
    )
    assert set(collect_rows(result_df)) in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})
