"""Predict the cancellation probability of each booking."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgehouse.functions.money import is_cancelled
from lodgehouse.learning.features import log_scale, with_null_flags
from lodgehouse.operators.joins import lookup
from lodgehouse.scratch import materialize

_NUMERIC_FEATURES = [
    "nights_booked",
    "booking_amount",
    "cleaning_fee",
    "service_fee",
    "price_per_night",
    "accommodates",
]


def predict_cancellations(
    bookings: DataFrame, listings: DataFrame, hosts: DataFrame, holdout_start: date
) -> DataFrame:
    """Predict a cancellation ``probability`` for each current booking with a non-null ID.

    Fits a logistic model on stay length and cost, listing price and capacity, and host attributes.
    Only stays that begin before ``holdout_start`` are used for training. The rest are flagged
    ``is_holdout``, so the model is evaluated on a later period, as it would be in production.
    """
    listing_features = lookup(
        listings.select("listing_id", "host_id", "price_per_night", "accommodates"),
        hosts.select("host_id", "is_superhost", "response_rate"),
        ["host_id"],
    )
    features = {
        **{name: log_scale(name) for name in _NUMERIC_FEATURES},
        "is_superhost": F.col("is_superhost"),
        "response_rate": F.when(
            F.col("response_rate").between(0, 100), F.col("response_rate")
        ),
    }
    df = lookup(
        bookings.filter("booking_id IS NOT NULL"), listing_features, ["listing_id"]
    ).select(
        "booking_id",
        F.coalesce(F.col("booking_date") >= F.lit(holdout_start), F.lit(True)).alias(
            "is_holdout"
        ),
        is_cancelled().alias("cancelled"),
        *(value.alias(name) for name, value in features.items()),
    )
    df = materialize(df, "cancellation-features")
    log_odds = _fit_log_odds(
        df.filter("NOT is_holdout"), with_null_flags(list(features))
    )
    probability = 1 / (1 + F.exp(-log_odds))
    return df.select(
        "booking_id", "is_holdout", "cancelled", probability.alias("probability")
    )


def _fit_log_odds(train_df: DataFrame, features: Sequence[Column]) -> Column:
    """Fit a linear model and return an expression for the log odds of ``cancelled``.

    Uses linear discriminant analysis coefficients, obtained by rescaling a least-squares fit. See
    Haggstrom, "Logistic Regression and Discriminant Analysis by Ordinary Least Squares" (1983).
    This takes three scans, whereas maximum likelihood would cache the data for dozens of passes.
    """
    n_total, n_positive = train_df.agg(F.count("*"), F.count_if("cancelled")).first()
    n_negative = n_total - n_positive
    if not n_positive or not n_negative:
        # With fewer than two classes there is nothing to fit, so use the smoothed base rate.
        return F.lit(math.log((n_positive + 1) / (n_negative + 1)))

    labeled_df = train_df.select(
        F.col("cancelled").cast("double").alias("label"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    model = LinearRegression(regParam=1e-4, solver="normal").fit(labeled_df)
    # Score with a column expression to stay in codegen and avoid serializing the model to tasks.
    weights = model.coefficients.toArray().tolist()
    prediction = sum(map(operator.mul, features, weights), F.lit(model.intercept))
    offset = (
        math.log(n_positive / n_negative)
        + (n_total / n_positive - n_total / n_negative) / 2
    )
    return offset + (prediction - 0.5) / model.summary.meanSquaredError
