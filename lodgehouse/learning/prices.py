"""Predict nightly prices from listing attributes, for imputation and outlier detection."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.functions.columns import is_usable_price, trim_upper
from lodgehouse.learning.features import clamp, log_scale, with_null_flags
from lodgehouse.operators.joins import lookup
from lodgehouse.scratch import materialize

_NUMERIC_FEATURES = ["accommodates", "bedrooms", "bathrooms"]
_CATEGORICAL_FEATURES = ["property_type", "room_type", "country"]
_LOCATION_COLUMNS = ["country", "city"]

# Shrink each city's premium toward zero, as if it had this many extra listings with zero residual.
_CITY_PRIOR_LISTINGS = 2
# Clip log-price residuals so that outliers, such as prices in cents, barely affect a city premium.
_MAX_RESIDUAL = 1.0


def predict_prices(listings: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Compute a positive ``predicted_price`` for each current listing.

    Log price is modeled by ridge regression on size, property type, room type and country, plus a
    per-city premium. Premiums use an aggregation and a join, so they scale to any number of cities.
    Listings whose ID is divisible by ``holdout_every`` are flagged ``is_holdout`` and excluded
    from training.
    """
    df = listings.filter("listing_id IS NOT NULL").select(
        "listing_id",
        (F.col("listing_id") % holdout_every == 0).alias("is_holdout"),
        "price_per_night",
        *(log_scale(name).alias(name) for name in _NUMERIC_FEATURES),
        *(trim_upper(name).alias(name) for name in [*_CATEGORICAL_FEATURES, "city"]),
    )
    is_training = ~F.col("is_holdout") & is_usable_price("price_per_night")
    size_features = {
        f"size_{i}": value for i, value in enumerate(with_null_flags(_NUMERIC_FEATURES))
    }
    label = F.when(is_training, F.log("price_per_night"))
    df = materialize(df, "price-features").withColumns(
        {"label": label, **size_features}
    )
    df = FeatureHasher(
        inputCols=_CATEGORICAL_FEATURES, outputCol="kinds", numFeatures=512
    ).transform(df)
    df = VectorAssembler(
        inputCols=[*size_features, "kinds"], outputCol="features"
    ).transform(df)

    train_df = df.filter(is_training)
    if train_df.isEmpty():
        predictions = df.withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(regParam=0.002, solver="normal")
            .fit(train_df)
            .transform(df)
        )

    residual = clamp(F.col("label") - F.col("prediction"), _MAX_RESIDUAL)
    premium = F.sum(residual) / (F.count("*") + _CITY_PRIOR_LISTINGS)
    city_premiums = (
        predictions.filter(is_training)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(premium.alias("premium"))
    )
    log_price = F.col("prediction") + F.coalesce("premium", F.lit(0.0))
    return lookup(
        predictions, city_premiums, _LOCATION_COLUMNS, null_safe=_LOCATION_COLUMNS
    ).select(
        "listing_id",
        "is_holdout",
        "price_per_night",
        # exp() overflows to infinity above about 709.
        F.exp(clamp(log_price, 700.0)).alias("predicted_price"),
    )
