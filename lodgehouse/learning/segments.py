"""Segment listings by clustering, as a richer alternative to the three price tags."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.functions.columns import all_of, is_finite, is_usable_price
from lodgehouse.scratch import materialize

_SIZE_FEATURES = ["accommodates", "bedrooms", "bathrooms"]
_FEATURES = [*_SIZE_FEATURES, "log_price"]


def cluster_listings(
    listings: DataFrame, segments: int = 6, seed: int = 7
) -> DataFrame:
    """Cluster current listings with k-means on standardized size features and log price.

    Returns each valid listing's ``segment`` and its ``distance`` from that segment's centroid.
    """
    is_valid = all_of(
        [*map(is_finite, _SIZE_FEATURES), is_usable_price("price_per_night")]
    )
    df = listings.filter(F.col("listing_id").isNotNull() & is_valid)
    df = df.select(
        "listing_id", *_SIZE_FEATURES, F.log("price_per_night").alias("log_price")
    )
    df = materialize(df, "segment-features")

    # Max-abs scale the sizes so their squares cannot overflow. Standardization cancels this out.
    max_abs = df.agg(
        *(F.max(F.abs(F.col(name).cast("double"))) for name in _SIZE_FEATURES)
    ).first()
    scales = zip(_SIZE_FEATURES, max_abs, strict=True)
    df = df.withColumns({name: F.col(name) / (scale or 1.0) for name, scale in scales})
    means, stddevs = df.agg(
        F.array(*map(F.avg, _FEATURES)), F.array(*map(F.stddev_pop, _FEATURES))
    ).first()
    if means[0] is None:
        return df.selectExpr("listing_id", "0 AS segment", "0D AS distance")
    standardized = [
        ((F.col(name) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
        for name, mean, stddev in zip(_FEATURES, means, stddevs, strict=True)
    ]
    features_df = df.select("listing_id", *standardized)
    features_df = features_df.withColumn(
        "features", array_to_vector(F.array(*_FEATURES))
    )
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    )
    clustered_df = kmeans.fit(features_df).transform(features_df)

    # Recompute the centroids (one row per segment), as the model's lag the assignments by one step.
    centroids = clustered_df.groupBy("segment").agg(
        F.array(*map(F.avg, _FEATURES)).alias("centre")
    )
    squared_diffs = [
        (F.col(name) - F.col("centre")[i]) ** 2 for i, name in enumerate(_FEATURES)
    ]
    joined_df = clustered_df.join(F.broadcast(centroids), "segment")
    return joined_df.select(
        "listing_id", "segment", F.sqrt(sum(squared_diffs)).alias("distance")
    )
