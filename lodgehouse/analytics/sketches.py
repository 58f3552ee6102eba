"""Low-cost statistics on typed raw bookings, using fixed-size mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.functions.columns import month_start

# 2**14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14


def approx_distinct_keys(bookings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct bookings and listings per ingestion month.

    The row with a null ``month_start`` covers the whole table. It merges the monthly HyperLogLog
    sketches, so a key seen in several months is counted once.
    """
    keys_by_metric = {"approx_bookings": "booking_id", "approx_listings": "listing_id"}
    sketches = [
        # Hash the keys first, because HLL sketches ignore empty strings.
        F.hll_sketch_agg(
            F.when(F.col(key).isNotNull(), F.xxhash64(key)), _HLL_PRECISION
        ).alias(key)
        for key in keys_by_metric.values()
    ]
    month = month_start("ingested_at").alias("month_start")
    monthly = bookings.groupBy(month).agg(F.count("*").alias("total_rows"), *sketches)
    overall = monthly.agg(
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("total_rows"),
        *(F.hll_union_agg(key).alias(key) for key in keys_by_metric.values()),
    )
    return monthly.unionByName(overall, allowMissingColumns=True).select(
        "month_start",
        "total_rows",
        *(
            F.hll_sketch_estimate(key).alias(metric)
            for metric, key in keys_by_metric.items()
        ),
    )


def find_hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of the rows with a non-null key.

    A frequent-items sketch produces a small candidate set with no false negatives. Only the
    candidates are then counted, so the shuffle stays small regardless of key cardinality.
    """
    keys = df.select(key).filter(F.col(key).isNotNull())
    candidates = keys.freqItems([key], min_share / 2).scalar()
    counts = keys.select(
        F.when(F.array_contains(candidates, F.col(key)), F.col(key)).alias(key)
    )
    counts = counts.groupBy(key).agg(F.count("*").alias("approx_rows"))
    summary = counts.agg(
        F.collect_list(F.struct(key, "approx_rows")).alias("candidates"),
        F.sum("approx_rows").alias("total_rows"),
    )
    candidate_counts = summary.select(F.inline("candidates"), "total_rows").filter(
        F.col(key).isNotNull()
    )
    return candidate_counts.filter(
        F.col("approx_rows") / F.col("total_rows") >= min_share
    )
