"""Common exploratory queries: filtering, sorting, previewing and tracing keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.functions.columns import trim_upper
from lodgehouse.operators.frames import union_with_labels
from lodgehouse.operators.joins import lookup
from lodgehouse.operators.ordered import running_total


def filter_by_min_nights(bookings: DataFrame, min_nights: int = 2) -> DataFrame:
    """Return bookings of at least ``min_nights`` nights."""
    return bookings.filter(F.col("nights_booked") >= min_nights)


def filter_by_stay_length(bookings: DataFrame, flag: int = 2) -> DataFrame:
    """Return multi-night stays, shortest first, if ``flag`` is 1; otherwise one-night stays."""
    if flag == 1:
        return sort_skew_aware(bookings.filter("nights_booked > 1"), "nights_booked")
    # All these rows have the same stay length, so no sort is needed.
    return bookings.filter("nights_booked = 1")


def sort_skew_aware(df: DataFrame, column: str) -> DataFrame:
    """Sort ascending, nulls first, salting by partition id so a hot key can span several tasks."""
    salted = df.withColumn("_origin", F.spark_partition_id())
    return salted.orderBy(column, "_origin").drop("_origin")


def sort_with_rank(df: DataFrame, column: str) -> DataFrame:
    """Sort by ``column`` and prepend a ``sort_rank`` column, equivalent to SQL ``RANK()``."""
    counts = df.groupBy(column).agg(F.count("*").alias("_rows"))
    ranks = running_total(counts, [], column, "_rows", "_through")
    ranks = ranks.selectExpr(column, "_through - _rows + 1 AS sort_rank")
    # Capture the partition id before the join, which co-locates equal values.
    salted = df.withColumn("_origin", F.spark_partition_id())
    ranked = lookup(salted, ranks, [column], null_safe=[column])
    return ranked.orderBy("sort_rank", "_origin").select("sort_rank", *df.columns)


def preview(df: DataFrame, key: str, limit: int = 7) -> DataFrame:
    """Return the first ``limit`` rows with non-null keys, ordered by key for reproducibility."""
    return df.filter(F.col(key).isNotNull()).orderBy(key).limit(limit)


def filter_to_smallest_keys(df: DataFrame, key: str, num_keys: int) -> DataFrame:
    """Keep all rows for the ``num_keys`` smallest non-null keys, so a preview can skip the rest."""
    smallest_keys = preview(df.select(key).distinct(), key, num_keys)
    return df.join(F.broadcast(smallest_keys), key, "semi")


def trace_keys(
    layers: Mapping[str, DataFrame], key: str, values: Sequence
) -> DataFrame:
    """Return the rows with the given keys from every layer, labelled with their ``table_name``.

    All layers must have the same columns.
    """
    return union_with_labels(layers, "table_name").filter(F.col(key).isin(list(values)))


def count_by_normalised_location(listings: DataFrame) -> DataFrame:
    """Count listings and distinct raw city spellings per trimmed, upper-cased location."""
    spelling_counts = listings.groupBy(
        "country", F.col("city").alias("spelling")
    ).count()
    normalised_location = [
        trim_upper("country").alias("country"),
        trim_upper("spelling").alias("city"),
    ]
    return spelling_counts.groupBy(*normalised_location).agg(
        F.sum("count").alias("listings"),
        F.count_distinct("spelling").alias("city_spellings"),
    )
