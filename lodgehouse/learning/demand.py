"""Forecast daily new bookings per country."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgehouse.operators.joins import lookup
from lodgehouse.scratch import materialize

# Estimate the level over four weeks and use a 52-week seasonal lag so that weekdays align.
_LEVEL_DAYS = 28
_YEAR_DAYS = 364
# Number of bookings above which a country's own weekday and seasonal estimates outweigh the priors.
_PRIOR_BOOKINGS = 300


def forecast_demand(
    bookings: DataFrame, listings: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily new bookings for ``horizon_days`` from ``start_date``, using earlier bookings.

    Each forecast is the product of the country's recent daily level, a seasonal factor from the
    same period last year, and a weekday factor. Estimates from sparse data are shrunk toward no
    seasonality and toward the global weekday pattern. The model uses only aggregations, so all
    countries are fitted at once.
    """
    offset = F.date_diff("created_at", F.lit(start_date)).alias("offset")
    per_listing = bookings.groupBy("listing_id", offset).count().filter("offset < 0")
    countries = listings.select("listing_id", "country").filter("country IS NOT NULL")
    daily = lookup(per_listing, countries, ["listing_id"], "inner").groupBy(
        "country", "offset"
    )
    daily = daily.agg(F.sum("count").alias("count"))

    weekday_counts = [
        _sum_bookings_where(F.pmod("offset", F.lit(7)) == day) for day in range(7)
    ]
    stats_df = daily.groupBy("country").agg(
        F.sum("count").alias("training_bookings"),
        (-F.min("offset")).alias("known_days"),
        _sum_bookings_between(-_LEVEL_DAYS, 0).alias("recent"),
        _sum_bookings_between(-_YEAR_DAYS - _LEVEL_DAYS, -_YEAR_DAYS).alias(
            "year_ago_before"
        ),
        _sum_bookings_between(-_YEAR_DAYS, -_YEAR_DAYS + _LEVEL_DAYS).alias(
            "year_ago_after"
        ),
        F.array(*weekday_counts).alias("week"),
    )
    stats_df = materialize(stats_df, "demand-fit")
    global_shares = [
        (F.sum(F.col("week")[day]) + 1) / (F.sum("training_bookings") + 7)
        for day in range(7)
    ]
    stats_df = stats_df.withColumn(
        "common_week", stats_df.agg(F.array(*global_shares)).scalar()
    )

    level = F.col("recent") / F.least("known_days", F.lit(_LEVEL_DAYS))
    ratio = F.expr(
        f"(year_ago_after + {_PRIOR_BOOKINGS}) / (year_ago_before + {_PRIOR_BOOKINGS})"
    )
    seasonal_factor = F.when(
        F.col("known_days") >= _YEAR_DAYS + _LEVEL_DAYS, ratio
    ).otherwise(1.0)
    weekday = F.col("ahead") % 7
    weekday_share = (
        F.get("week", weekday) + _PRIOR_BOOKINGS * F.get("common_week", weekday)
    ) / (F.col("training_bookings") + _PRIOR_BOOKINGS)
    return stats_df.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    ).select(
        "country",
        F.date_add(F.lit(start_date), "ahead").alias("forecast_date"),
        "training_bookings",
        (level * seasonal_factor * 7 * weekday_share).alias("forecast"),
    )


def _sum_bookings_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _sum_bookings_between(start_offset: int, end_offset: int) -> Column:
    return _sum_bookings_where(
        (F.col("offset") >= start_offset) & (F.col("offset") < end_offset)
    )
