"""Table row and key counts, and the not-null and unique key tests derived without another scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.operators.frames import union_with_labels
from lodgehouse.operators.repeats import (
    should_split_duplicates,
    split_duplicate_candidates,
)
from lodgehouse.quality.checks import ERROR, Tables, status
from lodgehouse.session import map_concurrently

# Ingestion timestamp columns. The marts store the booking's timestamp under different names.
_LOAD_TIME_COLUMNS = ("ingested_at", "last_sync_time", "booking_ingested_at")


def compute_table_statistics(tables: Tables) -> DataFrame:
    """Compute exact row and key counts for each table, using its first column as the key.

    Returns one row per table, including empty tables: ``table_name``, the key's ``column_name``,
    ``total_rows``, ``null_key_rows``, ``distinct_keys`` and ``repeated_keys`` (both excluding null
    keys), and ``last_ingested_at``. For large tables, only candidate duplicate keys are grouped,
    and the search for those candidates runs eagerly.
    """
    spark = next(iter(tables.values())).sparkSession

    def compute_stats(df: DataFrame) -> DataFrame:
        key = df.columns[0]
        load_time_expr = next(
            (name for name in _LOAD_TIME_COLUMNS if name in df.columns),
            "timestamp(NULL)",
        )
        keyed_df = df.select(
            F.col(key).alias("key"), F.expr(load_time_expr).alias("loaded")
        )
        counts_df = (
            _count_from_duplicates(keyed_df)
            if should_split_duplicates(df)
            else _count_by_key(keyed_df)
        )
        return counts_df.select(F.lit(key).alias("column_name"), "*")

    stats_dfs = map_concurrently(spark, compute_stats, tables.values(), at_once=5)
    return union_with_labels(dict(zip(tables, stats_dfs, strict=True)), "table_name")


def build_key_test_report(stats_df: DataFrame) -> DataFrame:
    """Derive the ``checks.not_null`` and ``checks.unique`` results for each table's key."""
    results_df = stats_df.selectExpr(
        "table_name",
        "column_name",
        "stack(2, 'not_null', null_key_rows, 'unique', repeated_keys) AS (test_name, failures)",
    )
    return results_df.select(
        "table_name", "test_name", "column_name", "failures", status(ERROR)
    )


def _count_by_key(keyed_df: DataFrame) -> DataFrame:
    key_counts_df = keyed_df.groupBy("key").agg(
        F.expr("count(*) AS occurrences"), F.expr("max(loaded) AS loaded")
    )
    return key_counts_df.selectExpr(
        "coalesce(sum(occurrences), 0) AS total_rows",
        "coalesce(sum(occurrences) FILTER (WHERE key IS NULL), 0) AS null_key_rows",
        "count(key) AS distinct_keys",
        "count(key) FILTER (WHERE occurrences > 1) AS repeated_keys",
        "max(loaded) AS last_ingested_at",
    )


def _count_from_duplicates(keyed_df: DataFrame) -> DataFrame:
    """Compute the ``_count_by_key`` result by subtracting duplicates from the non-null key count."""
    totals_df = keyed_df.selectExpr(
        "count(*)", "count(key)", "unix_micros(timestamp(max(loaded)))"
    )
    total_count, non_null_count, last_ingested_micros = totals_df.first()
    keys_df = keyed_df.select("key").filter("key IS NOT NULL")
    candidates_df, _ = split_duplicate_candidates(keys_df, ["key"], non_null_count)
    key_counts_df = candidates_df.groupBy("key").count()
    counts_df = key_counts_df.selectExpr(
        f"{total_count}L AS total_rows",
        f"{total_count - non_null_count}L AS null_key_rows",
        f"{non_null_count}L - coalesce(sum(count - 1), 0) AS distinct_keys",
        "count_if(count > 1) AS repeated_keys",
    )
    return counts_df.withColumn(
        "last_ingested_at", F.timestamp_micros(F.lit(last_ingested_micros).cast("long"))
    )
