"""Incremental load operators: filter by watermark, deduplicate by key and upsert."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgehouse.operators.joins import lookup, sift
from lodgehouse.operators.packing import choose_group_count, packed_latest_per_key
from lodgehouse.operators.repeats import (
    should_split_duplicates,
    split_duplicate_candidates,
)
from lodgehouse.scratch import materialize

# Cursor column for incremental loads. Unlike creation time, it also advances for late records.
CURSOR_COLUMN = "ingested_at"

# High-water mark of an empty table.
INITIAL_WATERMARK = datetime(1900, 1, 1, tzinfo=UTC)


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate keys, which would make a merge ambiguous."""


def high_water_mark(target: DataFrame, cursor: str = CURSOR_COLUMN) -> DataFrame:
    """Return one row with the maximum cursor value as ``mark`` (1900-01-01 for an empty table)."""
    return target.agg(F.coalesce(F.max(cursor), F.lit(INITIAL_WATERMARK)).alias("mark"))


def filter_above_watermark(
    source: DataFrame, target: DataFrame, cursor: str = CURSOR_COLUMN
) -> DataFrame:
    """Return source rows strictly above the target's watermark, with Parquet predicate pushdown."""
    return source.filter(F.col(cursor) > high_water_mark(target, cursor).scalar())


def filter_ingested_after(df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return rows ingested strictly after ``watermark``, or all rows if it is None."""
    return (
        df if watermark is None else df.filter(F.col(CURSOR_COLUMN) > F.lit(watermark))
    )


def ingested_before(day: date) -> Column:
    """Build a predicate for rows ingested before the start of ``day`` in UTC."""
    return F.col(CURSOR_COLUMN) < F.lit(datetime.combine(day, time.min, UTC))


def ingested_on(days: Iterable[date]) -> Column:
    """Build a predicate for rows ingested on any of ``days``. Supports Parquet pushdown."""
    condition = F.lit(False)
    for day in days:
        condition |= ~ingested_before(day) & ingested_before(day + timedelta(days=1))
    return condition


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, ranking nulls lowest. Null is a valid key.

    Spark plans the filter as a window group limit before and after the shuffle, so each input
    partition shuffles only one row per key, even for hot keys.
    """
    latest_first = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in order_by)
    )
    ranked = df.withColumn("_place", F.row_number().over(latest_first))
    return ranked.filter("_place = 1").drop("_place")


def get_latest_stored_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate a deterministic input like ``get_latest_per_key``, scanning its keys eagerly.

    For large inputs, nearly all rows with a unique key skip the sort and shuffle. The rest are
    shuffled in compressed columnar form when their data types and row count allow it.
    """
    if not should_split_duplicates(df):
        return get_latest_per_key(df, keys, order_by)
    row_count = df.count()
    candidates, unique_rows = split_duplicate_candidates(df, keys, row_count)
    if num_groups := choose_group_count([df], keys, row_count):
        return unique_rows.union(
            packed_latest_per_key(candidates, keys, order_by, num_groups)
        )
    return unique_rows.union(get_latest_per_key(candidates, keys, order_by))


def get_new_or_updated_rows(
    batch: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous_columns: Sequence[str] = (),
) -> DataFrame:
    """Return batch rows that have a new key or are newer than the target row by ``order_by``.

    Both sides must have unique keys. Any ``previous_columns`` are copied from the target row into
    a ``replaced`` struct, which is null for new keys.
    """
    previous_struct = (
        [F.struct(*previous_columns).alias("replaced")] if previous_columns else []
    )
    existing = target.select(
        *keys, F.struct(*order_by).alias("_rival"), *previous_struct
    )
    is_new_or_updated = F.col("_rival").isNull() | (
        F.struct(*order_by) > F.col("_rival")
    )
    return (
        lookup(batch, existing, keys, null_safe=keys)
        .filter(is_new_or_updated)
        .drop("_rival")
    )


def drop_superseded_rows(
    df: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    generation: str,
    non_null_keys: Collection[str] = (),
) -> DataFrame:
    """Drop rows whose key appears in ``changes`` with a higher ``generation``.

    ``key`` contains SQL expressions, compared with null-safe equality. List those that are never
    null in ``df`` in ``non_null_keys`` so that Spark can use bucketing on them.
    """
    aliases = {expr: f"_changed_{i}" for i, expr in enumerate([*key, generation])}
    changed = changes.selectExpr(
        *(f"{expr} AS {alias}" for expr, alias in aliases.items())
    )
    key_conditions = (
        f"{expr} {'=' if expr in non_null_keys else '<=>'} {aliases[expr]}"
        for expr in key
    )
    is_superseded = " AND ".join(
        [*key_conditions, f"{generation} < {aliases[generation]}"]
    )
    return df.join(changed, F.expr(is_superseded), "anti")


def find_outdated_keys(
    df: DataFrame, key: Sequence[str], generation: str, row_count: int
) -> DataFrame:
    """Return every (key, ``generation``) pair except the latest for each key.

    ``df`` should be materialized and have roughly ``row_count`` rows. Most changes insert new keys,
    so the result is much smaller to join against than the changes; see ``drop_outdated_rows``.
    """
    aliases = [f"_outdated_{i}" for i in range(len(key))]
    key_columns = (
        F.expr(expr).alias(alias) for expr, alias in zip(key, aliases, strict=True)
    )
    candidates, _ = split_duplicate_candidates(df, key, row_count)
    generations = candidates.groupBy(*key_columns).agg(
        F.collect_set(generation).alias("seen")
    )
    outdated_expr = (
        "explode(array_remove(seen, array_max(seen))) AS _outdated_generation"
    )
    return materialize(generations.selectExpr(*aliases, outdated_expr), "outdated")


def drop_outdated_rows(
    df: DataFrame, outdated: DataFrame, key: Sequence[str], generation: str
) -> DataFrame:
    """Drop the rows identified by ``find_outdated_keys``, shuffling very few of the others."""
    join_keys = [F.expr(expr) for expr in (*key, generation)]
    candidates, unaffected = sift(df, join_keys, outdated)
    conditions = [
        col.eqNullSafe(F.col(name))
        for col, name in zip(join_keys, outdated.columns, strict=True)
    ]
    # Both sides have similar row counts, so a broadcast join would only add load on the driver.
    return unaffected.union(candidates.join(outdated.hint("merge"), conditions, "anti"))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null keys with their counts in ``occurrences``."""
    counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.filter("occurrences > 1")


def require_unique(batch: DataFrame, key: str) -> None:
    """Raise ``DuplicateKeyError`` if the batch contains a duplicate non-null key."""
    duplicate = find_duplicate_keys(batch, key).first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"{key} {duplicate[key]!r} occurs {duplicate['occurrences']} times"
        )


def merge_upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Upsert ``batch`` into ``target``, setting ``action`` to inserted, updated or kept.

    Both sides must have unique keys. A batch row replaces all columns of its matching row. Null
    keys never match, and no rows are deleted.
    """
    unchanged = target.join(batch.select(key), key, "anti").withColumn(
        "action", F.lit("kept")
    )
    existing_keys = target.select(key, F.lit("updated").alias("action"))
    upserts = batch.join(existing_keys, key, "left").fillna({"action": "inserted"})
    return unchanged.unionByName(upserts).select(*target.columns, "action")
