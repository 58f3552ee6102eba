"""DataFrame transformations that define the staging and silver layers.

The batch and streaming pipelines share these definitions, so they cannot drift apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import RESCUED_DATA, Entity
from lodgehouse.functions.columns import quoted
from lodgehouse.functions.text import parse_json_object
from lodgehouse.operators.frames import with_missing_columns
from lodgehouse.operators.history import drop_unchanged_versions
from lodgehouse.operators.incremental import get_latest_per_key


def cast_raw(raw_df: DataFrame, entity: Entity, strict: bool = False) -> DataFrame:
    """Cast raw strings to the entity's types, keeping every row and dropping ``_rescued_data``.

    Values that cannot be cast become null, or fail the job if ``strict`` is set. Fields missing
    from the raw log are null.
    """
    raw_df = with_missing_columns(raw_df, entity.raw_schema)
    for name in entity.promoted:
        raw_df = raw_df.withColumn(name, parse_json_object(RESCUED_DATA)[name])
    types = {**entity.fields, **entity.promoted}
    cast_function = "cast" if strict else "try_cast"

    def build_cast_expr(name: str) -> str:
        return f"{cast_function}({quoted(name)} AS {types[name]}) AS {quoted(name)}"

    return raw_df.selectExpr(
        *map(build_cast_expr, entity.typed_fields),
        "cast(ingested_at AS timestamp) AS ingested_at",
        "source_file",
        *map(build_cast_expr, entity.promoted),
    )


def build_staging(raw_df: DataFrame, entity: Entity, strict: bool = False) -> DataFrame:
    """Return the latest typed row per key. Null and invalid keys are treated as a single key."""
    return get_latest_per_key(
        cast_raw(raw_df, entity, strict), [entity.key], entity.recency
    )


def add_derived_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Add the silver layer's derived columns to typed rows, keeping extra columns at the end."""
    extra_columns = [
        quoted(name) for name in df.columns if name not in entity.silver_columns
    ]
    derived_df = df.withColumns(
        {name: rule.column() for name, rule in entity.derived.items()}
    )
    return derived_df.selectExpr(*entity.silver_columns, *extra_columns)


def current(
    raw_df: DataFrame, entity: Entity, columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the current silver rows from the full raw log, optionally limited to ``columns``.

    Pruning columns here rather than afterwards avoids reading, casting and shuffling fields that
    would only be used as tie-breakers.
    """
    if not columns:
        return add_derived_columns(build_staging(raw_df, entity), entity)
    latest_df = get_latest_per_key(
        cast_raw(raw_df, entity), [entity.key], entity.recency_for(columns)
    )
    return add_derived_columns(latest_df, entity).selectExpr(*columns)


def build_previous_and_current(
    raw_df: DataFrame, entity: Entity, was_known: Column
) -> DataFrame:
    """Compute ``current`` for the raw rows matching ``was_known`` and for all rows, in one pass.

    The added ``is_now`` column is false for the previous state and true for the current state.
    """
    recency_struct = F.struct(*entity.recency)
    grouped = cast_raw(raw_df, entity).groupBy(entity.key)
    latest_df = grouped.agg(
        F.max(F.when(was_known, recency_struct)).alias("known"),
        F.max(F.when(~was_known, recency_struct)).alias("added"),
    )
    states_df = latest_df.selectExpr(
        entity.key,
        "stack(2, false, known, true, greatest(known, added)) AS (is_now, state)",
    )
    flattened_df = states_df.filter("state IS NOT NULL").select(
        entity.key, "state.*", "is_now"
    )
    return add_derived_columns(flattened_df, entity)


def build_versions(
    raw_df: DataFrame, entity: Entity, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest typed row per non-null key and load.

    If ``columns`` is given, return only those, the key and ``ingested_at``; see ``current``.
    """
    version_key = [entity.key, "ingested_at"]
    keyed_df = cast_raw(raw_df, entity).filter(f"{entity.key} IS NOT NULL")
    if not columns:
        return get_latest_per_key(keyed_df, version_key, entity.recency)
    return get_latest_per_key(
        keyed_df, version_key, entity.recency_for(columns)
    ).selectExpr(*version_key, *columns)


def build_full_history(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Build the SCD Type 2 history as if the tracked columns were snapshotted after every load."""
    return drop_unchanged_versions(
        add_derived_columns(build_versions(raw_df, entity), entity),
        entity.key,
        entity.tracked,
    )
