"""Rollbacks and backfills for stored batch tables, computed from the immutable raw log."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import AUDIT_COLUMNS, LISTINGS, RESCUED_DATA, Entity
from lodgehouse.functions.columns import quoted
from lodgehouse.operators.frames import with_missing_columns
from lodgehouse.operators.incremental import (
    ingested_before,
    ingested_on,
    get_latest_per_key,
)
from lodgehouse.operators.joins import lookup, semi_join
from lodgehouse.plans import models
from lodgehouse.plans.batch import (
    COMPARED_COLUMNS,
    PROMOTED_COLUMNS,
    WITHDRAWN_DAYS,
    BatchPipeline,
)
from lodgehouse.sources.tables import DELETED


def withdraw_load(
    pipeline: BatchPipeline, entity: Entity, raw: DataFrame, day: date
) -> None:
    """Roll back one day's loads in an entity's staging and silver tables.

    Rows from that day revert to their key's previous row, or are deleted if there is none. A
    withdrawn day is never restored or reloaded. All other rows are unchanged, and the operation
    is idempotent.
    """
    withdrawn_days = {day, *pipeline.withdrawn_days(entity)}
    prior_df = raw.filter(ingested_before(day) & ~ingested_on(withdrawn_days))
    prior_df = models.cast_raw(prior_df, pipeline.as_staged(entity))

    def build_corrections(
        target_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        withdrawn_df = target_df.filter(ingested_on([day]))
        candidates_df = semi_join(prior_df, withdrawn_df.select(entity.key))
        restored_df = transform(
            get_latest_per_key(candidates_df, [entity.key], entity.recency)
        )
        tombstones_df = withdrawn_df.withColumn(DELETED, F.lit(True))
        return restored_df.unionByName(tombstones_df, allowMissingColumns=True)

    def to_silver(df: DataFrame) -> DataFrame:
        return models.add_derived_columns(df, entity).select(*entity.silver_columns)

    staging = pipeline.staging(entity)
    silver = pipeline.silver(entity)
    metadata = {WITHDRAWN_DAYS: sorted(map(date.isoformat, withdrawn_days))}
    staging.upsert(build_corrections(staging.read(), lambda df: df), metadata)
    if silver.exists():
        silver.upsert(build_corrections(silver.read(), to_silver))


def build_withdrawal_report(
    raw_listings_df: DataFrame, repaired_df: DataFrame, day: date
) -> DataFrame:
    """Report how withdrawing ``day`` affected the price of each listing loaded that day.

    ``action`` is removed, restored, or unaffected if a later load had already replaced the row.
    """
    listings_df = models.cast_raw(raw_listings_df, LISTINGS).filter(
        "listing_id IS NOT NULL"
    )
    affected_keys_df = (
        listings_df.filter(ingested_on([day])).select("listing_id").distinct()
    )
    candidates_df = semi_join(
        listings_df.filter(~ingested_before(day)), affected_keys_df
    )
    before_df = get_latest_per_key(candidates_df, ["listing_id"], LISTINGS.recency)
    before_df = before_df.select(
        "listing_id", F.col("price_per_night").alias("price_before")
    )
    action = (
        F.when(F.col("ingested_at").isNull(), "removed")
        .when(ingested_before(day), "restored")
        .otherwise("unaffected")
    )
    return before_df.join(repaired_df, "listing_id", "left").select(
        "listing_id",
        action.alias("action"),
        "price_before",
        F.col("price_per_night").alias("price_after"),
        "ingested_at",
    )


def promote_rescued_column(
    pipeline: BatchPipeline, entity: Entity, raw: DataFrame, name: str, data_type: str
) -> None:
    """Add a field of ``_rescued_data`` to the staging table as a typed column, and backfill it.

    Each staged row gets the value from its own raw row, never from an older version. Later runs
    keep the column populated.
    """
    if name.lower() in entity.silver_columns:
        raise ValueError(f"{entity.name} already have a column {name}")
    join_keys = [*entity.fields, *AUDIT_COLUMNS]
    rescued_df = with_missing_columns(raw, entity.raw_schema).filter(
        F.col(RESCUED_DATA).isNotNull()
    )
    values_df = models.cast_raw(rescued_df, entity.promoting({name: data_type}))
    values_df = values_df.groupBy(*join_keys).agg(F.max(quoted(name)).alias(name))
    staging = pipeline.staging(entity)
    staging.replace(
        lookup(staging.read().drop(name), values_df, join_keys, null_safe=join_keys),
        {PROMOTED_COLUMNS: {**pipeline.as_staged(entity).promoted, name: data_type}},
    )


def backfill_snapshot(pipeline: BatchPipeline, entity: Entity, raw: DataFrame) -> None:
    """Rebuild an entity's history as if a snapshot had been taken after every load.

    Scans the raw log once, regardless of the number of loads. Withdrawn loads are excluded, and
    the next snapshot compares all silver rows.
    """
    retained_df = raw.filter(~ingested_on(pipeline.withdrawn_days(entity)))
    history_df = models.build_full_history(retained_df, entity)
    pipeline.snapshot(entity).replace(history_df, {COMPARED_COLUMNS: None})
