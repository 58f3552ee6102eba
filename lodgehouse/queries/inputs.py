"""Shared dates, dataset readers and pipeline helpers for the built-in queries."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lodgehouse.entities import Entity
from lodgehouse.operators.history import CheckColumnsRule
from lodgehouse.operators.incremental import ingested_before
from lodgehouse.plans import models
from lodgehouse.plans.batch import BatchPipeline
from lodgehouse.plans.schedule import Run, Schedule
from lodgehouse.session import map_concurrently
from lodgehouse.sources.datasets import Dataset
from lodgehouse.sources.warehouse import Warehouse

# The last run before year end, used as the boundary for before/after comparisons.
CUTOFF = datetime(2025, 12, 1, tzinfo=UTC)
SCHEDULE = Schedule(
    (datetime(2025, 7, 1, tzinfo=UTC), CUTOFF, datetime(2026, 1, 1, tzinfo=UTC))
)


def before_cutoff(raw_df: DataFrame) -> DataFrame:
    """Return rows ingested before ``CUTOFF``."""
    return raw_df.filter(ingested_before(CUTOFF.date()))


def since_cutoff(raw_df: DataFrame) -> DataFrame:
    """Return rows ingested at or after ``CUTOFF``."""
    return raw_df.filter(~ingested_before(CUTOFF.date()))


def read_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's raw log."""
    return Dataset(spark, data_dir).raw(entity)


def read_typed(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's raw log and cast its columns to their declared types."""
    return models.cast_raw(read_raw(spark, data_dir, entity), entity)


def read_staged(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Return the latest typed row for each key."""
    return models.build_staging(read_raw(spark, data_dir, entity), entity)


def read_current(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> list[DataFrame]:
    """Return the current silver rows for each entity."""
    return [
        models.current(read_raw(spark, data_dir, entity), entity) for entity in entities
    ]


def read_current_columns(
    spark: SparkSession, data_dir: str, entity: Entity, *columns: str
) -> DataFrame:
    """Select the key and the given columns from an entity's current silver rows."""
    return models.current(
        read_raw(spark, data_dir, entity), entity, [entity.key, *columns]
    )


def read_versions(
    spark: SparkSession, data_dir: str, entity: Entity, *columns: str
) -> DataFrame:
    """Return one row per key and load for an entity, optionally limited to the given columns."""
    return models.build_versions(read_raw(spark, data_dir, entity), entity, columns)


def create_pipeline(spark: SparkSession) -> BatchPipeline:
    """Create a batch pipeline backed by an empty scratch warehouse."""
    return BatchPipeline(Warehouse.in_scratch(spark))


def run_full_build(spark: SparkSession, data_dir: str) -> BatchPipeline:
    """Run a batch pipeline once over the complete raw logs and return it."""
    pipeline = create_pipeline(spark)
    pipeline.build(Dataset(spark, data_dir).raw_logs())
    return pipeline


def run_scheduled_builds(
    spark: SparkSession,
    data_dir: str,
    entities: Collection[Entity],
    post_run_hook: Callable[[BatchPipeline, Entity, Run], None] | None = None,
) -> BatchPipeline:
    """Upsert staging and silver for each run in ``SCHEDULE`` and return the pipeline."""
    pipeline = create_pipeline(spark)

    def backfill_entity(entity: Entity) -> None:
        raw_df = read_raw(spark, data_dir, entity)
        for run in SCHEDULE:
            pipeline.update_staging(entity, run.sees(raw_df))
            pipeline.update_silver(entity)
            if post_run_hook:
                post_run_hook(pipeline, entity, run)

    map_concurrently(spark, backfill_entity, entities)
    return pipeline


def snapshot_after_run(pipeline: BatchPipeline, entity: Entity, run: Run) -> None:
    """Snapshot changes to an entity's tracked columns using the run's timestamp."""
    pipeline.take_snapshot(entity, CheckColumnsRule(entity.tracked, run.stamp))
