"""Batch path queries. Incremental tables are returned after the three runs in ``SCHEDULE``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lodgehouse.entities import BOOKINGS, HOSTS, LISTINGS, Entity
from lodgehouse.operators import history
from lodgehouse.plans import models, repairs
from lodgehouse.plans.batch import (
    BatchPipeline,
    merge_batch,
    with_ancestors,
    with_descendants,
)
from lodgehouse.plans.fact_refresh import IncrementalFacts
from lodgehouse.plans.marts import FACT_BOOKINGS, ONE_BIG_TABLE, Mart
from lodgehouse.plans.schedule import Run
from lodgehouse.queries.inputs import (
    SCHEDULE,
    before_cutoff,
    run_scheduled_builds,
    create_pipeline,
    read_raw,
    since_cutoff,
    snapshot_after_run,
)
from lodgehouse.sources.datasets import Dataset


def stg_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings staging table: typed, one row per id, upserted from new raw rows only."""
    return _build_staging(spark, data_dir, BOOKINGS)


def stg_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings staging table: typed, one row per id, upserted from new raw rows only."""
    return _build_staging(spark, data_dir, LISTINGS)


def stg_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts staging table: typed, one row per id, upserted from new raw rows only."""
    return _build_staging(spark, data_dir, HOSTS)


def silver_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current bookings with their total amount, upserted from newly staged rows."""
    return run_scheduled_builds(spark, data_dir, [BOOKINGS]).silver(BOOKINGS).read()


def silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current listings with their price tag, upserted from newly staged rows."""
    return run_scheduled_builds(spark, data_dir, [LISTINGS]).silver(LISTINGS).read()


def silver_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current hosts with a cleaned name and response tag, upserted from newly staged rows."""
    return run_scheduled_builds(spark, data_dir, [HOSTS]).silver(HOSTS).read()


def fact_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after one full run, with each booking's amount and city."""
    return _build_mart(spark, data_dir, FACT_BOOKINGS)


def one_big_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table after one full run: bookings with all listing and host attributes."""
    return _build_mart(spark, data_dir, ONE_BIG_TABLE)


def hosts_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 host history, with a version per run in which a tracked column changed."""
    return (
        run_scheduled_builds(spark, data_dir, [HOSTS], snapshot_after_run)
        .snapshot(HOSTS)
        .read()
    )


def listings_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 listing history, with a version per run in which a tracked column changed."""
    pipeline = run_scheduled_builds(spark, data_dir, [LISTINGS], snapshot_after_run)
    return pipeline.snapshot(LISTINGS).read()


def timestamp_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return host history under the default timestamp strategy, where any newer load is a change."""
    return (
        run_scheduled_builds(spark, data_dir, [HOSTS], _take_timestamp_snapshot)
        .snapshot(HOSTS)
        .read()
    )


def version_history(
    spark: SparkSession, data_dir: str, listing_ids: Sequence[int] = (1, 501)
) -> DataFrame:
    """Return the given listings' closed and open snapshot versions, numbered chronologically."""
    snapshot_df = listings_snapshot(spark, data_dir)
    versions_df = history.get_version_history(snapshot_df, "listing_id", listing_ids)
    validity_cols = ["valid_from", "valid_to", "is_current"]
    return versions_df.select(
        "listing_id", "version_no", "city", "price_per_night", *validity_cols
    )


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill listing history as if a snapshot had been taken after every load."""
    pipeline = create_pipeline(spark)
    repairs.backfill_snapshot(pipeline, LISTINGS, read_raw(spark, data_dir, LISTINGS))
    return pipeline.snapshot(LISTINGS).read()


def batch_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline on schedule, and report each table's size after each run."""
    pipeline = create_pipeline(spark)
    raw_dfs = Dataset(spark, data_dir).raw_logs()
    for run in SCHEDULE:
        pipeline.run(
            {entity: run.sees(df) for entity, df in raw_dfs.items()}, run.stamp
        )
    sizes_df = pipeline.table_sizes.read().withColumn(
        "run_no", SCHEDULE.run_stamped("tested_at")
    )
    return sizes_df.select(
        "run_no", "table_name", "total_rows", "distinct_keys", "null_key_rows"
    )


def listing_downstream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table after refreshing only listings and their dependents past the cutoff."""
    pipeline = create_pipeline(spark)
    raw_dfs = Dataset(spark, data_dir).raw_logs()
    pipeline.build({entity: before_cutoff(df) for entity, df in raw_dfs.items()})
    pipeline.build(raw_dfs, select=with_descendants("stg_listings"))
    obt_df = pipeline.mart(ONE_BIG_TABLE).read()
    return obt_df.select(
        "booking_id",
        "listing_id",
        "booking_status",
        "city",
        "price_per_night",
        "listing_ingested_at",
        "host_id",
        "response_rate",
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bookings since the cutoff into earlier ones, and report each row's merge action."""
    pipeline = create_pipeline(spark)
    raw_df = read_raw(spark, data_dir, BOOKINGS)
    pipeline.update_staging(BOOKINGS, before_cutoff(raw_df))
    batch_df = models.build_staging(since_cutoff(raw_df), BOOKINGS)
    return merge_batch(pipeline.staging(BOOKINGS), batch_df, before_cutoff(raw_df))


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the fact table from the cutoff, and return the inserts and updates."""
    pipeline = create_pipeline(spark)
    raw_dfs = Dataset(spark, data_dir).raw_logs(*FACT_BOOKINGS.inputs)
    upstream_models = with_ancestors(FACT_BOOKINGS.name) - {FACT_BOOKINGS.name}
    facts = IncrementalFacts(pipeline)
    pipeline.build(
        {entity: before_cutoff(df) for entity, df in raw_dfs.items()}, upstream_models
    )
    facts.rebuild()
    pipeline.build(raw_dfs, upstream_models)
    return facts.refresh()


def load_rollback(
    spark: SparkSession, data_dir: str, day: date = date(2025, 10, 14)
) -> DataFrame:
    """Roll back one day's listing loads, and report the effect on each listing they contained."""
    pipeline = create_pipeline(spark)
    raw_df = read_raw(spark, data_dir, LISTINGS)
    pipeline.update_staging(LISTINGS, raw_df)
    repairs.withdraw_load(pipeline, LISTINGS, raw_df, day)
    return repairs.build_withdrawal_report(
        raw_df, pipeline.staging(LISTINGS).read(), day
    )


def promote_rescued_column(
    spark: SparkSession,
    data_dir: str,
    name: str = "minimum_nights",
    data_type: str = "int",
) -> DataFrame:
    """Return the staged listings after promoting a rescued field to a typed, backfilled column."""
    pipeline = create_pipeline(spark)
    raw_df = read_raw(spark, data_dir, LISTINGS)
    pipeline.update_staging(LISTINGS, raw_df)
    repairs.promote_rescued_column(pipeline, LISTINGS, raw_df, name, data_type)
    return pipeline.staging(LISTINGS).read()


def _build_staging(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    pipeline = create_pipeline(spark)
    raw_df = read_raw(spark, data_dir, entity)
    for run in SCHEDULE:
        pipeline.update_staging(entity, run.sees(raw_df))
    return pipeline.staging(entity).read()


def _build_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    pipeline = create_pipeline(spark)
    pipeline.build(
        Dataset(spark, data_dir).raw_logs(*mart.inputs), with_ancestors(mart.name)
    )
    return pipeline.mart(mart).read()


def _take_timestamp_snapshot(
    pipeline: BatchPipeline, entity: Entity, _run: Run
) -> None:
    pipeline.take_snapshot(entity, history.TimestampRule())
