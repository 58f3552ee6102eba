"""Data tests, profiles, audits and reconciliations for the input tables and downstream models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodgehouse.entities import BOOKINGS, ENTITIES, HOSTS, LISTINGS, Entity
from lodgehouse.operators.frames import union_with_labels, union_all
from lodgehouse.plans import models
from lodgehouse.plans.batch import UPSERTED_MODELS, BatchPipeline
from lodgehouse.plans.marts import FACT_BOOKINGS
from lodgehouse.plans.stream import StreamPipeline
from lodgehouse.quality import (
    audits,
    blind_spots,
    checks,
    lineage,
    load_monitor,
    profiles,
    quarantine,
    reconcile,
    rules,
)
from lodgehouse.queries.inputs import (
    SCHEDULE,
    run_full_build,
    run_scheduled_builds,
    read_current_columns,
    read_current,
    create_pipeline,
    read_raw,
    snapshot_after_run,
    read_typed,
)
from lodgehouse.session import map_concurrently, run_concurrently
from lodgehouse.sources.datasets import Dataset
from lodgehouse.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data tests against the tables built by the scheduled runs."""
    return _run_scheduled_pipeline(spark, data_dir).test(
        read_raw(spark, data_dir, BOOKINGS)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null test on each raw table's typed key to count rows without a valid id."""
    return _test_raw_keys(spark, data_dir, checks.not_null)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the uniqueness test on each raw table's typed key to count ids needing deduplication."""
    return _test_raw_keys(spark, data_dir, checks.unique)


def business_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows with an unknown status, an out-of-range value or a missing parent."""
    pipeline = create_pipeline(spark)
    pipeline.build(Dataset(spark, data_dir).raw_logs(), UPSERTED_MODELS)
    tables = map(pipeline.silver, ENTITIES.values())
    return checks.run_tests(
        rules.BUSINESS_RULES, {table.name: table.read() for table in tables}
    )


def snapshot_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both snapshots are contiguous, duplicate-free and current after the last run."""
    entities = [LISTINGS, HOSTS]
    pipeline = run_scheduled_builds(spark, data_dir, entities, snapshot_after_run)
    tables = [*pipeline.snapshots(), *map(pipeline.silver, entities)]
    return checks.run_tests(
        rules.SNAPSHOT_TESTS, {table.name: table.read() for table in tables}
    )


def low_amount_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw bookings with an amount below 200 for review, logging the count as a warning."""
    return rules.warn_of_low_amounts(read_raw(spark, data_dir, BOOKINGS))


def cast_quarantine(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Split each raw table into valid and quarantined rows, and return the invalid values."""
    warehouse = Warehouse.in_scratch(spark)

    def validate(entity: Entity) -> DataFrame:
        raw_df = read_raw(spark, data_dir, entity)
        _, quarantine_table = quarantine.quarantine_invalid_rows(
            warehouse, entity, raw_df, strict
        )
        return quarantine.find_bad_values(quarantine_table.read(), entity)

    return union_all(map_concurrently(spark, validate, ENTITIES.values()))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw tables' columns and types, to confirm that fields were ingested as strings."""
    dataset = Dataset(spark, data_dir)
    raw_dfs = {
        f"raw_{name}": dataset.raw(entity, as_found=True)
        for name, entity in ENTITIES.items()
    }
    return profiles.build_schema_report(raw_dfs)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, unparseable values, distinct values and lengths for every raw column."""
    raw_dfs = Dataset(spark, data_dir).raw_logs()
    return union_all(
        profiles.profile_columns(df, entity) for entity, df in raw_dfs.items()
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected source columns, when they first appeared and how often they occur."""
    return profiles.detect_schema_drift(Dataset(spark, data_dir).raw_logs())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that occur more than once in a raw table."""
    return audits.find_duplicate_keys(Dataset(spark, data_dir).raw_logs())


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose current row is an old version that arrived after a newer one."""
    return audits.find_stale_overwrites(Dataset(spark, data_dir).raw_logs())


def same_load_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with conflicting versions within a single load."""
    return audits.find_same_load_conflicts(
        read_raw(spark, data_dir, LISTINGS), LISTINGS
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, new keys and replayed files for each load."""
    return audits.audit_loads(Dataset(spark, data_dir).raw_logs())


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's current rows and the wide table rows that depend on it."""
    return lineage.build_file_lineage(Dataset(spark, data_dir).raw_logs())


def suspicious_loads(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Detect loads whose prices, amounts or other decimals deviate sharply from earlier loads."""
    return load_monitor.detect_anomalous_loads(
        Dataset(spark, data_dir).raw_logs(), factor
    )


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the scheduled runs ingest each delivered file, with the reason if skipped."""
    return blind_spots.classify_deliveries(
        Dataset(spark, data_dir).table("landing_files"), SCHEDULE
    )


def booking_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings counted more than once because their id is formatted inconsistently."""
    return blind_spots.find_booking_id_variants(
        *read_current(spark, data_dir, BOOKINGS)
    )


def unseen_listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing versions that were superseded before a snapshot could capture them."""
    history_df = models.build_full_history(
        read_raw(spark, data_dir, LISTINGS), LISTINGS
    )
    return blind_spots.find_missed_versions(history_df, SCHEDULE).select(
        "listing_id", "valid_from", "valid_to", "run_no", "city", "price_per_night"
    )


def change_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose final state is wrong if changes are ordered by time, not sequence."""
    changes_df = Dataset(spark, data_dir).table("listing_changes")
    return blind_spots.find_ordering_conflicts(changes_df, LISTINGS.key)


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's watermark before and after each scheduled run, and what the run loads."""
    return audits.compute_high_water_marks(
        Dataset(spark, data_dir).raw_logs(), SCHEDULE
    )


def late_arrival_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving and re-sent bookings that a cursor on creation time would miss."""
    raw_df = read_raw(spark, data_dir, BOOKINGS)
    return audits.find_missed_by_creation_cursor(raw_df, BOOKINGS, SCHEDULE)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per layer after a full build. Counts are constant from staging to the marts."""
    raw_dfs = {
        entity.name: df for entity, df in Dataset(spark, data_dir).raw_logs().items()
    }
    model_dfs = {
        table.name: table.read() for table in run_full_build(spark, data_dir).models()
    }
    model_dfs["fct_bookings"] = model_dfs.pop(FACT_BOOKINGS.name)
    return reconcile.count_table_rows(raw_dfs | model_dfs)


def fan_out_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts before and after each mart's joins, with and without deduplication."""
    counts = {
        "current": reconcile.compute_join_fan_out(*_current_ids(spark, data_dir)),
        "raw": reconcile.compute_join_fan_out(
            *(read_typed(spark, data_dir, e) for e in ENTITIES.values())
        ),
    }
    report_df = union_with_labels(counts, "inputs")
    return report_df.select("mart", "inputs", "booking_rows", "joined_rows", "fans_out")


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing and host ids that are referenced by current rows but have no parent record."""
    bookings_df, listings_df, hosts_df = _current_ids(spark, data_dir)
    orphans_by_relationship = {
        "booking_listing": reconcile.find_orphan_keys(
            bookings_df, listings_df, "listing_id"
        ),
        "listing_host": reconcile.find_orphan_keys(listings_df, hosts_df, "host_id"),
    }
    return union_with_labels(orphans_by_relationship, "relationship")


def path_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch and streaming pipelines and count mismatched rows between their tables."""
    stream_pipeline = StreamPipeline(Warehouse.in_scratch(spark))
    batch_pipeline, _ = run_concurrently(
        spark,
        lambda: _run_scheduled_pipeline(spark, data_dir),
        lambda: stream_pipeline.run(
            Dataset(spark, data_dir).raw_streams(), dimensions=False
        ),
    )
    return reconcile.check_path_parity(
        batch_pipeline.warehouse, batch_pipeline.models(), stream_pipeline.tables()
    )


def _run_scheduled_pipeline(spark: SparkSession, data_dir: str) -> BatchPipeline:
    """Run all scheduled batch builds. Marts keep no history, so they are built only once."""
    pipeline = run_scheduled_builds(spark, data_dir, ENTITIES.values())
    pipeline.marts.rebuild()
    return pipeline


def _current_ids(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the id columns and ingestion time of the current bookings, listings and hosts."""
    return [
        read_current_columns(spark, data_dir, BOOKINGS, "listing_id", "ingested_at"),
        read_current_columns(spark, data_dir, LISTINGS, "host_id", "ingested_at"),
        read_current_columns(spark, data_dir, HOSTS, "ingested_at"),
    ]


def _test_raw_keys(
    spark: SparkSession, data_dir: str, kind: Callable[[str, str], checks.DataTest]
) -> DataFrame:
    entities = {f"raw_{name}": entity for name, entity in ENTITIES.items()}
    tables = {
        name: read_typed(spark, data_dir, entity) for name, entity in entities.items()
    }
    return checks.run_tests(
        (kind(name, entity.key) for name, entity in entities.items()), tables
    )
