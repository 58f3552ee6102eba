"""Batch pipeline: load raw logs into staging, silver, marts and snapshots, then run data tests.

Each table commits its read checkpoint atomically with its data. Any run can therefore be
interrupted and retried, and a run with no new rows is a no-op.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import BOOKINGS, ENTITIES, Entity
from lodgehouse.operators.frames import with_missing_columns
from lodgehouse.operators.history import (
    CheckColumnsRule,
    TimestampRule,
    SnapshotRule,
    compute_snapshot_changes,
)
from lodgehouse.operators.incremental import (
    CURSOR_COLUMN,
    high_water_mark,
    filter_ingested_after,
    ingested_on,
    get_latest_stored_per_key,
    merge_upsert,
    require_unique,
)
from lodgehouse.plans import models
from lodgehouse.plans.marts import MARTS, Mart, MartTables
from lodgehouse.quality.checks import DataTest, run_tests
from lodgehouse.quality.rules import low_amount_test
from lodgehouse.quality.statistics import (
    build_key_test_report,
    compute_table_statistics,
)
from lodgehouse.scratch import materialize
from lodgehouse.session import map_concurrently, run_concurrently
from lodgehouse.sources.tables import CommitMetadata, Table
from lodgehouse.sources.warehouse import BRONZE, SILVER, SNAPSHOTS, Warehouse

log = logging.getLogger(__name__)

# A raw log is a warehouse table, or any DataFrame with the same columns.
RawLog = Table | DataFrame

# Commit metadata keys that record repairs to a staging table, so later runs preserve them.
PROMOTED_COLUMNS = "promoted_columns"
WITHDRAWN_DAYS = "withdrawn_days"

# Commit metadata key for the last staging version processed into a silver table.
STAGED_VERSION = "staged_version"

# Commit metadata keys for the silver version and the columns that a snapshot last compared.
COMPARED_VERSION = "compared_version"
COMPARED_COLUMNS = "compared_columns"

# Maps each model to its direct upstream models.
MODEL_DEPENDENCIES = {
    **{f"stg_{name}": set() for name in ENTITIES},
    **{f"silver_{name}": {f"stg_{name}"} for name in ENTITIES},
    **{
        mart.name: {f"silver_{entity.name}" for entity in mart.inputs} for mart in MARTS
    },
}

# Incrementally loaded models: staging and silver.
UPSERTED_MODELS = frozenset(MODEL_DEPENDENCIES) - {mart.name for mart in MARTS}


def with_ancestors(model: str) -> set[str]:
    """Return the names of ``model`` and all its upstream models."""
    if model not in MODEL_DEPENDENCIES:
        raise ValueError(
            f"unknown model {model!r}; choose from {', '.join(MODEL_DEPENDENCIES)}"
        )
    return {model}.union(*map(with_ancestors, MODEL_DEPENDENCIES[model]))


def with_descendants(model: str) -> set[str]:
    """Return the names of ``model`` and all its downstream models."""
    lineage = with_ancestors(model)
    return {name for name in MODEL_DEPENDENCIES if lineage <= with_ancestors(name)}


class BatchPipeline:
    """Builds and maintains the batch tables in a warehouse.

    If ``strict`` is set, invalid casts fail the staging load instead of producing nulls.
    """

    def __init__(self, warehouse: Warehouse, strict: bool = False):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.strict = strict
        self.marts = MartTables(warehouse, self.silver)
        self.table_sizes = warehouse.table("table_sizes", key=["tested_at"])
        self.test_results = warehouse.table("test_results", key=["tested_at"])

    def staging(self, entity: Entity) -> Table:
        """Return the staging table, which holds the entity's current, typed rows."""
        return self.warehouse.table(
            f"stg_{entity.name}", BRONZE, _merge_key(entity), bucketed=True
        )

    def silver(self, entity: Entity) -> Table:
        """Return the silver table, which holds the staged rows plus derived columns."""
        key = _merge_key(entity)
        return self.warehouse.table(f"silver_{entity.name}", SILVER, key, bucketed=True)

    def snapshot(self, entity: Entity) -> Table:
        """Return the snapshot table, which holds the captured SCD Type 2 history of silver rows."""
        key = [entity.key, "valid_from"]
        return self.warehouse.table(
            f"{entity.name}_snapshot", SNAPSHOTS, key, bucketed=True
        )

    def mart(self, mart: Mart) -> Table:
        """Return the gold table that ``mart`` is rebuilt into."""
        return self.marts.table(mart)

    def models(self) -> list[Table]:
        """Return the staging, silver and mart tables."""
        entities = ENTITIES.values()
        return [
            *map(self.staging, entities),
            *map(self.silver, entities),
            *map(self.mart, MARTS),
        ]

    def snapshots(self) -> list[Table]:
        """Return the snapshot tables."""
        return [self.snapshot(entity) for entity in ENTITIES.values() if entity.tracked]

    def as_staged(self, entity: Entity) -> Entity:
        """Return the entity extended with the rescued fields promoted in its staging table."""
        return entity.promoting(self.staging(entity).notes.get(PROMOTED_COLUMNS, {}))

    def withdrawn_days(self, entity: Entity) -> set[date]:
        """Return the ingestion dates of the entity's withdrawn loads."""
        return set(
            map(date.fromisoformat, self.staging(entity).notes.get(WITHDRAWN_DAYS, []))
        )

    def run(
        self, raw_logs: Mapping[Entity, RawLog], run_at: datetime | None = None
    ) -> DataFrame:
        """Build all models, take the snapshots, run the data tests and return their report."""
        timestamp = run_at or datetime.now(UTC)
        self.build(raw_logs, UPSERTED_MODELS)
        run_concurrently(
            self.spark, self.marts.rebuild, partial(self.take_snapshots, timestamp)
        )
        return self.test(raw_logs[BOOKINGS], timestamp)

    def build(
        self,
        raw_logs: Mapping[Entity, RawLog],
        select: Collection[str] = tuple(MODEL_DEPENDENCIES),
        full_refresh: bool = False,
    ) -> None:
        """Update only the selected models, in dependency order.

        ``full_refresh`` rebuilds them from all rows, which is required after their logic changes.
        """

        def update_entity(entity: Entity) -> None:
            if f"stg_{entity.name}" in select:
                self.update_staging(entity, raw_logs[entity], full_refresh)
            if f"silver_{entity.name}" in select:
                self.update_silver(entity, full_refresh)

        map_concurrently(self.spark, update_entity, ENTITIES.values())
        self.marts.rebuild(
            [mart for mart in MARTS if mart.name in select], full_refresh
        )

    def update_staging(
        self, entity: Entity, raw_log: RawLog, full_refresh: bool = False
    ) -> None:
        """Cast, deduplicate and upsert the raw rows above the high-water mark."""
        staging = self.staging(entity)
        if not full_refresh and _is_up_to_date(staging, raw_log):
            return
        new_rows = _read_after_watermark(
            raw_log, None if full_refresh else staging.high_water_mark
        )
        active_rows = new_rows.filter(~ingested_on(self.withdrawn_days(entity)))
        staged_entity = self.as_staged(entity)
        typed_rows = models.cast_raw(active_rows, staged_entity, self.strict)
        _write(
            staging,
            get_latest_stored_per_key(
                typed_rows, [staged_entity.key], staged_entity.recency
            ),
            full_refresh,
        )

    def update_silver(self, entity: Entity, full_refresh: bool = False) -> None:
        """Add derived columns to the rows staged since the last update and write them to silver.

        The rows are already deduplicated. They are selected by commit version rather than
        timestamp, so backdated corrections are included.
        """
        staging = self.staging(entity)
        silver = self.silver(entity)
        processed_version = None if full_refresh else silver.notes.get(STAGED_VERSION)
        versions = [commit.version for commit in staging.commits()]
        if processed_version != versions[-1]:
            df = models.add_derived_columns(
                staging.read_since(processed_version), entity
            ).select(*entity.silver_columns)
            # If staging was rewritten, this read contains all of its rows, so overwrite silver.
            _write(
                silver,
                df,
                processed_version not in versions,
                {STAGED_VERSION: versions[-1]},
            )

    def take_snapshots(
        self, taken_at: datetime | None = None, by_timestamp: bool = False
    ) -> None:
        """Record changes in the tracked columns of listings and hosts, by default as of now.

        If ``by_timestamp`` is set, every newer load of a key instead opens a version at its
        ingestion time.
        """
        timestamp = taken_at or datetime.now(UTC)

        def snapshot_entity(entity: Entity) -> None:
            rule = (
                TimestampRule()
                if by_timestamp
                else CheckColumnsRule(entity.tracked, timestamp)
            )
            self.take_snapshot(entity, rule)

        map_concurrently(
            self.spark,
            snapshot_entity,
            [entity for entity in ENTITIES.values() if entity.tracked],
        )

    def take_snapshot(self, entity: Entity, rule: SnapshotRule | None = None) -> None:
        """Snapshot an entity's silver table. By default, any newer load counts as a change."""
        update_snapshot(
            self.silver(entity), self.snapshot(entity), rule or TimestampRule()
        )

    def test(
        self,
        raw_bookings: RawLog,
        tested_at: datetime | None = None,
        further: Sequence[DataTest] = (),
    ) -> DataFrame:
        """Run the model key tests, raw amount test and any ``further`` tests, and return a report.

        The report is saved to ``test_results`` and its underlying counts to ``table_sizes``.
        Failing tests do not abort the run; pass the report to ``checks.raise_on_errors`` to raise.
        """
        timestamp = tested_at or datetime.now(UTC)
        stored_tables = [*self.models(), *filter(Table.exists, self.snapshots())]
        tables = {table.name: table.read() for table in stored_tables}
        table_stats = save_report(
            self.table_sizes, compute_table_statistics(tables), timestamp
        )
        key_results = build_key_test_report(
            table_stats.filter(F.col("table_name").isin(list(MODEL_DEPENDENCIES)))
        )
        raw_rows = _read_after_watermark(raw_bookings, None)
        tables["raw_bookings"] = with_missing_columns(raw_rows, BOOKINGS.raw_schema)
        other_results = run_tests([low_amount_test(), *further], tables)
        return save_report(
            self.test_results, key_results.unionByName(other_results), timestamp
        )


def update_snapshot(current: Table, history: Table, rule: SnapshotRule) -> None:
    """Apply an SCD Type 2 update: close the versions changed in ``current`` and open new ones.

    Only rows written since the last snapshot can differ from their open versions, so only those
    are compared, unless the rule's columns have changed.
    """
    same_columns = history.notes.get(COMPARED_COLUMNS) == list(rule.columns)
    processed_version = history.notes[COMPARED_VERSION] if same_columns else None
    if same_columns and processed_version == current.version:
        return
    metadata = {COMPARED_VERSION: current.version, COMPARED_COLUMNS: list(rule.columns)}
    key = history.key[0]
    candidates = current.read_since(processed_version)
    existing = history.read(candidates.select(key)) if history.exists() else None
    rows_written = history.upsert(
        compute_snapshot_changes(candidates, existing, key, rule), metadata
    )
    log.info("%s: opened or closed %d versions", history.name, rows_written)


def merge_batch(staging: Table, batch: DataFrame, raw_log: RawLog) -> DataFrame:
    """Upsert an external batch into the staging table of ``raw_log``. The next build propagates it.

    The batch is rejected if it has duplicate keys or would advance the high-water mark past raw
    rows that are not yet staged. Returns the merged rows with ``action`` set to inserted, updated
    or kept.
    """
    key = staging.key[0]
    watermark = staging.high_water_mark
    # Materialize first so that validation and the merge see the same rows.
    batch = materialize(batch, "batch")
    skipped_rows = _read_after_watermark(raw_log, watermark).filter(
        F.col(CURSOR_COLUMN) <= high_water_mark(batch).scalar()
    )
    _, no_rows_skipped = run_concurrently(
        staging.spark, partial(require_unique, batch, key), skipped_rows.isEmpty
    )
    if not no_rows_skipped:
        raise ValueError(
            f"the batch is newer than raw rows that {staging.name} lacks; build first"
        )
    existing = staging.read()
    staging.upsert(batch)
    return merge_upsert(existing, batch, key)


def save_report(target: Table, report: DataFrame, tested_at: datetime) -> DataFrame:
    """Save a report under ``tested_at``, replacing any earlier attempt, and read it back."""
    previous_version = target.version
    timestamp = F.lit(tested_at)
    target.upsert(report.withColumn("tested_at", timestamp))
    return (
        target.read_since(previous_version)
        .filter(F.col("tested_at") == timestamp)
        .drop("tested_at")
    )


def _write(
    target: Table,
    df: DataFrame,
    overwrite: bool,
    metadata: CommitMetadata | None = None,
) -> None:
    rows_written = (
        target.replace(df, metadata) if overwrite else target.upsert(df, metadata)
    )
    log.info("%s: wrote %d rows", target.name, rows_written)


def _is_up_to_date(target: Table, source: RawLog) -> bool:
    """Check if the high-water marks alone show that there is nothing to load."""
    if not isinstance(source, Table) or not target.exists():
        return False
    return target.high_water_mark == source.high_water_mark


def _read_after_watermark(source: RawLog, watermark: datetime | None) -> DataFrame:
    return (
        source.read_after(watermark)
        if isinstance(source, Table)
        else filter_ingested_after(source, watermark)
    )


def _merge_key(entity: Entity) -> list[str]:
    # Distinguish null-key rows by ingestion time. Otherwise they would overwrite those from
    # earlier runs, and the data tests would undercount them.
    return [entity.key, f"if({entity.key} IS NULL, ingested_at, NULL)"]
