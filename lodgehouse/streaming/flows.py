"""Write a stream to a table in one of three modes: append, SCD type 1 or SCD type 2.

A flow processes all available data and then stops. Its state is the target table itself, so there
is no watermark and late rows are never dropped. The result does not depend on arrival order or
on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgehouse.operators import history, ordered
from lodgehouse.operators.frames import create_small_df, union_all
from lodgehouse.operators.incremental import (
    CURSOR_COLUMN,
    get_latest_stored_per_key,
    get_latest_per_key,
    get_new_or_updated_rows,
)
from lodgehouse.operators.joins import lookup
from lodgehouse.operators.repeats import should_split_duplicates
from lodgehouse.quality.expectations import Rules, build_expectation_metrics
from lodgehouse.scratch import cached
from lodgehouse.sources.storage import Storage
from lodgehouse.sources.tables import CommitMetadata, Table

BATCH_ID = "batch_id"


def last_batch_id(table: Table) -> int | None:
    """Return the ID of the last micro-batch committed to the table, if any."""
    return table.notes.get(BATCH_ID)


def has_applied(table: Table, batch_metadata: CommitMetadata) -> bool:
    """Return whether the micro-batch with this metadata has already been applied to the table."""
    last_id = last_batch_id(table)
    return last_id is not None and last_id >= batch_metadata[BATCH_ID]


def run_flow(
    stream: DataFrame,
    table: Table,
    apply: Callable[[DataFrame, CommitMetadata], object],
) -> None:
    """Call ``apply`` for each new micro-batch, with exactly-once semantics.

    ``apply`` must write ``table`` last, with the metadata it receives. This stores the batch ID
    in the same commit as its rows, so a batch that Spark replays after a failure is skipped. The
    checkpoint is stored in the table's folder because neither is usable without the other.
    """
    checkpoint = f"{table.path}/_checkpoint"
    storage = Storage(table.spark, table.path)
    if last_batch_id(table) is not None and not storage.exists(checkpoint):
        # Spark would restart batch IDs at 0, and new batches would be skipped as replays.
        raise FileNotFoundError(f"{table.name} has lost its checkpoint {checkpoint}")

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        metadata = {BATCH_ID: batch_id}
        if not has_applied(table, metadata):
            apply(batch, metadata)

    query = (
        stream.writeStream.foreachBatch(apply_once)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        apply(create_small_df(table.spark, [], stream.schema.toDDL()), {BATCH_ID: None})


def append_flow(
    stream: DataFrame,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    expectations: Rules | None = None,
) -> None:
    """Append each transformed batch, counting the rows that meet the ``expectations``."""

    def process_batch(batch: DataFrame, metadata: CommitMetadata) -> None:
        table.append(
            transform(batch),
            {**metadata, **build_expectation_metrics(expectations or {}, table.notes)},
        )

    run_flow(stream, table, process_batch)


def scd1_flow(stream: DataFrame, table: Table, order_by: Sequence[str]) -> None:
    """Keep the latest row per table key, ordered by ``order_by`` (SCD type 1)."""
    run_flow(
        stream,
        table,
        lambda batch, metadata: upsert_latest(table, batch, order_by, metadata),
    )


def upsert_latest(
    table: Table,
    batch: DataFrame,
    order_by: Sequence[str],
    metadata: CommitMetadata | None = None,
) -> None:
    """Upsert each key's latest row by ``order_by``, unless the stored row is at least as recent.

    Skips reading the table in the common case where the whole batch is newer than all stored rows.
    """
    latest = get_latest_stored_per_key(batch, table.key, order_by)
    if not table.exists() or (order_by[0] == CURSOR_COLUMN and _is_after(batch, table)):
        table.upsert(latest, metadata)
        return
    with cached(latest):
        stored = table.read(latest.select(*table.key))
        table.upsert(
            get_new_or_updated_rows(latest, stored, table.key, order_by), metadata
        )


def scd2_flow(
    stream: DataFrame,
    table: Table,
    end_columns: Mapping[str, str],
    tiebreakers: Sequence[str] = (),
) -> None:
    """Keep every version of each key, linked to the next version (SCD type 2).

    The table's key is the record's key column followed by the sequence column. ``end_columns``
    maps each output column to its source column in the next version; the first entry must copy
    the sequence. Among rows with equal key and sequence, the greatest by ``tiebreakers`` is kept.

    A batch reopens only the stored versions that end at or after its earliest change to their
    key. That is just the open version, unless a late-arriving change splits an interval.
    """
    key, sequence = table.key
    end_sequence = F.col(next(iter(end_columns)))
    lead_columns = list(end_columns.values())
    order_by = tiebreakers or [sequence]

    def upsert_versions(linked: DataFrame, metadata: CommitMetadata) -> None:
        end_values = {
            name: F.col("next")[source] for name, source in end_columns.items()
        }
        table.upsert(linked.withColumns(end_values).drop("next"), metadata)

    def link_and_upsert(
        batch: DataFrame, metadata: CommitMetadata, *reopened: DataFrame
    ) -> None:
        if sequence == CURSOR_COLUMN and should_split_duplicates(batch):
            # Deduplication removes key skew, so tie-breaking and linking can share one shuffle.
            deduplicated = get_latest_stored_per_key(batch, [key, sequence], order_by)
            changes = union_all([deduplicated, *reopened]).repartition(key)
        else:
            changes = union_all([batch, *reopened])
        versions = get_latest_per_key(changes, [key, sequence], order_by)
        if sequence == CURSOR_COLUMN:
            # A key has at most one version per load. Other sequence columns have no such bound.
            upsert_versions(history.with_next(versions, key, lead_columns), metadata)
            return
        with cached(versions):
            upsert_versions(
                ordered.with_next(versions, [key], sequence, lead_columns[1:]), metadata
            )

    def ends_at_or_after(earliest: Column) -> Column:
        return end_sequence.isNull() | (end_sequence >= earliest)

    def process_batch(batch: DataFrame, metadata: CommitMetadata) -> None:
        if not table.exists():
            link_and_upsert(batch, metadata)
            return
        with cached(
            batch.groupBy(key).agg(F.min(sequence).alias("_earliest"))
        ) as affected_keys:
            # Filter on the batch's minimum sequence to drop most closed versions before any shuffle.
            min_sequence = affected_keys.agg(F.min("_earliest")).scalar()
            stored = table.read(affected_keys.select(key)).filter(
                ends_at_or_after(min_sequence)
            )
            reopened = lookup(
                stored,
                affected_keys,
                [key],
                "semi",
                where=ends_at_or_after(F.col("_earliest")),
            )
            link_and_upsert(batch, metadata, reopened.drop(*end_columns))

    run_flow(stream, table, process_batch)


def _is_after(batch: DataFrame, table: Table) -> bool:
    """Return whether every row in the batch was ingested after the table's high-water mark."""
    high_water_mark = table.high_water_mark
    return (
        high_water_mark is not None
        and batch.filter(F.col(CURSOR_COLUMN) <= F.lit(high_water_mark)).isEmpty()
    )
