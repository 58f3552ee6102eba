"""Incremental CSV ingestion: each file is loaded exactly once, regardless of its header."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import ENTITIES, RESCUED_DATA
from lodgehouse.functions.columns import quoted
from lodgehouse.functions.text import parse_json_object
from lodgehouse.operators.frames import union_with_labels, create_small_df
from lodgehouse.session import map_concurrently, run_concurrently
from lodgehouse.sources.csv_files import (
    BATCH_BYTES,
    MAX_COLUMNS,
    CsvFiles,
    report_hidden,
    stream_files,
)
from lodgehouse.sources.raw_tables import (
    HEADER_COLUMNS,
    column_names,
    is_staged,
    resolve_load_timestamp,
    get_stored_columns,
    with_audit_columns,
)
from lodgehouse.sources.tables import CommitMetadata, Table
from lodgehouse.sources.warehouse import SOURCE, Warehouse
from lodgehouse.streaming.flows import last_batch_id, run_flow

log = logging.getLogger(__name__)


def ingest_files(
    table: Table,
    folder: str,
    fields: Sequence[str] = (),
    ingested_at: datetime | None = None,
    batch_bytes: int = BATCH_BYTES,
    max_columns: int = MAX_COLUMNS,
) -> list[str]:
    """Append the records from all files not yet ingested, then stop.

    Files are tracked by path, so an overwritten file is not ingested again. A new table uses
    ``fields`` as its all-string schema, or else the header names of all files in its first run. An
    existing table, from an earlier run or a one-off load, keeps its schema. Values that do not fit
    go to ``_rescued_data`` instead of failing the load. Returns the names skipped as hidden.
    """
    load_timestamp = resolve_load_timestamp(table, ingested_at)

    def process_batch(batch: DataFrame, metadata: CommitMetadata) -> None:
        files = CsvFiles.in_batch(batch, folder)
        columns = get_stored_columns(table) or column_names(
            fields or files.header_names(max_columns)
        )
        records = with_audit_columns(
            files.records(list(columns), renamed=columns), load_timestamp
        )
        table.append(records, {**metadata, HEADER_COLUMNS: columns}, merge_schema=True)

    # Infer the schema in a single batch so that it does not depend on batch boundaries.
    has_schema = fields or get_stored_columns(table)
    stream = stream_files(table.spark, folder, batch_bytes if has_schema else None)
    flow = partial(run_flow, stream, table, process_batch)
    # Finding hidden files lists the whole folder, so run it concurrently to keep executors busy.
    return run_concurrently(
        table.spark, flow, partial(report_hidden, table.spark, folder)
    )[-1]


def ingest_source(
    warehouse: Warehouse,
    name: str,
    folder: str,
    fields: Sequence[str],
    load_timestamp: datetime,
    max_columns: int = MAX_COLUMNS,
) -> Table:
    """Load new files into a raw warehouse table using ``ingest_files``.

    If staging has already passed ``load_timestamp``, new files wait for a run with a later one.
    """
    table = warehouse.table(name, SOURCE)
    if is_staged(warehouse, name, load_timestamp):
        log.warning(
            "%s is staged up to %s, so any new files wait for a later run",
            name,
            load_timestamp,
        )
    else:
        ingest_files(table, folder, fields, load_timestamp, max_columns=max_columns)
    return table


def ingest_tables(
    warehouse: Warehouse,
    landing: str,
    names: Sequence[str] = tuple(ENTITIES),
    ingested_at: datetime | None = None,
    at_once: int = 3,
    max_columns: int = MAX_COLUMNS,
) -> list[Table]:
    """Ingest ``<landing>/<name>`` for each name, with its own schema and checkpoint.

    Names are not limited to known entities: a new source only needs a folder and a ``names`` entry.
    """
    load_timestamp = ingested_at or datetime.now(UTC)

    def ingest(name: str) -> Table:
        fields = list(ENTITIES[name].fields) if name in ENTITIES else []
        return ingest_source(
            warehouse, name, f"{landing}/{name}", fields, load_timestamp, max_columns
        )

    return map_concurrently(warehouse.spark, ingest, names, at_once)


def get_ingest_progress(tables: Sequence[Table], ingested_at: datetime) -> DataFrame:
    """Return each table's file and row counts for the ``ingested_at`` run, and its last batch ID."""

    def read_added_rows(table: Table) -> DataFrame:
        recent = table.read_after(ingested_at - timedelta.resolution)
        run_rows = recent.filter(F.col("ingested_at") == F.lit(ingested_at))
        # A table from a one-off load has no rescued data column until its first file is ingested.
        rescued_expr = (
            RESCUED_DATA if RESCUED_DATA in recent.columns else "string(NULL)"
        )
        return run_rows.selectExpr("source_file", f"{rescued_expr} AS rescued")

    metrics = {
        "files": F.count_distinct("source_file"),
        "added_rows": F.count("*"),
        "rescued_rows": F.count("rescued"),
    }
    added_rows = union_with_labels(
        {table.name: read_added_rows(table) for table in tables}, "table_name"
    )
    counts = added_rows.groupBy("table_name").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    batch_ids = create_small_df(
        added_rows.sparkSession,
        [(table.name, last_batch_id(table)) for table in tables],
        "table_name string, last_batch_id bigint",
    )
    progress = batch_ids.join(counts, "table_name", "left").fillna(0, list(metrics))
    return progress.select("table_name", *metrics, "last_batch_id")


def count_field_values(table: Table) -> DataFrame:
    """Count a raw table's non-null values by ``field_name`` and whether they were ``rescued``.

    Many rescued values indicate schema drift: the source added the field after the first files.
    """
    columns = get_stored_columns(table)
    names = F.lit(list(columns)).cast("array<string>")
    values = F.array(*map(quoted, columns.values())).cast("array<string>")
    field_maps = {
        False: F.map_from_arrays(names, values),
        True: parse_json_object(RESCUED_DATA),
    }
    df = table.read()
    exploded = union_with_labels(
        {
            rescued: df.select(F.explode_outer(field_map))
            for rescued, field_map in field_maps.items()
        },
        "rescued",
    )
    non_null = exploded.filter("value IS NOT NULL").withColumnRenamed(
        "key", "field_name"
    )
    return non_null.groupBy("field_name", "rescued").agg(
        F.count("*").alias("filled_values")
    )
