"""One-off loads of CSV folders into raw tables with string columns.

These loads do not track processed files. For incremental ingestion, see ``streaming.ingest``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import RESCUED_DATA, Entity
from lodgehouse.operators.frames import union_with_labels
from lodgehouse.quality.profiles import summarize_text_columns
from lodgehouse.session import map_concurrently
from lodgehouse.sources.csv_files import MAX_COLUMNS, CsvFiles, report_hidden
from lodgehouse.sources.raw_tables import (
    HEADER_COLUMNS,
    column_names,
    is_staged,
    resolve_load_timestamp,
    get_stored_columns,
    with_audit_columns,
)
from lodgehouse.sources.storage import Storage
from lodgehouse.sources.tables import Table
from lodgehouse.sources.warehouse import SOURCE, Warehouse

log = logging.getLogger(__name__)


def load_exports(
    warehouse: Warehouse,
    folder: str,
    ingested_at: datetime | None = None,
    max_columns: int = MAX_COLUMNS,
) -> list[Table]:
    """Load each subfolder or CSV file in ``folder``, overwriting the raw table of the same name."""
    storage = Storage(warehouse.spark, folder)
    if not storage.exists(folder):
        raise FileNotFoundError(folder)
    report_hidden(warehouse.spark, folder)
    export_names = [
        name
        for name in sorted(storage.names(folder))
        if not name.startswith(("_", "."))
        and (name.endswith(".csv") or not storage.is_file(f"{folder}/{name}"))
    ]

    def load_table(name: str) -> Table:
        table = warehouse.table(name.removesuffix(".csv"), SOURCE)
        _load_export(table, f"{folder}/{name}", ingested_at, max_columns)
        return table

    return map_concurrently(warehouse.spark, load_table, export_names)


def summarize_exports(tables: Sequence[Table]) -> DataFrame:
    """Count rows, populated rows, distinct values and characters per table and CSV column."""
    summaries = {
        table.name: summarize_text_columns(table.read(), get_stored_columns(table))
        for table in tables
    }
    return union_with_labels(summaries, "table_name")


def append_increments(
    warehouse: Warehouse,
    entity: Entity,
    folder: str,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Append every record in a folder to an entity's raw table, including duplicates.

    A file with a column outside the entity's schema is rejected entirely, since loading it would
    lose data. Rejected files are logged, recorded in ``<entity>_rejected_files`` and returned.
    Raises ``ValueError`` if staging has already reached the load timestamp.
    """
    table = warehouse.raw(entity)
    fields = list(entity.fields)
    load_ts = resolve_load_timestamp(table, ingested_at)
    if is_staged(warehouse, entity.name, load_ts):
        raise ValueError(
            f"{entity.name} are staged up to {load_ts}; load under a later time"
        )
    report_hidden(warehouse.spark, folder)
    files = CsvFiles.in_folder(warehouse.spark, folder)
    rejected_table = warehouse.table(f"{entity.name}_rejected_files", SOURCE)
    num_rejected = rejected_table.append(
        with_audit_columns(files.unknown_columns(fields), load_ts)
    )
    valid_df = files.conforming(fields).records(fields).drop(RESCUED_DATA)
    table.append(with_audit_columns(valid_df, load_ts), merge_schema=True)
    if num_rejected:
        log.warning(
            "%d files have unknown columns; see %s", num_rejected, rejected_table.path
        )
    return rejected_table.read().filter(F.col("ingested_at") == F.lit(load_ts))


def _load_export(
    table: Table, path: str, ingested_at: datetime | None, max_columns: int
) -> None:
    """Overwrite a table's data and schema from CSV files, with one string column per header."""
    files = CsvFiles.in_folder(table.spark, path)
    column_mapping = column_names(files.header_names(max_columns))
    records_df = files.records(list(column_mapping), renamed=column_mapping).drop(
        RESCUED_DATA
    )
    table.replace(
        with_audit_columns(records_df, ingested_at), {HEADER_COLUMNS: column_mapping}
    )
