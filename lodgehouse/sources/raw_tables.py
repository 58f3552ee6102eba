"""Shared helpers for raw table loaders: column naming, audit columns and load timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import AUDIT_COLUMNS, RESCUED_DATA
from lodgehouse.functions.columns import quoted
from lodgehouse.sources.tables import COMMIT, DELETED, Table
from lodgehouse.sources.warehouse import BRONZE, Warehouse

# Commit metadata key under which a raw table stores the mapping from ``column_names``.
HEADER_COLUMNS = "header_columns"


def column_names(
    header_names: Sequence[str], reserved: Sequence[str] = ()
) -> dict[str, str]:
    """Map each header name to a unique column name, appending underscores to resolve collisions.

    Spark column names are case-insensitive, so names that differ only in case also collide.
    """
    used_names = {"", RESCUED_DATA, COMMIT, DELETED, *AUDIT_COLUMNS, *reserved}
    columns = {}
    for header_name in header_names:
        column = header_name
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        columns[header_name] = column
    return columns


def get_stored_columns(table: Table) -> dict[str, str]:
    """Return a raw table's data columns keyed by header name, or an empty dict for a new table."""
    if not table.exists():
        return {}
    header_by_column = {
        column: name for name, column in table.notes.get(HEADER_COLUMNS, {}).items()
    }
    columns = (
        name
        for name in table.schema.names
        if name not in (RESCUED_DATA, *AUDIT_COLUMNS)
    )
    return {header_by_column.get(column, column): column for column in columns}


def resolve_load_timestamp(
    table: Table, ingested_at: datetime | None = None
) -> datetime:
    """Return the timestamp for a load into ``table``: ``ingested_at`` or the current time.

    Timestamps before the table's high-water mark are rejected, as staging would skip those rows.
    """
    load_timestamp = ingested_at or datetime.now(UTC)
    high_water_mark = table.high_water_mark
    if high_water_mark is not None and load_timestamp < high_water_mark:
        raise ValueError(
            f"{table.name} already holds a load of {high_water_mark}, later than {load_timestamp}"
        )
    return load_timestamp


def is_staged(warehouse: Warehouse, name: str, load_timestamp: datetime) -> bool:
    """Return whether staging has reached ``load_timestamp`` and would skip new raw rows with it."""
    high_water_mark = warehouse.table(f"stg_{name}", BRONZE).high_water_mark
    return high_water_mark is not None and high_water_mark >= load_timestamp


def with_audit_columns(df: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Return ``df`` with ``ingested_at`` (default: now) and ``source_file`` as its last columns."""
    load_timestamp = (
        F.current_timestamp() if ingested_at is None else F.lit(ingested_at)
    )
    data_columns = [quoted(name) for name in df.columns if name not in AUDIT_COLUMNS]
    return df.select(*data_columns, load_timestamp.alias("ingested_at"), "source_file")
