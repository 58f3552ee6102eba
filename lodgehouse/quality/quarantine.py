"""Quarantine raw rows whose values cannot be cast to their declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import AUDIT_COLUMNS, Entity
from lodgehouse.functions.columns import all_of, is_unparseable
from lodgehouse.plans import models
from lodgehouse.sources.tables import Table
from lodgehouse.sources.warehouse import BRONZE, Warehouse


class BadValueError(ValueError):
    """Raised when strict validation finds a value that cannot be cast to its field's type."""


def quarantine_invalid_rows(
    warehouse: Warehouse, entity: Entity, raw_df: DataFrame, strict: bool = False
) -> tuple[Table, Table]:
    """Write each raw row to either the clean or the quarantine table, and return both tables.

    Rows whose values all cast successfully are written, typed, to ``clean_<entity>``. The rest are
    written unchanged to ``quarantine_<entity>``. If ``strict``, any invalid value raises
    ``BadValueError`` after the quarantine table is written, leaving the clean table unchanged.
    """
    is_valid = all_of(
        ~cast_failed for cast_failed in _cast_failure_conditions(entity).values()
    )
    clean_table = warehouse.table(f"clean_{entity.name}", BRONZE)
    quarantine_table = warehouse.table(f"quarantine_{entity.name}", BRONZE)
    invalid_count = quarantine_table.replace(raw_df.filter(~is_valid))
    if strict and invalid_count:
        raise BadValueError(
            f"{invalid_count} {entity.name} do not convert; see {quarantine_table.path}"
        )
    clean_table.replace(models.cast_raw(raw_df.filter(is_valid), entity))
    return clean_table, quarantine_table


def find_bad_values(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per value that is present but fails to cast, with its key and audit columns."""
    failure_structs = [
        F.when(
            cast_failed,
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")),
        )
        for name, cast_failed in _cast_failure_conditions(entity).items()
    ]
    exploded_df = raw_df.select(
        F.lit(entity.name).alias("entity"),
        F.col(entity.key).alias("record_key"),
        F.inline(F.array(*failure_structs)),
        *AUDIT_COLUMNS,
    )
    return exploded_df.filter("column_name IS NOT NULL")


def _cast_failure_conditions(entity: Entity) -> dict[str, Column]:
    return {
        name: is_unparseable(name, data_type)
        for name, data_type in entity.fields.items()
        if data_type != "string"
    }
