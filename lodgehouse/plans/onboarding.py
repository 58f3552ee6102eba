"""Declarative onboarding of new CSV sources into tested current-state and history tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import AUDIT_COLUMNS, ENTITIES, RESCUED_DATA, Entity
from lodgehouse.functions.columns import quoted
from lodgehouse.functions.text import parse_json_object
from lodgehouse.operators.frames import with_missing_columns
from lodgehouse.operators.history import CheckColumnsRule, TimestampRule
from lodgehouse.plans.batch import BatchPipeline, save_report, update_snapshot
from lodgehouse.quality.statistics import (
    build_key_test_report,
    compute_table_statistics,
)
from lodgehouse.session import run_concurrently
from lodgehouse.sources.raw_tables import column_names, get_stored_columns
from lodgehouse.sources.warehouse import Warehouse
from lodgehouse.streaming.ingest import ingest_source


@dataclass(frozen=True)
class Source:
    """Configuration for a user-defined source. Field names must match the CSV headers exactly.

    Attributes:
        name: The raw table's name, also used in the other tables' names.
        key: The field that identifies a record.
        fields: The SQL type of each field. Deduplication within a load keeps the row with the
            greatest ``created_at`` (if declared), then file path, then other fields in this order.
        tracked: The fields that create a new version when they change.
    """

    name: str
    key: str
    fields: Mapping[str, str]
    tracked: Sequence[str] = ()

    def __post_init__(self) -> None:
        if (
            not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII)
            or self.name in ENTITIES
        ):
            raise ValueError(
                f"{self.name!r} is not a plain name, or is that of a built-in entity"
            )
        if undeclared := {self.key, *self.tracked} - self.fields.keys():
            raise ValueError(f"{self.name} declares no field {min(undeclared)!r}")

    @property
    def columns(self) -> dict[str, str]:
        """Map fields to column names, key first, using underscores to make them SQL-safe."""
        headers = list(dict.fromkeys([self.key, *self.fields]))
        sanitized = [
            re.sub(r"\W|^(?=\d)", "_", header, flags=re.ASCII) for header in headers
        ]
        if len(set(sanitized)) < len(sanitized):
            raise ValueError(
                f"two fields of {self.name} differ only in their punctuation"
            )
        unique_names = column_names(sanitized, reserved=["valid_from", "valid_to"])
        return dict(zip(headers, unique_names.values(), strict=True))

    def entity(self) -> Entity:
        """Convert the source to an ``Entity`` for use with the models."""
        types = {column: self.fields[header] for header, column in self.columns.items()}
        tracked = tuple(self.columns[header] for header in self.tracked)
        return Entity(
            self.name, types, layout=tuple(types), derived={}, tracked=tracked
        )


class SourcePipeline:
    """Maintains the ``raw``, ``current``, ``history`` and ``test_results`` tables of a source."""

    def __init__(self, warehouse: Warehouse, source: Source):
        self.warehouse, self.source = warehouse, source
        self._entity = source.entity()
        self._batch = BatchPipeline(warehouse)
        self.raw = warehouse.raw(self._entity)
        self.current = self._batch.staging(self._entity)
        self.history = self._batch.snapshot(self._entity)
        self.test_results = warehouse.table(
            f"{source.name}_test_results", key=["tested_at"]
        )

    def run(
        self, folder: str, run_at: datetime | None = None, by_timestamp: bool = False
    ) -> DataFrame:
        """Ingest a folder's new files, upsert their rows, record history and test the key.

        A new version is created when a tracked field changes, or on every newer load if
        ``by_timestamp`` is set. Returns the test report. To resume an interrupted run, call again
        with the same ``run_at``.
        """
        run_ts = run_at or datetime.now(UTC)
        entity = self._entity
        ingest_source(
            self.warehouse, entity.name, folder, list(self.source.fields), run_ts
        )
        if (
            not self.current.exists()
            or self.current.high_water_mark != self.raw.high_water_mark
        ):
            self._batch.update_staging(entity, self._new_rows())

        def take_snapshot() -> None:
            check_rule = CheckColumnsRule(entity.tracked or [entity.key], run_ts)
            rule = TimestampRule() if by_timestamp else check_rule
            update_snapshot(self.current, self.history, rule)

        def run_key_tests() -> DataFrame:
            report_df = build_key_test_report(
                compute_table_statistics({self.current.name: self.current.read()})
            )
            return save_report(self.test_results, report_df, run_ts)

        return run_concurrently(self.warehouse.spark, take_snapshot, run_key_tests)[-1]

    def _new_rows(self) -> DataFrame:
        """Return unstaged raw rows, using rescued data for fields an older raw table lacks."""
        stored_columns = get_stored_columns(self.raw)
        rescued_data = parse_json_object(RESCUED_DATA)

        def resolve_column(header: str) -> Column:
            return (
                F.col(quoted(stored_columns[header]))
                if header in stored_columns
                else rescued_data[header]
            )

        new_df = self.raw.read_after(self.current.high_water_mark)
        fields = (
            resolve_column(header).alias(name)
            for header, name in self.source.columns.items()
        )
        return with_missing_columns(new_df, self._entity.raw_schema).select(
            *fields, *AUDIT_COLUMNS
        )
