"""Named row-level expectations that count violations without dropping rows.

A table's totals are computed during the write and stored in the same commit. They need no extra
scan, and a replayed or resumed update cannot double-count a row. A small audit log table records
each update's counts and retains them across mart rebuilds.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgehouse.operators.frames import create_small_df
from lodgehouse.sources.tables import CommitMetadata, Table

# Maps each rule name to its condition, given as a Column or a SQL expression.
Rules = Mapping[str, Column | str]

_COUNTS_SCHEMA = (
    "table_name string, expectation string, passed_rows bigint, failed_rows bigint"
)
_OUTCOMES = ("passed", "failed")


def not_null_rules(columns: Iterable[str]) -> Rules:
    """Return a not-null rule named ``valid_<column>`` for each column."""
    return {f"valid_{name}": f"{name} IS NOT NULL" for name in columns}


def build_expectation_metrics(
    rules: Rules, previous_metadata: CommitMetadata | None = None
) -> CommitMetadata:
    """Build a write's pass and fail metrics, added to the totals in ``previous_metadata``.

    A row passes only if the condition is true; null fails.
    """
    metrics = {}
    for name, condition in rules.items():
        passes = (
            F.expr(condition) if isinstance(condition, str) else condition
        ).eqNullSafe(True)
        for metric, predicate in zip(
            _metric_names(name), (passes, ~passes), strict=True
        ):
            metrics[metric] = F.count_if(predicate) + (previous_metadata or {}).get(
                metric, 0
            )
    return metrics


@dataclass(frozen=True)
class MonitoredTable:
    """A table and its rules. Each update counts all rows if ``rebuilt``, otherwise only new rows."""

    table: Table
    rules: Rules
    rebuilt: bool = False

    def totals(self) -> dict[str, list[int]]:
        """Return the passed and failed row counts per rule from the table's commit metadata."""
        metadata = self.table.notes
        return {
            name: [metadata.get(metric, 0) for metric in _metric_names(name)]
            for name in self.rules
        }


def get_expectation_totals(
    spark: SparkSession, monitored_tables: Iterable[MonitoredTable]
) -> DataFrame:
    """Return the passed and failed row counts per table and expectation, over all stored rows."""
    rows = [
        (m.table.name, name, *counts)
        for m in monitored_tables
        for name, counts in m.totals().items()
    ]
    return create_small_df(spark, rows, _COUNTS_SCHEMA)


def record_update(
    audit_log: Table,
    monitored_tables: Sequence[MonitoredTable],
    update_no: int | None = None,
) -> None:
    """Write one row per table and rule to ``audit_log``, with the counts since its last update.

    If ``update_no`` is omitted, the next number is used, provided any table has changed. A number
    at or below the last one is treated as a replay and writes nothing.
    """
    metadata = audit_log.notes
    versions = {m.table.name: m.table.version for m in monitored_tables}
    last_update_no = metadata.get("update_no", 0)
    logged_totals = dict(metadata.get("counted", {}))
    rows = []
    if update_no is None:
        update_no = last_update_no + (versions != metadata.get("versions"))
    if update_no <= last_update_no:
        return
    for monitored in monitored_tables:
        previous_totals = logged_totals.get(monitored.table.name, {})
        current_totals = monitored.totals()
        for name, (passed, failed) in current_totals.items():
            old_passed, old_failed = (
                (0, 0) if monitored.rebuilt else previous_totals.get(name, (0, 0))
            )
            deltas = passed - old_passed, failed - old_failed
            rows.append((update_no, monitored.table.name, name, *deltas))
        logged_totals[monitored.table.name] = previous_totals | current_totals
    entries_df = create_small_df(
        audit_log.spark, rows, f"update_no int, {_COUNTS_SCHEMA}"
    )
    audit_log.upsert(
        entries_df,
        {"update_no": update_no, "versions": versions, "counted": logged_totals},
    )


def _metric_names(rule_name: str) -> list[str]:
    return [f"{outcome} rows:{rule_name}" for outcome in _OUTCOMES]
