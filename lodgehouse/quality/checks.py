"""Data quality tests. Each counts failures, reported as a warning or an error based on severity.

Tests are declared by table name, and the names are resolved to DataFrames at run time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgehouse.operators.frames import union_all
from lodgehouse.operators.incremental import find_duplicate_keys
from lodgehouse.operators.joins import lookup

log = logging.getLogger(__name__)

PASS, WARN, ERROR = "pass", "warn", "error"

Tables = Mapping[str, DataFrame]


class DataTestError(RuntimeError):
    """Raised when at least one data test has the status ``error``."""


@dataclass(frozen=True)
class DataTest:
    """A test on one column. ``failing_rows`` returns one row per failure in the given tables."""

    table_name: str
    test_name: str
    column_name: str
    failing_rows: Callable[[Tables], DataFrame]
    severity: str = ERROR


def fail_where(
    table: str, test_name: str, column: str, condition: str, severity: str = ERROR
) -> DataTest:
    """Build a test that fails for each row matching a SQL condition."""
    return DataTest(
        table,
        test_name,
        column,
        lambda tables: tables[table].filter(condition),
        severity,
    )


def not_null(table: str, column: str, severity: str = ERROR) -> DataTest:
    """Build a test that fails for each row where ``column`` is null."""
    return fail_where(table, "not_null", column, f"{column} IS NULL", severity)


def unique(table: str, column: str, severity: str = ERROR) -> DataTest:
    """Build a test that fails once for each duplicated non-null value."""

    def find_failing_rows(tables: Tables) -> DataFrame:
        return find_duplicate_keys(tables[table], column)

    return DataTest(table, "unique", column, find_failing_rows, severity)


def accepted_values(
    table: str, column: str, values: Sequence, severity: str = ERROR
) -> DataTest:
    """Build a test that fails for each row whose non-null value has no exact match in ``values``."""

    def find_failing_rows(tables: Tables) -> DataFrame:
        return tables[table].filter(~F.col(column).isin(list(values)))

    return DataTest(table, "accepted_values", column, find_failing_rows, severity)


def relationship(
    table: str, column: str, parent_table: str, severity: str = ERROR
) -> DataTest:
    """Build a referential integrity test against the same column of ``parent_table``.

    Each row whose non-null value is missing from the parent is a failure.
    """

    def find_failing_rows(tables: Tables) -> DataFrame:
        child_df = tables[table].filter(F.col(column).isNotNull())
        return lookup(child_df, tables[parent_table].select(column), [column], "anti")

    return DataTest(table, "relationship", column, find_failing_rows, severity)


def run_tests(tests: Iterable[DataTest], tables: Tables) -> DataFrame:
    """Return one row per test with its table, test and column names, ``failures`` and ``status``."""

    def build_test_result(test: DataTest) -> DataFrame:
        failure_count_df = test.failing_rows(tables).selectExpr("count(*) AS failures")
        return failure_count_df.select(
            F.lit(test.table_name).alias("table_name"),
            F.lit(test.test_name).alias("test_name"),
            F.lit(test.column_name).alias("column_name"),
            "failures",
            status(test.severity),
        )

    return union_all(map(build_test_result, tests))


def status(severity: str) -> Column:
    """Return the ``status`` column: ``severity`` if there are any ``failures``, otherwise pass."""
    if severity not in (WARN, ERROR):
        raise ValueError(f"the severity must be {WARN} or {ERROR}, not {severity!r}")
    return F.expr(f"if(failures > 0, '{severity}', '{PASS}') AS status")


def raise_on_errors(report_df: DataFrame) -> None:
    """Log a report's warnings, and raise ``DataTestError`` listing all its errors, if any."""
    errors = []
    for result in sorted(report_df.filter(F.col("status") != PASS).collect()):
        message = f"{result.test_name} on {result.table_name}.{result.column_name}: {result.failures}"
        if result.status == ERROR:
            errors.append(message)
        else:
            log.warning("%s", message)
    if errors:
        raise DataTestError("; ".join(errors))
