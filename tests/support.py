"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lodgehouse.entities import RESCUED_DATA, Entity

UTC_TIMESTAMP = pa.timestamp("us", tz="UTC")


def data_folder(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files, keyed by relative path, under a folder and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def make_raw_table(entity: Entity, records: Iterable[dict]) -> pa.Table:
    """Build a raw log as an Arrow table. ``day`` sets the load date; omitted fields are null."""
    string_fields = [(name, pa.string()) for name in (*entity.fields, RESCUED_DATA)]
    schema = pa.schema(
        [*string_fields, ("ingested_at", UTC_TIMESTAMP), ("source_file", pa.string())]
    )
    rows = [
        {"source_file": f"{record['day']}.csv", "ingested_at": at(record["day"])}
        | record
        for record in records
    ]
    return pa.Table.from_pylist(rows, schema)


def make_raw_df(
    spark: SparkSession, entity: Entity, records: Iterable[dict]
) -> DataFrame:
    """Return the result of ``make_raw_table`` as a Spark DataFrame."""
    return spark.createDataFrame(make_raw_table(entity, records))


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sort_nulls_first(zip(*values, strict=True))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using depth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        collect_rows(actual), collect_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).removeprefix("large_"))
        for column in table.schema
    ]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return found == wanted
