"""Reference implementations of the queries in DuckDB SQL, over the same input tables.

Each ``sql/<name>.sql`` computes in a single pass what the Spark job builds incrementally, so the
two share no logic. The tests compare their results.
"""

from __future__ import annotations

import re
from importlib import resources

from lodgehouse.entities import ENTITIES, Entity

# Accepted string formats per type. DuckDB's own casts are more lenient, e.g. parsing 3.0 as 3.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "boolean": r"(?i)true|t|yes|y|1|false|f|no|n|0",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?",
}


def statement(name: str) -> str:
    """Render ``sql/<name>.sql`` as a full statement. Input tables must be registered by name."""
    return with_shared_views(_render_sql(name))


def with_shared_views(query: str) -> str:
    """Prepend the views in ``sql/shared_views.sql`` to a query as CTEs."""
    views = _read_sql("shared_views").format(
        raw_values="\nUNION ALL ".join(
            v for e in ENTITIES.values() for v in _raw_value_selects(e)
        ),
        **{f"{name}_fields": typed_fields(entity) for name, entity in ENTITIES.items()},
    )
    return f"WITH\n{views}\nSELECT * FROM (\n{query}\n)"


def _read_sql(name: str) -> str:
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def _render_sql(name: str) -> str:
    """Read a SQL file, recursively inlining each ``${other}`` file reference as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{_render_sql(match[1])})", _read_sql(name)
    )


def _safe_cast_sql(column: str, data_type: str) -> str:
    if data_type == "string":
        return column
    trim_expr = f"trim({column}, ' ')"
    cast_expr = f"try_cast({trim_expr} AS {data_type})"
    if data_type == "timestamp":
        cast_expr = f"timezone('UTC', {cast_expr})"
    return f"if(regexp_full_match({trim_expr}, '{_TYPE_PATTERNS[data_type]}'), {cast_expr}, NULL)"


def typed_fields(entity: Entity) -> str:
    names = entity.typed_fields
    return ", ".join(
        f"{_safe_cast_sql(name, entity.fields[name])} AS {name}" for name in names
    )


def _raw_value_selects(entity: Entity) -> list[str]:
    return [
        f"SELECT '{entity.name}' AS entity, {entity.key} AS record_key, '{name}' AS column_name,"
        f" {name} AS raw_value, ingested_at, source_file,"
        f" {name} IS NOT NULL AND {_safe_cast_sql(name, data_type)} IS NULL AS fails"
        f" FROM raw_{entity.name}"
        for name, data_type in entity.fields.items()
    ]
