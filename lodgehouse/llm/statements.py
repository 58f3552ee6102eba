"""DuckDB SQL reference implementations of some corpus queries, used by tests to check results."""

from importlib import resources


def statement(name: str) -> str:
    """Load ``sql/<name>.sql``. The query expects its tables to be registered by name."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
