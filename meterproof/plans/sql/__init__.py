"""Reference DuckDB SQL for the output of each plan with its default arguments.

The statements favour clarity over performance. The tests compare each plan with the statement
of the same name, run against views named after the source tables.
"""

from __future__ import annotations

from importlib.resources import files

_DEFINITIONS = "definitions"


def _read_sql_file(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Return the sorted names of the plans that have a SQL statement."""
    sql_files = (
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return sorted({name.removesuffix(".sql") for name in sql_files} - {_DEFINITIONS})


def with_definitions(query: str) -> str:
    """Prepend the shared CTEs in ``definitions.sql``, such as ``active`` and ``meter_days``, to a query."""
    return f"{_read_sql_file(_DEFINITIONS)}SELECT * FROM (\n{query})"


def build_statement(name: str) -> str:
    """Build the complete SQL statement for a plan."""
    return with_definitions(_read_sql_file(name))
