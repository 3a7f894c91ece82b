"""Reference DuckDB SQL for selected corpus queries, written against a view named ``documents``."""

from importlib.resources import files


def get_statement(name: str) -> str:
    """Return the SQL statement for the named query."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
