"""Look up the predefined queries and their SQL equivalents by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from txnwatch.plans import (
    analytics,
    backtests,
    books,
    estimates,
    investigation,
    learning,
    reports,
    screening,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = resources.files(__package__) / "sql"

_MODULES = (
    screening,
    streams,
    analytics,
    books,
    reports,
    upkeep,
    investigation,
    backtests,
    estimates,
    learning,
)


def named_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return the self-contained DuckDB equivalents of the queries, keyed by query name.

    The statements expect views named after the input tables.
    """
    return {
        file.name.removesuffix(".sql"): load_sql_statement(f"{subdir.name}/{file.name}")
        for subdir in _SQL_FOLDER.iterdir()
        if subdir.is_dir()
        for file in subdir.iterdir()
    }


def load_sql_statement(path: str) -> str:
    """Load the statement at `path`, relative to the SQL folder, and prepend the shared views."""
    shared_sql, query_sql = (
        (_SQL_FOLDER / name).read_text("utf-8") for name in ("shared_views.sql", path)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
