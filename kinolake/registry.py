"""Registry of named queries from all packages and the reference SQL for their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "lake",
    "plans",
    "ingest",
    "quality",
    "analytics",
    "graph",
    "learning",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    modules = [import_module(f"kinolake.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def expected_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL over the input tables, or None if it has none.

    The SQL is stored in the ``sql`` directory next to the query's module, and is written for
    clarity rather than scale. Queries that cannot be expressed in SQL have no file.
    """
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
