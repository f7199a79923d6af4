"""Data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptyTableError(ValueError):
    """Raised when a table that must contain rows is empty."""


def require_rows(df: DataFrame, description: str) -> None:
    """Raise :class:`EmptyTableError` if ``df`` is empty."""
    if df.isEmpty():
        raise EmptyTableError(f"{description} has no rows")


def check_has_rows(df: DataFrame) -> DataFrame:
    """Return a single-row ``has_rows`` result for monitoring. The scan stops at the first row."""
    return df.limit(1).agg((F.count("*") > 0).alias("has_rows"))
