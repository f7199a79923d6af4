"""Integrity checks for orphaned foreign keys and conflicting TMDB documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.operators.joins import union_all


def find_orphan_ids(
    foreign_keys: Mapping[str, DataFrame], primary_keys: DataFrame
) -> DataFrame:
    """Return ids missing from ``primary_keys``, with the number of referencing rows per source.

    Every input DataFrame must have a single id column. Nulls are not reported.
    """
    references = union_all(
        ids.toDF("missing_id").withColumn("source", F.lit(name))
        for name, ids in foreign_keys.items()
    )
    source_counts = [
        F.struct(
            F.lit(name).alias("source_column"),
            F.count_if(F.col("source") == name).alias("row_count"),
        )
        for name in foreign_keys
    ]
    return (
        references.where(F.col("missing_id").isNotNull())
        .groupBy("missing_id")
        .agg(F.array(*source_counts).alias("sources"))
        .join(primary_keys.toDF("missing_id"), "missing_id", "left_anti")
        .select("missing_id", F.inline("sources"))
        .where(F.col("row_count") > 0)
        .select("source_column", "missing_id", "row_count")
    )


def conflicting_documents(documents: DataFrame) -> DataFrame:
    """Find title ids with multiple documents and flag conflicting revenue or budget values.

    These ids cause join fan-out in the fact tables.
    """
    return (
        documents.where(F.col("imdb_id") != "")
        .groupBy("imdb_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("document_count"),
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
            F.min("budget").alias("min_budget"),
            F.max("budget").alias("max_budget"),
            (_has_multiple_values("revenue") | _has_multiple_values("budget")).alias(
                "conflicting"
            ),
        )
        .where(F.col("row_count") > 1)
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks for multiple distinct values, counting null as a value."""
    non_null_count = F.count(column)
    return (non_null_count > 0) & (
        (non_null_count < F.count("*")) | (F.min(column) < F.max(column))
    )
