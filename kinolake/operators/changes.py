"""Operators for selecting row versions and comparing table snapshots."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the highest version per key, plus ``aggregates`` over the key's rows.

    Uses an aggregation rather than a window function, so hot keys are partially aggregated before
    the shuffle and streaming DataFrames are supported.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_latest")
    aggregated_df = df.groupBy(*keys).agg(latest, *aggregates)
    return aggregated_df.select(
        *keys, "_latest.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def filter_newer_than_stored(
    df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Keep the rows of ``df`` (one per key) that are new or newer than the stored version.

    Stored rows with a null version come from the initial load and are always treated as older.
    """
    versioned_df = stored_df.dropna(subset=list(version_cols))
    stored_versions_df = versioned_df.select(
        *keys, F.struct(*version_cols).alias("_stored")
    ).hint("merge")
    is_newer = F.col("_stored").isNull() | (F.struct(*version_cols) > F.col("_stored"))
    return (
        df.join(stored_versions_df, list(keys), "left")
        .where(is_newer)
        .select(*df.columns)
    )


def differing_columns(old: Column, new: Column, field_names: Iterable[str]) -> Column:
    """Return the sorted names of fields that differ in two structs; empty if a struct is null."""
    differing = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in sorted(field_names)
    ]
    return F.when(old != new, F.array_compact(F.array(*differing))).otherwise(F.array())


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit row hash, used to reduce shuffle size when only equality matters."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*columns, *[F.isnull(name) for name in columns]]
    return F.struct(*[F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)])


def compare_row_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each distinct row of two tables with its ``before`` and ``after`` counts.

    Rows are compared on all columns using null-safe equality.
    """
    tagged_df = before_df.withColumn("_new", F.lit(False)).unionByName(
        after_df.withColumn("_new", F.lit(True))
    )
    return tagged_df.groupBy(*before_df.columns).agg(
        F.count_if(~F.col("_new")).alias("before"), F.count_if("_new").alias("after")
    )
