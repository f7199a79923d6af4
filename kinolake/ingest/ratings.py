"""Upsert rating updates into the stored ratings table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinolake.functions.dates import add_duration
from kinolake.operators.changes import latest_per_key, filter_newer_than_stored
from kinolake.sources.schemas import (
    BIGINT,
    READING_VERSION,
    TIMESTAMP,
    TITLE_RATINGS,
    schema,
)
from kinolake.sources.versioned import VersionedTable

LATENESS_THRESHOLD = timedelta(hours=24)

STORED_RATING_SCHEMA = schema(*TITLE_RATINGS, observed_at=TIMESTAMP, update_id=BIGINT)


def rating_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the ratings table. Rows from the dump have null ``observed_at`` and ``update_id``."""
    return VersionedTable(spark, path, STORED_RATING_SCHEMA, key=["tconst"])


def is_late() -> Column:
    """Return a predicate for updates whose arrival delay exceeds :data:`LATENESS_THRESHOLD`."""
    return F.col("received_at") > add_duration("observed_at", LATENESS_THRESHOLD)


def get_latest_readings(updates_df: DataFrame, *aggregations: Column) -> DataFrame:
    """Return each title's latest reading by event time, not arrival order. Corrections win ties."""
    readings_df = updates_df.select(*STORED_RATING_SCHEMA.names)
    return latest_per_key(readings_df, ["tconst"], READING_VERSION, *aggregations)


def upsert(table: VersionedTable, updates_df: DataFrame) -> DataFrame:
    """Upsert the latest reading for each title and return the upserted rows.

    Nulls and decreasing vote counts are accepted. A replayed or late-arriving batch never
    overwrites a newer reading.
    """
    latest_df = get_latest_readings(updates_df)
    return table.upsert(
        filter_newer_than_stored(latest_df, table.read(), ["tconst"], READING_VERSION)
    )


def classify_upserts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Label every rating after an upsert with its ``outcome``: inserted, updated or unchanged."""
    rating_values = F.struct("averagerating", "numvotes")
    outcome = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") == rating_values, "unchanged")
        .otherwise("updated")
    )
    return after_df.join(
        before_df.select("tconst", rating_values.alias("earlier")), "tconst", "left"
    ).select(*TITLE_RATINGS.names, "observed_at", outcome.alias("outcome"))
