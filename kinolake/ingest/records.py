"""Apply inserts, updates and deletes to akas, credits and people."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinolake.operators.changes import (
    differing_columns,
    latest_per_key,
    filter_newer_than_stored,
)
from kinolake.operators.joins import semi_join
from kinolake.sources.schemas import BIGINT, BOOLEAN, INPUT_SCHEMAS, schema
from kinolake.sources.versioned import VersionedTable


class RecordKind(NamedTuple):
    """An input table, its change feed and its key columns."""

    input_name: str
    delivery_name: str
    key: tuple[str, ...]

    def table(self, spark: SparkSession, path: str) -> VersionedTable:
        """Return the record table. Deletes leave tombstones so older changes cannot undo them."""
        stored_schema = schema(
            *INPUT_SCHEMAS[self.input_name], change_id=BIGINT, deleted=BOOLEAN
        )
        return VersionedTable(spark, path, stored_schema, self.key)


RECORD_KINDS = (
    RecordKind("title_akas", "aka_changes", ("titleid", "ordering")),
    RecordKind("title_principals", "credit_changes", ("tconst", "ordering")),
    RecordKind("name_basics", "name_changes", ("nconst",)),
)


def is_not_deleted() -> Column:
    return ~F.col("deleted").eqNullSafe(True)


def merge(table: VersionedTable, changes_df: DataFrame) -> DataFrame:
    """Upsert the latest change per key if newer than the stored row; return the applied changes."""
    latest_df = latest_per_key(
        changes_df.select(*table.schema.names), table.key, ["change_id"]
    )
    return table.upsert(
        filter_newer_than_stored(latest_df, table.read(), table.key, ["change_id"])
    )


def classify_changes(
    kind: RecordKind, before_df: DataFrame, applied_df: DataFrame
) -> DataFrame:
    """Return each applied change's ``outcome`` and, for updates, its ``changed_columns``."""
    key_columns = list(kind.key)
    columns = INPUT_SCHEMAS[kind.input_name].names
    values = F.when(
        is_not_deleted(),
        F.struct(*(name for name in columns if name not in key_columns)),
    )
    previous_df = (
        semi_join(before_df, applied_df, key_columns)
        .groupBy(*key_columns)
        .agg(F.max(values).alias("old"))
    )
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.eqNullSafe(new), "unchanged")
        .when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    joined_df = applied_df.select(*key_columns, "change_id", values.alias("new")).join(
        previous_df, key_columns, "left"
    )
    return joined_df.select(
        F.lit(kind.input_name).alias("table_name"),
        F.col(key_columns[0]).alias("record_id"),
        *key_columns[1:],
        "change_id",
        outcome.alias("outcome"),
        differing_columns(old, new, set(columns) - set(key_columns)).alias(
            "changed_columns"
        ),
    )
