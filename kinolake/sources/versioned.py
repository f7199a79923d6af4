"""Versioned Parquet tables that support atomic upserts by key."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinolake.operators.joins import anti_join, semi_join, skew_join
from kinolake.sources import files
from kinolake.sources.tables import conform_to_schema, empty_table

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_VERSION_NAME = rf"([0-9]{{9}})-(?:{_SNAPSHOT}|{_CHANGES})"


class VersionedTable:
    """A merge-on-read table stored as numbered Parquet folders: a snapshot plus change batches.

    Every write goes to a new folder, which is committed only once Spark writes its ``_SUCCESS``
    marker, so an interrupted write leaves the table unchanged. An upsert writes only the changed
    rows. Once there are more than ``max_changes`` batches, they are compacted into a new snapshot.

    Concurrent writers are not supported. The writer deletes obsolete folders that it created,
    retaining one previous generation for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_changes: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.max_changes = max_changes
        self._written: dict[str, files.OwnedFolder] = {}

    def exists(self) -> bool:
        return bool(self.current_folders())

    def current_folders(self) -> list[str]:
        """Return the latest committed snapshot and later committed change folders, oldest first."""
        current = []
        for name in reversed(self._version_names()):
            if files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                current.insert(0, f"{self.path}/{name}")
                if name.endswith(_SNAPSHOT):
                    break
        return current

    def read(self, ids: DataFrame | None = None) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame.

        ``ids`` filters on the first key column before changes are merged into the snapshot.
        """

        def filter_by_ids(df: DataFrame) -> DataFrame:
            return (
                df if ids is None else semi_join(df, ids.toDF(self.key[0]), self.key[0])
            )

        folders = self.current_folders()
        if not folders:
            return empty_table(self.spark, self.schema)
        snapshot = filter_by_ids(self._scan(folders[:1]))
        change_folders = folders[1:]
        return (
            self._overlay(snapshot, filter_by_ids(self._newest(change_folders)))
            if change_folders
            else snapshot
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, filling missing columns with null."""
        self._write(rows, _SNAPSHOT)

    def upsert(self, changes: DataFrame) -> DataFrame:
        """Upsert ``changes``, replacing all rows with matching keys; return the written rows."""
        written_path = self._write(changes, _CHANGES if self.exists() else _SNAPSHOT)
        if len(self.current_folders()) > 1 + self.max_changes:
            self._write(self.read(), _SNAPSHOT)
        return self._scan([written_path])

    def _overlay(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        return anti_join(rows, changes, self.key).unionByName(changes)

    def _newest(self, change_folders: list[str]) -> DataFrame:
        changes = self._scan(change_folders)
        if len(change_folders) == 1:
            return changes
        version = F.regexp_extract(
            "_metadata.file_path", rf"/{_VERSION_NAME}/[^/]+$", 1
        )
        changes = changes.withColumn("_version", version)
        latest = changes.groupBy(*self.key).agg(F.max("_version").alias("_version"))
        # Both sides scale with the change batches, so a broadcast join would gain very little.
        return skew_join(changes, latest.hint("merge"), [*self.key, "_version"]).drop(
            "_version"
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _version_names(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        return [name for name in names if re.fullmatch(_VERSION_NAME, name)]

    def _write(self, rows: DataFrame, kind: str) -> str:
        active_paths = self.current_folders()
        last_version = max(
            (int(name.split("-")[0]) for name in self._version_names()), default=0
        )
        folder = files.OwnedFolder(
            self.spark, f"{self.path}/{last_version + 1:09d}-{kind}"
        )
        conform_to_schema(rows, self.schema).write.options(
            **SUCCESS_MARKER_OPTIONS
        ).parquet(folder.path)
        for obsolete_path in self._written.keys() - set(active_paths):
            self._written.pop(obsolete_path).remove()
        self._written[folder.path] = folder
        return folder.path
