"""Intermediate tables in the cluster's shared checkpoint folder.

Writing a DataFrame there as Parquet truncates its lineage. The result survives executor loss and
gives Spark accurate size statistics for planning subsequent joins.
"""

from __future__ import annotations

import tempfile
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from kinolake.sources.files import OwnedFolder

_folders_by_application: dict[str, dict[str, OwnedFolder]] = defaultdict(dict)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage, valid until :func:`release_scratch` is called."""
    folders = _folders_by_application[spark.sparkContext.applicationId]
    root = _shared_root(spark)
    if root not in folders:
        folders.setdefault(
            root, OwnedFolder(spark, f"{root}/{_unique_name('kinolake')}")
        )
    return f"{folders[root].path}/{_unique_name(label)}"


def output_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``<output_dir>/<name>``, or a new scratch path if ``output_dir`` is not set."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate their lineage."""
    return _write_and_read(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, label)
    )


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's intermediate tables. Call after their results are consumed."""
    for folder in _folders_by_application.pop(
        spark.sparkContext.applicationId, {}
    ).values():
        folder.remove()


class Scratch:
    """Context manager for intermediate tables that are deleted on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._label = label
        self._tables: list[OwnedFolder] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._tables:
            self._tables.pop().remove()

    def materialize(self, rows: DataFrame) -> DataFrame:
        folder = OwnedFolder(self._spark, new_scratch_path(self._spark, self._label))
        self._tables.append(folder)
        return _write_and_read(self._spark, rows, folder.path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:12]}"


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
