"""Compaction of the small files created by appends to a Parquet table."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinolake.operators.joins import semi_join
from kinolake.sources import files
from kinolake.sources.scratch import Scratch
from kinolake.sources.tables import Layout, ParquetTable

TARGET_BYTES = 128 * 2**20


def compact(
    table: ParquetTable,
    target_bytes: int = TARGET_BYTES,
    partitions: list[tuple] | None = None,
) -> None:
    """Rewrite partitions that have multiple small files into files of about ``target_bytes``.

    Other partitions are left untouched. If ``partitions`` is given, only those are considered.
    Concurrent writes to the table are not safe.

    Rows are first copied to a staging folder next to the table. If the overwrite is interrupted,
    :func:`recover` restores them from that copy; the next compaction does this automatically.
    """
    recover(table.spark, table.path)
    # Compacted files compress better, so the output may be small enough to compact again.
    while _compact_small_files(table, table.read_partitions(partitions), target_bytes):
        pass


def recover(spark: SparkSession, path: str) -> None:
    """Restore rows lost in an interrupted compaction, preserving any rows appended since."""
    if not (pending := _read_pending_replacement(spark, path)):
        return
    staged_df = spark.read.parquet(f"{_staging_path(path)}/{pending['copy']}").drop(
        "_task"
    )
    layout = Layout(
        staged_df.schema, tuple(pending["partition_by"]), tuple(pending["sort_by"])
    )
    table = ParquetTable(spark, path, layout)
    partition_key = layout.folder().alias("_folder")
    backup_df = staged_df.select("*", partition_key)
    current_df = table.read_or_empty().select("*", partition_key)
    with Scratch(spark, "recover") as scratch:
        missing_df = scratch.materialize(
            backup_df.exceptAll(semi_join(current_df, backup_df, "_folder"))
        )
        if not missing_df.isEmpty():
            table.append(missing_df)
    _write_pending_replacement(spark, path)


def file_counts(table: ParquetTable) -> DataFrame:
    """Return the data file count (``files``) and total size (``bytes``) of each partition."""
    sizes_df = _file_sizes(table.read(), *table.layout.partition_by)
    return sizes_df.groupBy(*table.layout.partition_by).agg(
        F.count("*").alias("files"), F.sum("_bytes").alias("bytes")
    )


def _compact_small_files(table: ParquetTable, df: DataFrame, target_bytes: int) -> bool:
    """Run one compaction pass. Return whether any partition was rewritten into multiple files."""
    if df.isEmpty():
        return False
    spark = table.spark
    layout = table.layout
    partition_key = table.layout.folder().alias("_folder")
    target_files = F.greatest(F.round(F.sum("_bytes") / target_bytes), F.lit(1)).cast(
        "int"
    )
    should_compact = (F.count_if(F.col("_bytes") < target_bytes / 2) > 1) & (
        target_files < F.count("*")
    )
    grouped_sizes = _file_sizes(df, partition_key).groupBy("_folder")
    with Scratch(spark, "compaction") as scratch:
        plan_df = scratch.materialize(
            grouped_sizes.agg(
                F.when(should_compact, target_files).alias("_files")
            ).dropna()
        )
        num_tasks, max_files = plan_df.agg(F.sum("_files"), F.max("_files")).first()
        if not num_tasks:
            return False
        salt = (F.hash("_metadata.file_path") + F.col("_metadata.row_index")).alias(
            "_serial"
        )
        task_id = F.pmod(
            F.hash("_folder") + F.pmod("_serial", "_files"), F.lit(num_tasks)
        ).cast("int")
        staging_id = uuid.uuid4().hex
        staging = files.OwnedFolder(spark, f"{_staging_path(table.path)}/{staging_id}")
        selected_df = df.select("*", partition_key, salt).join(plan_df, "_folder")
        selected_df.select(*layout.schema.names, task_id.alias("_task")).write.parquet(
            staging.path
        )

    staged_df = spark.read.parquet(staging.path)
    if layout.sort_by and not layout.partition_by:
        staged_df = staged_df.repartitionByRange(num_tasks, *layout.sort_by)
    else:
        staged_df = staged_df.repartitionById(num_tasks, "_task")
    layout_metadata = {"partition_by": layout.partition_by, "sort_by": layout.sort_by}
    _write_pending_replacement(spark, table.path, copy=staging_id, **layout_metadata)
    table.save(staged_df.drop("_task"), "overwrite", partitionOverwriteMode="dynamic")
    _write_pending_replacement(spark, table.path)
    staging.remove()
    return max_files > 1


def _file_sizes(df: DataFrame, *group_by: Column | str) -> DataFrame:
    size = F.col("_metadata.file_size").alias("_bytes")
    return df.select(
        *group_by, F.col("_metadata.file_path").alias("_file"), size
    ).distinct()


def _read_pending_replacement(spark: SparkSession, path: str) -> dict:
    """Read the marker file of an in-progress overwrite, or return ``{}`` if there is none.

    A truncated marker is safe to ignore, since it is only written before or after the overwrite.
    """
    try:
        return json.loads(
            files.read_text(spark, f"{_staging_path(path)}/pending.json") or "{}"
        )
    except json.JSONDecodeError:
        return {}


def _write_pending_replacement(
    spark: SparkSession, path: str, **metadata: object
) -> None:
    files.write_text(spark, f"{_staging_path(path)}/pending.json", json.dumps(metadata))


def _staging_path(path: str) -> str:
    """Return the staging path, a hidden sibling folder that is unaffected by table overwrites."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}_{name}.compaction"
