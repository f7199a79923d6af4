"""Plain Parquet tables with a declared schema and layout."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinolake.session import session_settings
from kinolake.sources import files
from kinolake.sources.scratch import Scratch
from kinolake.sources.small_folders import write_partition_files

# Prevents adaptive query execution from coalescing thousands of small partitions into one task.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB"
}


@dataclass(frozen=True)
class Layout:
    """A table's schema, partition columns and sort order.

    ``sort_by`` sorts an unpartitioned table globally, so files cover disjoint key ranges. In a
    partitioned table, it sorts the rows within each file. ``compact`` adds a shuffle to even out
    file sizes when the input is many tiny files or one huge file; partitioned and sorted tables
    are always shuffled. ``small_folders`` marks a table partitioned by a single string column with
    only a few rows per partition. ``spread_by`` lists the partition columns used to distribute
    rows across write tasks, and defaults to all of them.
    """

    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    compact: bool = False
    small_folders: bool = False
    spread_by: tuple[str, ...] = ()

    def folder(self) -> Column:
        """Return the partition key as a non-null struct, constant for unpartitioned tables."""
        return F.struct(*self.partition_by or [F.lit(0)])


@dataclass(frozen=True)
class ParquetTable:
    """A folder of Parquet files that any engine can read."""

    spark: SparkSession
    path: str
    layout: Layout

    @classmethod
    def discover(cls, spark: SparkSession, path: str) -> ParquetTable:
        """Infer an existing table's schema and partitioning, with partition values as strings."""
        no_type_inference = {
            "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
        }
        with session_settings(spark, no_type_inference):
            df = spark.read.parquet(path, mergeSchema=True)
        segments = df.inputFiles()[0].split("/")
        partition_columns = {
            unquote(seg).partition("=")[0] for seg in segments if "=" in seg
        }
        partition_by = tuple(name for name in df.columns if name in partition_columns)
        return cls(spark, path, Layout(df.schema, partition_by))

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, restoring partition columns to their declared types and positions."""
        reader = self.spark.read.schema(self.layout.schema)
        if not self.layout.partition_by:
            return reader.parquet(self.path)
        with _single_job_listing(self.spark, levels=len(self.layout.partition_by)):
            return reader.parquet(self.path).select(*self.layout.schema.names)

    def read_or_empty(self) -> DataFrame:
        return (
            self.read()
            if self.exists()
            else empty_table(self.spark, self.layout.schema)
        )

    def read_partitions(self, partitions: Sequence[tuple] | None) -> DataFrame:
        """Read the given partitions without listing any others, or the whole table if ``None``."""
        if partitions is None:
            return self.read()
        paths = [
            path
            for path in map(self._path_of, partitions)
            if files.exists(self.spark, path)
        ]
        if not paths:
            return empty_table(self.spark, self.layout.schema)
        reader = self.spark.read.schema(self.layout.schema).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self.layout.schema.names)

    def replace(self, rows: DataFrame) -> ParquetTable:
        """Overwrite the entire table with ``rows``, dropping all existing partitions."""
        if self.layout.small_folders and (
            local_path := files.mounted_path(self.spark, self.path)
        ):
            return self._replace_small_folders(self._declared(rows), local_path)
        return self._write(rows, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(
        self, rows: DataFrame, emptying: Sequence[tuple] = ()
    ) -> ParquetTable:
        """Overwrite the partitions present in ``rows`` using dynamic partition overwrite.

        Partitions in ``emptying`` are truncated if they receive no rows; all others are left
        untouched. ``rows`` may be read from this table.
        """
        old_files = {
            path: files.list_names(self.spark, path)
            for path in map(self._path_of, emptying)
        }
        self._write(rows, "overwrite", partitionOverwriteMode="dynamic")
        empty_df = empty_table(self.spark, self.layout.schema).drop(
            *self.layout.partition_by
        )
        for path, names in old_files.items():
            if names and files.list_names(self.spark, path) == names:
                empty_df.write.parquet(path, "overwrite")
        return self

    def append(self, rows: DataFrame) -> ParquetTable:
        """Append ``rows`` to the table."""
        # Jobs with the same attempt ID share a temporary output folder. Use a unique ID so this
        # job does not also commit files left by a killed job, which would duplicate rows.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        return self._write(rows, "append", **attempt_options)

    def save(self, rows: DataFrame, mode: str, **options: str) -> None:
        """Write ``rows`` without shuffling. The caller must repartition them for the file layout."""
        partition_by = self.layout.partition_by
        sort_by = self.layout.sort_by
        if sort_by:
            rows = rows.sortWithinPartitions(*partition_by, *sort_by)
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
        )
        options = {"compression": codec, **options}
        rows.write.options(**options).partitionBy(*partition_by).parquet(
            self.path, mode
        )

    def _path_of(self, partition: tuple) -> str:
        spec = zip(self.layout.partition_by, partition, strict=True)
        return "/".join(
            [self.path, *(files.partition_folder(self.spark, *pair) for pair in spec)]
        )

    def _declared(self, rows: DataFrame) -> DataFrame:
        if missing_columns := set(self.layout.schema.names) - set(rows.columns):
            raise ValueError(
                f"rows for {self.path} lack {', '.join(sorted(missing_columns))}"
            )
        return rows.to(self.layout.schema)

    def _replace_small_folders(self, rows: DataFrame, local_path: str) -> ParquetTable:
        """Truncate and reload the table, writing ``_SUCCESS`` only after the load completes."""
        (key,) = self.layout.partition_by
        no_success_marker = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
        }
        empty_df = empty_table(self.spark, self.layout.schema)
        self.save(
            empty_df, "overwrite", partitionOverwriteMode="static", **no_success_marker
        )
        rows = rows.hint("rebalance", key).sortWithinPartitions(
            key, *self.layout.sort_by
        )
        with session_settings(self.spark, _PARALLEL_WRITE_SETTINGS):
            write_partition_files(rows, local_path, key)
        files.write_text(self.spark, f"{self.path}/_SUCCESS", "")
        self.spark.catalog.refreshByPath(self.path)
        return self

    def _write(self, rows: DataFrame, mode: str, **options: str) -> ParquetTable:
        partition_by = self.layout.partition_by
        sort_by = self.layout.sort_by
        rows = self._declared(rows)
        with Scratch(self.spark, "write") as scratch, session_settings(
            self.spark, _PARALLEL_WRITE_SETTINGS
        ):
            if sort_by and not partition_by:
                # Range partitioning samples its input, so materialize to avoid computing it twice.
                # This also allows overwriting a sorted table with rows read from it.
                rows = scratch.materialize(rows).repartitionByRange(*sort_by)
            elif partition_by or self.layout.compact:
                # Small partitions get one file each; large partitions are split across tasks.
                rows = rows.hint("rebalance", *self.layout.spread_by or partition_by)
            self.save(rows, mode, **options)
        return self


def _single_job_listing(
    spark: SparkSession, levels: int
) -> AbstractContextManager[None]:
    """Configure partition discovery to use one job with a task per core, not a job per region."""
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    settings = {f"{prefix}.parallelism": str(spark.sparkContext.defaultParallelism)}
    if levels > 1:
        settings[f"{prefix}.threshold"] = "4"
    return session_settings(spark, settings)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with nulls."""
    columns = {name: F.col(name) for name in rows.columns}
    return rows.select(
        *[
            columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame, such as one row per table, from literals in the query plan."""
    structs = [
        F.struct(
            *[
                F.lit(value).cast(f.dataType).alias(f.name)
                for value, f in zip(row, schema)
            ]
        )
        for row in rows
    ]
    return spark.tvf.inline(F.array(*structs))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(0).limit(0), schema)
