"""Streaming ingestion of crawled film documents."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinolake.ingest import crawl
from kinolake.operators.changes import latest_per_key
from kinolake.sources.schemas import BIGINT, CRAWL_VERSION, DOCUMENT, TIMESTAMP, schema
from kinolake.sources.tables import ParquetTable
from kinolake.sources.versioned import VersionedTable
from kinolake.streaming.job import StreamJob

_LATEST_DOCUMENT_SCHEMA = schema(*DOCUMENT, fetched_at=TIMESTAMP, versions=BIGINT)
_QUARANTINE_LAYOUT = replace(
    crawl.QUARANTINED_FILES_LAYOUT,
    schema=schema(*crawl.QUARANTINED_FILES_LAYOUT.schema, batch_id=BIGINT),
    partition_by=("batch_id",),
)
_NO_BATCH_ID = -1


class LatestDocuments(StreamJob):
    """Track the most recently fetched document and the version count for each film.

    Files that are malformed or have no ID are quarantined. Each one forms its own group in the
    aggregation, so a single stream reads and parses every file once.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = VersionedTable(
            spark, f"{folder}/documents", _LATEST_DOCUMENT_SCHEMA, ["id"]
        )
        self._quarantine = ParquetTable(
            spark, f"{folder}/quarantine", _QUARANTINE_LAYOUT
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        rejected_file = F.when(F.col("id").isNull(), F.col("file_name"))
        validated = crawl.validate_files(feed).withColumn(
            "rejected_file", rejected_file
        )
        version_count = F.count("*").alias("versions")
        return latest_per_key(
            validated, ["id", "rejected_file"], CRAWL_VERSION, version_count
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch.where(F.col("id").isNotNull()))
        self._set_aside(batch.where(F.col("id").isNull()), batch_id)

    def account_for(self, empty_files: DataFrame) -> None:
        """Quarantine zero-byte files, which Spark's file stream source skips."""
        self._set_aside(crawl.validate_files(empty_files), _NO_BATCH_ID)

    def read(self) -> DataFrame:
        return self._table.read()

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined files with their text and rejection reason."""
        return self._quarantine.read_or_empty().drop("batch_id")

    def _set_aside(self, files: DataFrame, batch_id: int) -> None:
        self._quarantine.replace_partitions(
            files.withColumn("batch_id", F.lit(batch_id))
        )
