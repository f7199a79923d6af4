"""Parse crawled movie files, quarantine invalid ones and upsert the latest document versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinolake.functions.json import parse_object
from kinolake.operators.changes import latest_per_key, filter_newer_than_stored
from kinolake.sources.schemas import (
    BOOLEAN,
    CRAWL_VERSION,
    DOCUMENT,
    STRING,
    TIMESTAMP,
    TMDB_FILES,
    schema,
)
from kinolake.sources.scratch import Scratch
from kinolake.sources.tables import Layout, ParquetTable
from kinolake.sources.versioned import VersionedTable

_FILE_SCHEMA = schema(file_name=STRING, readable=BOOLEAN)
COMPACTED_FILES_LAYOUT = Layout(schema(*_FILE_SCHEMA, *DOCUMENT), compact=True)
QUARANTINED_FILES_LAYOUT = Layout(
    schema(*TMDB_FILES, reject_reason=STRING), compact=True
)
STORED_DOCUMENT_SCHEMA = schema(*DOCUMENT, fetched_at=TIMESTAMP, file_name=STRING)


def document_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the movie document table. Initial-load rows have a null fetch time and file name."""
    return VersionedTable(spark, path, STORED_DOCUMENT_SCHEMA, key=["id"])


def parse_files(files: DataFrame) -> DataFrame:
    """Add the ten document fields and ``readable``, true if the body is one valid JSON object."""
    # A generator blocks predicate pushdown, which would repeat the parsing in each later filter.
    document = F.explode(F.array(parse_object(F.col("body"), DOCUMENT)))
    is_readable = F.col("document").isNotNull().alias("readable")
    return files.withColumn("document", document).select(
        *files.columns, is_readable, "document.*"
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Run :func:`parse_files` and add ``reject_reason``. Only rejected files keep ``body``."""
    is_invalid = F.col("id").isNull()
    reason = F.when(~F.col("readable"), "unreadable").when(is_invalid, "no_id")
    return parse_files(files).withColumns(
        {"reject_reason": reason, "body": F.when(is_invalid, F.col("body"))}
    )


def get_latest_documents(parsed: DataFrame) -> DataFrame:
    """Return the most recently fetched document for each id, with a ``versions`` count."""
    documents = parsed.select(*STORED_DOCUMENT_SCHEMA.names)
    return latest_per_key(
        documents, ["id"], CRAWL_VERSION, F.count("*").alias("versions")
    )


def compact(files: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one typed row per file, even if malformed, and return the table."""
    table = ParquetTable(files.sparkSession, path, COMPACTED_FILES_LAYOUT)
    return table.replace(parse_files(files)).read()


def upsert(table: VersionedTable, files: DataFrame, quarantine_path: str) -> DataFrame:
    """Upsert the latest version of each document, unless the stored version is newer.

    Files that are unreadable or lack an id are quarantined and never overwrite stored rows. Returns
    the upserted documents.
    """
    is_rejected = F.col("reject_reason").isNotNull()
    with Scratch(table.spark, "crawl") as scratch:
        validated = scratch.materialize(validate_files(files))
        quarantine = ParquetTable(
            table.spark, quarantine_path, QUARANTINED_FILES_LAYOUT
        )
        quarantine.replace(validated.where(is_rejected))
        latest = get_latest_documents(validated.where(~is_rejected))
        return table.upsert(
            filter_newer_than_stored(latest, table.read(), ["id"], CRAWL_VERSION)
        )
