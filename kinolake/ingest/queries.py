"""Dry runs of the deliveries in ``data_dir`` against tables in a new scratch directory.

The daily run applies the same merges permanently. The two load-only queries can persist their
results to ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinolake.ingest import crawl, ratings, records, title_dump
from kinolake.operators.joins import union_all
from kinolake.session import run_concurrently
from kinolake.sources.catalogue import Catalogue
from kinolake.sources.schemas import DOCUMENT
from kinolake.sources.scratch import new_scratch_path, output_folder


def title_dump_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the next title dump and return each line's typed values or reject reason."""
    folder = output_folder(spark, output_dir, "title_dump")
    lines_df = Catalogue(spark, data_dir).table("title_dump_lines")
    return title_dump.ingest(lines_df, f"{folder}/titles", f"{folder}/quarantine").drop(
        "line_text"
    )


def title_dump_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that the next dump inserts, updates or deletes."""
    catalogue = Catalogue(spark, data_dir)
    table = title_dump.title_table(spark, new_scratch_path(spark, "titles"))
    table.replace(catalogue.table("title_basics"))
    return title_dump.merge(
        table, title_dump.parse_lines(catalogue.table("title_dump_lines"))
    )


def tmdb_files_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the crawl into a single typed table that accounts for every file."""
    files_df = Catalogue(spark, data_dir).table("tmdb_files")
    return crawl.compact(files_df, output_folder(spark, output_dir, "compacted_crawl"))


def tmdb_documents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawl into the document table and return the resulting table."""
    catalogue = Catalogue(spark, data_dir)
    folder = new_scratch_path(spark, "documents")
    table = crawl.document_table(spark, f"{folder}/documents")
    table.replace(catalogue.table("tmdb_raw", DOCUMENT.names))
    crawl.upsert(table, catalogue.table("tmdb_files"), f"{folder}/quarantine")
    return table.read().drop("file_name")


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating updates and return the ratings table with each title's outcome."""
    catalogue = Catalogue(spark, data_dir)
    table = ratings.rating_table(spark, new_scratch_path(spark, "ratings"))
    table.replace(catalogue.table("title_ratings"))
    before_df = table.read()
    ratings.upsert(table, catalogue.table("rating_updates"))
    return ratings.classify_upserts(before_df, table.read())


def catalogue_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge aka, credit and person changes and return the outcome for each affected record."""
    catalogue = Catalogue(spark, data_dir)

    def merge_and_classify(kind: records.RecordKind) -> DataFrame:
        table = kind.table(spark, new_scratch_path(spark, kind.input_name))
        table.replace(catalogue.table(kind.input_name))
        before_df = table.read()
        applied_df = records.merge(table, catalogue.table(kind.delivery_name))
        return records.classify_changes(kind, before_df, applied_df)

    return union_all(run_concurrently(spark, merge_and_classify, records.RECORD_KINDS))


def typed_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the credits (the largest dump) to a typed table and return it."""
    typed_catalogue = Catalogue(spark, data_dir).convert(
        new_scratch_path(spark, "typed"), ["title_principals"]
    )
    return typed_catalogue.table("title_principals")
