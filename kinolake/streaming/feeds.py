"""Streaming sources for rating updates and crawled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kinolake.sources import files
from kinolake.sources.catalogue import Catalogue
from kinolake.sources.documents import stream_crawl
from kinolake.sources.schemas import INPUT_SCHEMAS

# Split a backlog into micro-batches of this size to limit reprocessing after a failure.
BATCH_BYTES = 64 * 2**30


def rating_feed(catalogue: Catalogue, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream rating updates from Parquet files as they arrive in the input folder."""
    name = "rating_updates"
    path = catalogue.typed_path(name) or catalogue.raw_path(name)
    return _stream_parquet(catalogue, name, path, batch_bytes)


def crawl_feed(catalogue: Catalogue, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream crawled files from Parquet if available, otherwise from individual raw files."""
    name = "tmdb_files"
    if typed_path := catalogue.typed_path(name):
        return _stream_parquet(catalogue, name, typed_path, batch_bytes)
    return stream_crawl(
        catalogue.spark, catalogue.raw_path(name), maxBytesPerTrigger=str(batch_bytes)
    )


def _stream_parquet(
    catalogue: Catalogue, name: str, path: str, batch_bytes: int
) -> DataFrame:
    if not files.is_folder(catalogue.spark, path):
        # The file source accepts a folder or a glob pattern, but not a literal file path.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = catalogue.spark.readStream.schema(INPUT_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
