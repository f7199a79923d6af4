"""Readers for TMDB movie documents stored as folders of multi-line JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from kinolake.functions.binding import let
from kinolake.functions.json import parse_objects
from kinolake.sources.files import listed_files
from kinolake.sources.schemas import DOCUMENT

DOCUMENT_MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")

# The fixed schema of Spark's binary file source.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_documents(
    spark: SparkSession,
    folder: str,
    schema: StructType = DOCUMENT,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read one row per document. Each file must contain one JSON object or an array of objects.

    Any other file, including an empty one, is malformed. It produces a row of nulls in
    ``PERMISSIVE`` mode, is skipped in ``DROPMALFORMED`` and fails the job in ``FAILFAST``.
    """
    error_message = F.concat(F.lit("unreadable document: "), "file_name")
    fallbacks = [F.array(F.lit(None)), F.array(), F.raise_error(error_message)]
    on_malformed = fallbacks[DOCUMENT_MODES.index(mode)].cast(ArrayType(schema))
    trimmed_body = F.btrim("body", F.lit(" \t\r\n"))
    is_array = F.col("body").startswith("[") & F.col("body").endswith("]")
    unwrapped_body = F.when(
        is_array, F.substring("body", 2, F.length("body") - 2)
    ).otherwise(F.col("body"))
    objects = parse_objects(unwrapped_body, schema)
    documents = F.coalesce(
        let(objects, lambda parsed: F.when(is_array | (F.size(parsed) == 1), parsed)),
        F.when(F.col("body").rlike(r"\A\[[ \t\r\n]*\]\z"), F.array()),
        on_malformed,
    )
    files_df = read_crawl(spark, folder).withColumn("body", trimmed_body)
    return files_df.select(F.explode(documents).alias("document")).select("document.*")


def read_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Read each crawled file as an unparsed row of ``file_name``, ``fetched_at`` and ``body``."""
    files_df = _scan(spark, folder)
    return _as_crawl(files_df).unionByName(_find_empty_files(files_df))


def empty_crawl_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the :func:`read_crawl` rows for zero-byte files. Their ``fetched_at`` is null."""
    return _find_empty_files(_scan(spark, folder))


def stream_crawl(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream files as they arrive, with the :func:`read_crawl` schema. Empty files are skipped."""
    files_df = spark.readStream.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True, **options
    )
    return _as_crawl(files_df)


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(folder, "binaryFile", recursiveFileLookup=True)


def _find_empty_files(files_df: DataFrame) -> DataFrame:
    """Find zero-byte files with an anti join, since Spark lists them but returns no rows."""
    scanned_df = files_df.select(F.input_file_name().alias("uri"))
    path = F.url_decode(F.replace(F.col("uri"), F.lit("+"), F.lit("%2B")))
    return (
        listed_files(files_df)
        .join(scanned_df, "uri", "left_anti")
        .select(
            F.regexp_replace(path, r"^(\w+):///", "$1:/").alias("file_name"),
            F.lit(None).cast("timestamp").alias("fetched_at"),
            F.lit("").alias("body"),
        )
    )


def _as_crawl(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.col("path").alias("file_name"),
        F.col("modificationTime").alias("fetched_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )
