"""Helpers to key, replicate and sample rows without relying on row order or unique ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**48
_ROWS_PER_BUNDLE = 2**12


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id.

    Keys sort by id, nulls last.
    """
    doc_id = F.col("doc_id").cast("long")
    key = F.struct(doc_id.isNull(), doc_id, F.xxhash64(text_or_empty()))
    # Match the schema of stored keys, since a cast in the join would cause an extra shuffle.
    return key.cast("struct<anonymous: boolean, doc_id: bigint, text_hash: bigint>")


def filter_by_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``left_semi`` or ``left_anti`` join to ``keys`` on ``key``."""
    keyed = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed.join(keys.select("key"), "key", how).select("row.*")


def explode_copies(df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, spreading large counts across tasks."""
    copies = F.col("copies")
    first_copy = F.col("first_copy")
    bundle_starts = F.sequence(F.lit(1), copies, F.lit(_ROWS_PER_BUNDLE))
    bundles = df.withColumn("first_copy", F.explode(bundle_starts))
    # Bundles are small until exploded, so AQE must not coalesce their partitions by size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy_ids = F.sequence(
        first_copy, F.least(first_copy + _ROWS_PER_BUNDLE - 1, copies)
    )
    repartitioned = bundles.repartition(num_partitions, *bundles.columns)
    return repartitioned.withColumn("copy", F.explode(copy_ids)).drop(
        "copies", "first_copy", "copy"
    )


def bounded_sample(df: DataFrame, limit: int, *key_columns: Column | str) -> DataFrame:
    """Sample at most ``limit`` rows deterministically, using a hash of ``key_columns``.

    Rows are pre-filtered within each partition, so the final sort sees about twice ``limit`` rows.
    """
    sample_hash = F.pmod(F.xxhash64(*key_columns, F.lit("sample")), F.lit(_HASH_RANGE))
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return (
        df.where(sample_hash < int(fraction * _HASH_RANGE))
        .orderBy(sample_hash)
        .limit(limit)
    )
