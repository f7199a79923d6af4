"""Equi-joins that handle heavily skewed join keys.

None of these forces a broadcast of either input. Spark broadcasts a side that it measures to be
small; otherwise adaptive query execution (AQE) splits oversized partitions across several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]

_SHUFFLE_TAG = "_shuffle_tag"
_MAX_SHARDS = 100_000
_SAMPLED_PER_SHARD = 200
_BUNDLE_ROWS = 1000
_BLOOM_FILTER_WORDS = 2**19


def skew_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames so that AQE can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. An aggregation or a second join on the same key
    silently disables the optimization. Adding a derived column to the join key forces dedicated
    shuffles. Inner joins can be split on either side, other join types only on the left.
    """
    keys = _as_list(on)
    key_hash = F.hash(*keys)
    joined_df = left.withColumn(_SHUFFLE_TAG, key_hash).join(
        right.withColumn(_SHUFFLE_TAG, key_hash), [*keys, _SHUFFLE_TAG], how
    )
    return joined_df.drop(_SHUFFLE_TAG)


def distinct_keys(df: DataFrame, on: Keys) -> DataFrame:
    """Return the distinct keys of ``df``. Each task deduplicates its keys before the shuffle."""
    return df.select(*_as_list(on)).distinct()


def semi_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Return the rows of ``left`` whose key is in ``right``, preserving their multiplicity."""
    return skew_join(left, distinct_keys(right, on), on, "left_semi").select(
        *left.columns
    )


def anti_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``. Null keys never match."""
    return skew_join(left, distinct_keys(right, on), on, "left_anti").select(
        *left.columns
    )


def bloom_prefilter(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Filter ``left`` with a Bloom filter of the keys in ``right``, without shuffling ``left``.

    Only a fixed-size bitmap of key hashes is broadcast. False positives are possible, so an exact
    join must follow, but it will shuffle fewer rows.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_BLOOM_FILTER_WORDS))
    bit_index = F.pmod(F.xxhash64(key), F.lit(64)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap_df = right.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.bit_get("_bits", bit_index) == 1)
    return left.join(F.broadcast(bitmap_df), is_set, "left_semi")


def find_hot_keys(df: DataFrame, key: str, rows_per_shard: int = 100_000) -> pa.Table:
    """Return the keys with too many rows for one task and the number of ``shards`` each needs.

    The shard size is at least a fixed fraction of all rows, which bounds the result for any input.
    Counts are estimated from a sample; they affect a join's load balance but never its result.
    """
    fraction = min(_SAMPLED_PER_SHARD / rows_per_shard, 1.0)
    counts_df = df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    sample_size = counts_df.agg(F.sum("count")).scalar()
    shard_size = F.greatest(F.lit(rows_per_shard * fraction), sample_size / _MAX_SHARDS)
    num_shards = F.ceil(F.col("count") / shard_size).cast("int").alias("shards")
    return counts_df.select(key, num_shards).where("shards > 1").toArrow()


def left_join_one_to_many(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: pa.Table | None = None,
    *,
    unique_left: bool = False,
) -> DataFrame:
    """Left join to a right side that may have any number of rows per key.

    Spark cannot split the right side of a left join, so its ``hot_keys`` (detected if not provided)
    are salted: their rows are hashed into shards, and matching left rows are replicated to every
    shard. Identical rows are collapsed into counted bundles, each salted independently.

    Set ``unique_left`` if the left side has no hot keys, so its existing partitioning is reused.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(right, key)
    if not len(hot_keys):
        return (
            left.join(right, key, "left")
            if unique_left
            else skew_join(left, right, key, "left")
        )

    hot_keys_df = F.broadcast(
        left.sparkSession.createDataFrame(hot_keys).toDF(key, "_shards")
    )
    num_shards = F.col("_shards")
    copies = F.col("_copies")
    bundle_offset = F.col("_first")
    salted_df = (
        right.join(hot_keys_df, key)
        .groupBy(*right.columns, num_shards)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_BUNDLE_ROWS)))
        )
        .withColumn("_salt", F.pmod(F.hash(*right.columns, bundle_offset), num_shards))
        .withColumn("_copies", F.least(copies - bundle_offset, F.lit(_BUNDLE_ROWS)))
        .drop("_shards", "_first")
    )
    unsalted_defaults = {"_copies": F.lit(1), "_salt": F.lit(0)}
    unsalted_df = right.join(hot_keys_df, key, "left_anti").withColumns(
        unsalted_defaults
    )
    salts = F.explode(F.sequence(F.lit(0), F.coalesce(num_shards - 1, F.lit(0))))
    return (
        left.join(hot_keys_df, key, "left")
        .withColumn("_salt", salts)
        .join(unsalted_df.unionByName(salted_df), [key, "_salt"], "left")
        .where(copies.isNotNull() | num_shards.isNull())
        .withColumn("_copy", F.explode_outer(F.sequence(F.lit(1), copies)))
        .drop("_shards", "_salt", "_copies", "_copy")
    )


def left_join_small_to_large(
    df: DataFrame, dimension_df: DataFrame, on: Keys
) -> DataFrame:
    """Left join a small, materialized DataFrame to a large table with one row per key.

    The left side of a left join cannot be broadcast. Prefiltering the large table with a semi join
    lets Spark avoid shuffling it whenever ``df`` turns out to be small enough.
    """
    matched_df = dimension_df.join(df.select(*_as_list(on)), _as_list(on), "left_semi")
    return skew_join(df, matched_df, on, "left")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _as_list(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
