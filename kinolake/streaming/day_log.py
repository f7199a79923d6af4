"""Append-only tables partitioned by day, with key lookups that avoid a full scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinolake.operators.joins import distinct_keys
from kinolake.sources import compaction
from kinolake.sources.schemas import BIGINT, DATE, schema
from kinolake.sources.scratch import Scratch
from kinolake.sources.tables import Layout, ParquetTable

DAY = "observed_date"

# Parquet uses IN filters to skip files and pages. Longer lists fall back to a min/max range filter.
_MAX_IN_LIST_VALUES = 500


class DayPartitionedLog:
    """An append-only log deduplicated by day and ``key``, with each row tagged by its batch ID.

    Files are sorted by key. Lookups prune partitions by day, then skip files and pages whose
    min/max range contains no requested key. Every ``compact_every`` batches, small files are
    compacted in the partitions that the batch touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        key: Sequence[str],
        compact_every: int = 24,
    ) -> None:
        table_schema = schema(*columns, observed_date=DATE, batch_id=BIGINT)
        self.table = ParquetTable(
            spark, path, Layout(table_schema, (DAY,), sort_by=tuple(key))
        )
        self._key = [*key, DAY]
        self._compact_every = compact_every

    def land(self, df: DataFrame, batch_id: int, scratch: Scratch) -> DataFrame:
        """Append rows with new keys, and return the rows not written by an earlier batch.

        This is idempotent: a replayed batch writes no duplicates and returns the same result.
        """
        compaction.recover(self.table.spark, self.table.path)
        df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if batch_id and batch_id % self._compact_every == 0:
            compaction.compact(self.table, partitions=_day_partitions(df))
        existing_batch_id = F.coalesce("batch_id", F.lit(-1)).alias("_in")
        existing = self._matching(df, self._key).select(*self._key, existing_batch_id)
        joined = df.dropDuplicates(self._key).join(existing, self._key, "left")
        batch_rows = scratch.materialize(
            joined.where(F.col("_in").isNull() | (F.col("_in") == batch_id))
        )
        self.table.append(batch_rows.where(F.col("_in").isNull()))
        return batch_rows.drop("_in")

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return stored rows that match ``lookup_df`` on the day and the first key column."""
        return self._matching(lookup_df, [self._key[0], DAY])

    def _matching(self, lookup_df: DataFrame, key: list[str]) -> DataFrame:
        if not self.table.exists():
            return self.table.read_or_empty()
        candidates = self.table.read_partitions(_day_partitions(lookup_df)).where(
            _build_pushdown_filter(lookup_df, key[0])
        )
        # A left semi join lets Spark broadcast a small batch instead of shuffling the log.
        return candidates.join(distinct_keys(lookup_df, key), key, "left_semi")


def _day_partitions(df: DataFrame) -> list[tuple]:
    """Collect the partition values in ``df``: one per day, regardless of row count."""
    return [tuple(day) for day in distinct_keys(df, DAY).collect()]


def _build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate that matches every value of ``column`` in ``df``."""
    values = [
        value for (value,) in distinct_keys(df, column).take(_MAX_IN_LIST_VALUES + 1)
    ]
    if len(values) <= _MAX_IN_LIST_VALUES:
        return F.col(column).isin(values)
    return F.col(column).between(*df.agg(F.min(column), F.max(column)).first())
