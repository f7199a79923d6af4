"""The bipartite graph of people and movies, partitioned once for iterative algorithms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.sources.schemas import NAME_ID, TITLE_ID

_EDGES_PER_PARTITION = 2_000_000
_SHARD_COLUMNS = {NAME_ID: "_person_shards", TITLE_ID: "_movie_shards"}


def degree() -> Column:
    """Return an aggregate expression that counts the edges of a person or movie."""
    return F.count("*").alias("degree")


class BipartiteGraph:
    """Two cached copies of the ``crew`` edge list, partitioned and sorted by person and by movie.

    Each pass shuffles only the propagated values, never the edges. The edges of a node with degree
    above ``links_per_shard`` are salted into shards, and its value is replicated to each shard.
    Node values must therefore include their :func:`degree`.

    ``crew`` should be materialized, so Spark can rebuild cached partitions after executor loss.
    """

    def __init__(self, crew: DataFrame, links_per_shard: int = 50_000) -> None:
        self._shards = F.ceil(F.col("degree") / links_per_shard).cast("int")
        parallelism = crew.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, crew.count() // _EDGES_PER_PARTITION)
        self._sharded = {}
        for key, shard_count_col in _SHARD_COLUMNS.items():
            # Small enough to collect: at most one row per ``links_per_shard`` edges.
            hot_keys = crew.groupBy(key).agg(degree()).where(self._shards > 1)
            hot_keys = hot_keys.select(
                key, self._shards.alias(shard_count_col)
            ).toArrow()
            self._sharded[key] = len(hot_keys) > 0
            if self._sharded[key]:
                hot_keys = F.broadcast(crew.sparkSession.createDataFrame(hot_keys))
                crew = crew.join(hot_keys, key, "left").fillna(1, shard_count_col)
            else:
                crew = crew.withColumn(shard_count_col, F.lit(1))
        self._links = {
            key: self._lay_out(crew, key, num_partitions) for key in (NAME_ID, TITLE_ID)
        }

    def __enter__(self) -> BipartiteGraph:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for edges in self._links.values():
            edges.unpersist()

    def from_people(self, values: DataFrame) -> DataFrame:
        """Join person values to their edges, returning one row per matching edge."""
        return self._along_links(values, NAME_ID)

    def from_movies(self, values: DataFrame) -> DataFrame:
        """Join movie values to their edges, returning one row per matching edge."""
        return self._along_links(values, TITLE_ID)

    def gather(
        self, messages: DataFrame, key: str, group_cols: Sequence[str], *sum_cols: str
    ) -> DataFrame:
        """Sum ``sum_cols`` by ``group_cols`` for each destination person or movie.

        The result stays partitioned by ``key`` and ``shard``, so it can be joined to the
        destination's :meth:`copies` and aggregated further without being shuffled again.
        """

        def sum_by_shard(df: DataFrame) -> DataFrame:
            sums = [F.sum(col_name).alias(col_name) for col_name in sum_cols]
            return df.groupBy(key, "shard", *group_cols).agg(*sums)

        num_shards = F.col(_SHARD_COLUMNS[key])
        columns = [key, "shard", *group_cols, *sum_cols]
        messages = messages.withColumn("shard", F.pmod(F.hash(*group_cols), num_shards))
        df = messages.where(num_shards == 1).select(*columns)
        if self._sharded[key]:
            # A hot key's messages may all fall in one group, so pre-aggregate them to avoid skew.
            df = df.unionByName(sum_by_shard(messages.where(num_shards > 1)))
        return sum_by_shard(df.repartition(key, "shard"))

    def copies(self, values: DataFrame) -> DataFrame:
        """Replicate the values of each person or movie, one row per ``shard``."""
        return values.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), self._shards - 1))
        )

    def _lay_out(self, crew: DataFrame, key: str, num_partitions: int) -> DataFrame:
        shard = F.pmod(F.hash(TITLE_ID, NAME_ID), _SHARD_COLUMNS[key])
        edges = (
            crew.dropna(subset=key)
            .withColumn("shard", shard)
            .repartition(num_partitions, key, "shard")
            .sortWithinPartitions(key, "shard")
            .persist()
        )
        # Materialize the cache now: the planner uses its partitioning only once it is computed.
        edges.count()
        return edges

    def _along_links(self, values: DataFrame, key: str) -> DataFrame:
        replicated = self.copies(values).hint("merge")
        return (
            self._links[key]
            .join(replicated, [key, "shard"])
            .drop("shard", _SHARD_COLUMNS[key])
        )
