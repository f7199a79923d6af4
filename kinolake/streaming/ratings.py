"""Streaming jobs for the rating feed: update log, latest ratings and regional leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinolake.functions.dates import to_utc_date
from kinolake.ingest.ratings import is_late, get_latest_readings
from kinolake.operators.ranking import top_k_per_group
from kinolake.plans.movie_facts import order_by_votes_desc
from kinolake.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    RATING_UPDATES,
    STRING,
    TIMESTAMP,
    TITLE_ID,
    schema,
)
from kinolake.sources.scratch import Scratch
from kinolake.sources.versioned import VersionedTable
from kinolake.streaming.day_log import DAY, DayPartitionedLog
from kinolake.streaming.job import StreamJob

_LATEST_RATING_SCHEMA = schema(
    tconst=STRING,
    update_id=BIGINT,
    averagerating=DOUBLE,
    numvotes=INT,
    observed_at=TIMESTAMP,
    lowest_rating=DOUBLE,
    highest_rating=DOUBLE,
)
_CANDIDATE_SCHEMA = schema(imdb_title_id=STRING, region=STRING, votes=INT)
_LEADERBOARD_SCHEMA = schema(region=STRING, place=INT, imdb_title_id=STRING, votes=INT)


class RatingLog(StreamJob):
    """Log each rating update exactly once, partitioned by observation date.

    Duplicates of an update share the same date, so each batch checks for existing IDs only in the
    partitions it touches. This deduplicates arbitrarily late redeliveries without streaming state
    and makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        columns = schema(*RATING_UPDATES, late=BOOLEAN)
        self._log = DayPartitionedLog(
            spark, f"{folder}/log", columns, key=["update_id"]
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.withColumns({DAY: to_utc_date("observed_at"), "late": is_late()})

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark, "arrivals") as scratch:
            self.land(batch, batch_id, scratch)

    def land(self, batch: DataFrame, batch_id: int, scratch: Scratch) -> DataFrame:
        """Append and return the new updates in a batch produced by :meth:`prepare`."""
        return self._log.land(batch, batch_id, scratch)

    def read(self) -> DataFrame:
        return self._log.table.read_or_empty().select(
            *RATING_UPDATES.names, DAY, "late"
        )


class LatestRatings(StreamJob):
    """Track the latest, minimum and maximum rating for each title.

    A late-arriving update never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = VersionedTable(
            spark, f"{folder}/ratings", _LATEST_RATING_SCHEMA, ["tconst"]
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return get_latest_readings(
            feed,
            F.min("averagerating").alias("lowest_rating"),
            F.max("averagerating").alias("highest_rating"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch)

    def read(self) -> DataFrame:
        return self._table.read()


class RegionalLeaderboard(StreamJob):
    """Track the ``k`` most-voted movies per region, republishing the result after each batch.

    ``candidates`` has one row per eligible movie and region, with its initial vote count. It is
    stored when the job is first created. All candidates are retained because vote counts can
    decrease, allowing a movie to re-enter the top ``k``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, candidates: DataFrame, k: int = 10
    ) -> None:
        super().__init__(spark, folder)
        self._k = k
        self._standings = VersionedTable(
            spark, f"{folder}/standings", _CANDIDATE_SCHEMA, [TITLE_ID]
        )
        self._leaders = VersionedTable(
            spark, f"{folder}/leaders", _LEADERBOARD_SCHEMA, ["region"]
        )
        if not self._leaders.exists():
            self._standings.replace(
                candidates.withColumnRenamed("imdb_total_votes", "votes")
            )
            self._publish()

    def prepare(self, feed: DataFrame) -> DataFrame:
        latest = get_latest_readings(feed.where(F.col("numvotes").isNotNull()))
        return latest.select(
            F.col("tconst").alias(TITLE_ID), F.col("numvotes").alias("votes")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._standings.upsert(
            self._standings.read().drop("votes").join(batch, TITLE_ID)
        )
        self._publish()

    def read(self) -> DataFrame:
        return self._leaders.read()

    def _publish(self) -> None:
        with_votes = self._standings.read().where(F.col("votes").isNotNull())
        self._leaders.replace(
            top_k_per_group(
                with_votes, ["region"], order_by_votes_desc("votes"), self._k
            )
        )
