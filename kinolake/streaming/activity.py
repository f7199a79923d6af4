"""Rating feed monitoring: daily activity by genre and per-title burst detection.

Both jobs deduplicate updates with a :class:`RatingLog`. They aggregate only new updates and merge
the result into stored aggregates, so a late-arriving update corrects an earlier day exactly
without reprocessing that day's updates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinolake.functions.dates import HOUR, add_duration, time_slot, to_utc_date
from kinolake.functions.text import unpack
from kinolake.operators.joins import semi_join, union_all
from kinolake.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    TITLE_ID,
    schema,
)
from kinolake.sources.scratch import Scratch
from kinolake.sources.versioned import VersionedTable
from kinolake.streaming.day_log import DAY, DayPartitionedLog
from kinolake.streaming.job import StreamJob
from kinolake.streaming.ratings import RatingLog

_TITLE_DAY_KEYS = ["tconst", DAY]

_SUMS_SCHEMA = schema(
    update_count=BIGINT, movie_count=BIGINT, ratings=BIGINT, points=DOUBLE
)
_GENRE_DAY_SCHEMA = schema(
    *_SUMS_SCHEMA, observed_date=DATE, genre=STRING, batch_id=BIGINT
)
_SESSION_BASE_SCHEMA = schema(
    tconst=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP, update_count=BIGINT
)
_BURST_SCHEMA = schema(
    *_SESSION_BASE_SCHEMA,
    vote_swing=BIGINT,
    lowest_rating=DOUBLE,
    highest_rating=DOUBLE,
)
_SESSION_SCHEMA = schema(
    *_SESSION_BASE_SCHEMA,
    fewest_votes=INT,
    most_votes=INT,
    lowest_rating=DOUBLE,
    highest_rating=DOUBLE,
)
_DAILY_SESSION_SCHEMA = schema(*_SESSION_SCHEMA, observed_date=DATE)


class DailyActivity(StreamJob):
    """Aggregate update count, distinct movie count and mean rating per day and genre.

    Movies without a genre are grouped under a null genre.
    """

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame) -> None:
        super().__init__(spark, folder)
        self._genres = movies.select(F.col(TITLE_ID).alias("tconst"), "genres")
        self._log = RatingLog(spark, folder)
        self._titles = DayPartitionedLog(
            spark, f"{folder}/titles", schema(tconst=STRING), ["tconst"]
        )
        self._totals = VersionedTable(spark, f"{folder}/days", _GENRE_DAY_SCHEMA, [DAY])

    def prepare(self, feed: DataFrame) -> DataFrame:
        return self._log.prepare(feed)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Totals are replaced atomically, so a batch is either fully applied or not applied at all.
        totals = self._totals.read()
        if not totals.where(F.col("batch_id") == batch_id).isEmpty():
            return
        with Scratch(self.spark, "activity") as scratch:
            updates = self._log.land(batch, batch_id, scratch)
            new_title_days = self._titles.land(
                updates.select(*_TITLE_DAY_KEYS), batch_id, scratch
            )
            title_totals = updates.groupBy(*_TITLE_DAY_KEYS).agg(
                F.count("*").alias("update_count"),
                F.count("averagerating").alias("ratings"),
                F.sum("averagerating").alias("points"),
            )
            increments = (
                union_all(
                    [title_totals, new_title_days.withColumn("movie_count", F.lit(1))]
                )
                .join(self._genres, "tconst")
                .withColumn("genre", F.explode_outer(unpack("genres")))
            )
            sums = [F.sum(name).alias(name) for name in _SUMS_SCHEMA.names]
            merged = union_all([totals, increments]).groupBy(DAY, "genre").agg(*sums)
            self._totals.replace(merged.withColumn("batch_id", F.lit(batch_id)))

    def read(self) -> DataFrame:
        mean_rating = F.try_divide("points", "ratings").alias("mean_rating")
        return self._totals.read().select(
            DAY, "genre", "update_count", "movie_count", mean_rating
        )


class VotingBursts(StreamJob):
    """Detect bursts: per-title sessions of at least ``min_updates`` updates at most ``gap`` apart.

    Each batch is sessionized, logged and merged with earlier sessions for the same title and day.
    Sessions that reach ``min_updates``, or are close enough to midnight to continue in an adjacent
    day, are stored as partial sessions. These are merged across days to produce a title's bursts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = HOUR,
        min_updates: int = 5,
    ) -> None:
        super().__init__(spark, folder)
        self._gap = gap
        self._min_updates = min_updates
        self._log = RatingLog(spark, folder)
        self._runs = DayPartitionedLog(
            spark,
            f"{folder}/runs",
            _SESSION_SCHEMA,
            ["tconst", "batch_id", "started_at"],
        )
        self._pieces = VersionedTable(
            spark, f"{folder}/pieces", _DAILY_SESSION_SCHEMA, _TITLE_DAY_KEYS
        )
        self._bursts = VersionedTable(
            spark, f"{folder}/bursts", _BURST_SCHEMA, ["tconst"]
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return self._log.prepare(feed)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        has_min_updates = F.col("update_count") >= self._min_updates
        near_midnight = to_utc_date(
            add_duration("started_at", -self._gap)
        ) != to_utc_date(add_duration("ended_at", self._gap))
        with Scratch(self.spark, "bursts") as scratch:
            updates = self._log.land(batch, batch_id, scratch)
            new_sessions = scratch.materialize(sessionize_by_day(updates, self._gap))
            self._runs.land(new_sessions, batch_id, scratch)
            daily_sessions = merge_sessions(
                self._runs.look_up(new_sessions), _TITLE_DAY_KEYS, self._gap
            )
            changed = self._pieces.upsert(
                daily_sessions.where(has_min_updates | near_midnight)
            )

        partial_sessions = semi_join(self._pieces.read(), changed, "tconst")
        vote_swing = F.col("most_votes").cast("bigint") - F.col("fewest_votes")
        sessions = merge_sessions(partial_sessions, ["tconst"], self._gap)
        self._bursts.upsert(
            sessions.where(has_min_updates).withColumn("vote_swing", vote_swing)
        )

    def read(self) -> DataFrame:
        return self._bursts.read()


def sessionize_by_day(updates: DataFrame, gap: timedelta) -> DataFrame:
    """Group updates into sessions per title and day.

    Updates in the same time bucket of length ``gap`` always share a session. Pre-aggregating them
    limits the window's input to a few rows per title and day, regardless of update volume.
    """
    events = updates.select(
        *_TITLE_DAY_KEYS,
        F.col("observed_at").alias("started_at"),
        F.col("observed_at").alias("ended_at"),
        F.lit(1).alias("update_count"),
        F.col("numvotes").alias("fewest_votes"),
        F.col("numvotes").alias("most_votes"),
        F.col("averagerating").alias("lowest_rating"),
        F.col("averagerating").alias("highest_rating"),
    )
    return merge_sessions(
        _aggregate_sessions(events, _TITLE_DAY_KEYS, time_slot("started_at", gap)),
        _TITLE_DAY_KEYS,
        gap,
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge sessions with the same ``keys`` that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("started_at") > add_duration(previous_end, gap)
    session_id = F.count_if("after_pause").over(window)
    return _aggregate_sessions(
        sessions.withColumn("after_pause", is_new_session), keys, session_id
    )


def _aggregate_sessions(
    sessions: DataFrame, keys: Sequence[str], session_id: Column
) -> DataFrame:
    return (
        sessions.withColumn("run_no", session_id)
        .groupBy(*keys, "run_no")
        .agg(
            F.sum("update_count").alias("update_count"),
            *[
                F.min(name).alias(name)
                for name in ("started_at", "fewest_votes", "lowest_rating")
            ],
            *[
                F.max(name).alias(name)
                for name in ("ended_at", "most_votes", "highest_rating")
            ],
        )
        .drop("run_no")
    )
