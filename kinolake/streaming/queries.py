"""Entry points that run each streaming job over all input available in ``data_dir``.

Reusing an ``output_dir`` resumes the job from its checkpoint. Without one, the job starts from the
beginning in a new scratch folder. Set ``every`` to a trigger interval such as ``"5 minutes"`` to
keep polling for new input until the job is stopped.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kinolake.plans.movie_facts import releases
from kinolake.scope import AWARD_SCOPE, Scope
from kinolake.sources.catalogue import Catalogue
from kinolake.sources.documents import empty_crawl_files
from kinolake.sources.schemas import TITLE_ID
from kinolake.sources.scratch import new_scratch_path
from kinolake.streaming.activity import DailyActivity, VotingBursts
from kinolake.streaming.documents import LatestDocuments
from kinolake.streaming.feeds import crawl_feed, rating_feed
from kinolake.streaming.ratings import LatestRatings, RatingLog, RegionalLeaderboard

_AWARD_YEAR_SCOPE = replace(AWARD_SCOPE, region=None)


def stream_tmdb_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the latest document for each crawled film and quarantine invalid files."""
    catalogue = Catalogue(spark, data_dir)
    job = LatestDocuments(spark, _folder(spark, output_dir))
    if not catalogue.typed_path("tmdb_files"):
        job.account_for(empty_crawl_files(spark, catalogue.raw_path("tmdb_files")))
    return job.run(crawl_feed(catalogue), every)


def stream_rating_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Log each rating update exactly once and flag late arrivals."""
    job = RatingLog(spark, _folder(spark, output_dir))
    return job.run(rating_feed(Catalogue(spark, data_dir)), every)


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the latest, minimum and maximum rating for each title."""
    job = LatestRatings(spark, _folder(spark, output_dir))
    return job.run(rating_feed(Catalogue(spark, data_dir)), every)


def stream_top_voted_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    scope: Scope = _AWARD_YEAR_SCOPE,
) -> DataFrame:
    """Track the award year's ten most-voted movies in each region."""
    catalogue = Catalogue(spark, data_dir)
    candidates = releases(
        catalogue.movies().join(catalogue.ratings(), TITLE_ID, "left"),
        catalogue.akas(),
        scope,
    )
    return RegionalLeaderboard(spark, _folder(spark, output_dir), candidates).run(
        rating_feed(catalogue), every
    )


def stream_daily_rating_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate update count, distinct movie count and mean rating per day and genre."""
    catalogue = Catalogue(spark, data_dir)
    job = DailyActivity(spark, _folder(spark, output_dir), catalogue.movies())
    return job.run(rating_feed(catalogue), every)


def stream_voting_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect per-title bursts of rating activity, which may signal a voting campaign."""
    job = VotingBursts(spark, _folder(spark, output_dir))
    return job.run(rating_feed(Catalogue(spark, data_dir)), every)


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "stream")
