"""Movie-level facts, aggregated so that duplicate input rows are not double-counted.

Each input is aggregated by title before it is joined. The joins are then one-to-one, regardless
of how many akas, credits or documents a title has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.functions.text import unpack
from kinolake.operators.joins import distinct_keys, skew_join
from kinolake.scope import Scope
from kinolake.sources.schemas import NAME_ID, TITLE_ID


def order_by_votes_desc(votes_col: str = "imdb_total_votes") -> list[Column]:
    """Return the award sort order: votes descending, unrated movies last, ties broken by id."""
    return [F.desc_nulls_last(votes_col), F.asc(TITLE_ID)]


def aggregate_finances(documents: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the maximum ``revenue`` and ``budget`` per title, plus any ``extra_aggs``.

    Documents encode an unknown amount as zero, so only positive amounts are considered.
    """
    amount_aggs = [
        F.max(F.when(F.col(name) > 0, F.col(name))).alias(name)
        for name in ("revenue", "budget")
    ]
    return documents.groupBy(TITLE_ID).agg(*amount_aggs, *extra_aggs)


def document_ratings(documents: DataFrame) -> DataFrame:
    """Return ``vote_count`` and ``vote_average`` from each title's most-voted document."""
    rated = documents.where(
        (F.col("vote_count") > 0) & F.col("vote_average").isNotNull()
    )
    most_voted = F.max(F.struct("vote_count", "vote_average")).alias("best")
    return rated.groupBy(TITLE_ID).agg(most_voted).select(TITLE_ID, "best.*")


def overviews(documents: DataFrame) -> DataFrame:
    """Return the distinct, non-empty ``overview`` values for each title."""
    return (
        documents.where(F.col("overview") != "").select(TITLE_ID, "overview").distinct()
    )


def longest_overviews(documents: DataFrame) -> DataFrame:
    """Return the longest ``overview`` per title, breaking ties lexicographically."""
    longest = F.min(F.struct(-F.length("overview"), "overview"))["overview"].alias(
        "overview"
    )
    return documents.where(F.col("overview").isNotNull()).groupBy(TITLE_ID).agg(longest)


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and ``genre``. Movies without genres are dropped."""
    return movies.withColumn("genre", F.explode(unpack("genres")))


def releases(movies: DataFrame, akas: DataFrame, scope: Scope) -> DataFrame:
    """Return one row per in-scope movie and ``region`` with a title in the scope's language."""
    scoped_akas = akas.where(scope.covers_region() & scope.covers_language())
    return skew_join(
        scoped_akas.select(TITLE_ID, "region").distinct(),
        movies.where(scope.covers_year()),
        TITLE_ID,
    )


def movies_in_scope(movies: DataFrame, akas: DataFrame, scope: Scope) -> DataFrame:
    """Return one row per movie included in a build of ``scope``."""
    scoped_akas = akas.where(scope.covers_region() & scope.covers_language())
    return movies.where(scope.covers_year()).join(
        distinct_keys(scoped_akas, TITLE_ID), TITLE_ID, "left_semi"
    )


def award_candidates(
    movies: DataFrame, akas: DataFrame, ratings: DataFrame, scope: Scope
) -> DataFrame:
    """Return :func:`movies_in_scope` with votes and rating, which are null for unrated movies."""
    return movies_in_scope(movies, akas, scope).join(ratings, TITLE_ID, "left")


def crew(credits: DataFrame, movies: DataFrame) -> DataFrame:
    """Return distinct (movie, person) pairs across all credit categories."""
    movie_credits = skew_join(credits, movies.select(TITLE_ID), TITLE_ID, "left_semi")
    return movie_credits.select(TITLE_ID, NAME_ID).distinct()


def is_performer() -> Column:
    return F.col("category").isin("actor", "actress")


def is_director() -> Column:
    return F.col("category") == "director"
