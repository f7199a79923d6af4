"""Transformations that build the seven tables of the lake's star schema.

The grain of both fact tables is one row per title, region and TMDB document, not one per movie:
a movie with two English titles and two documents has four rows. Deduplicate by movie before
summing votes, revenue or budget.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.operators.joins import (
    find_hot_keys,
    semi_join,
    left_join_one_to_many,
    skew_join,
)
from kinolake.scope import Scope
from kinolake.sources.schemas import DOCUMENT, NAME_ID, TITLE_ID

TITLE_COLUMNS = (TITLE_ID, "title", "is_adult", "language", "region", "start_year")
RATING_COLUMNS = (
    *(TITLE_ID, "title", "region", "language", "start_year"),
    *("imdb_total_votes", "imdb_avg_rating", "tmdb_total_votes", "tmdb_avg_rating"),
)
FINANCE_COLUMNS = (
    TITLE_ID,
    "title",
    "language",
    "region",
    "start_year",
    "revenue",
    "budget",
)

DOCUMENT_DETAIL_COLUMNS = {"overview": "overview", "release_date": "release_date"}
DOCUMENT_RATING_COLUMNS = {
    "tmdb_total_votes": "vote_count",
    "tmdb_avg_rating": "vote_average",
}
DOCUMENT_FINANCE_COLUMNS = {"revenue": "revenue", "budget": "budget"}


def local_titles(movies: DataFrame, akas: DataFrame, scope: Scope) -> DataFrame:
    """Join akas in any language to their movies, filtered to the scope's region and year.

    Movies without a matching aka are excluded from all title, fact and credit tables.
    """
    return skew_join(
        akas.where(scope.covers_region()), movies.where(scope.covers_year()), TITLE_ID
    )


def distinct_titles(titles: DataFrame) -> DataFrame:
    """Deduplicate each movie's titles per region and language, treating nulls as equal."""
    return titles.select(*TITLE_COLUMNS).distinct()


class TitleDocuments:
    """TMDB documents prepared for joins on title id. Hot keys are detected once and reused."""

    def __init__(self, documents: DataFrame) -> None:
        self._rows = documents.withColumnRenamed("imdb_id", TITLE_ID)
        self._hot_titles = find_hot_keys(self._rows, TITLE_ID)

    def add_to(
        self,
        df: DataFrame,
        column_map: Mapping[str, str],
        *,
        one_per_title: bool = False,
    ) -> DataFrame:
        """Left join document fields, given as ``{alias: source field}``, to ``df`` on title id.

        Each row is repeated once per matching document. Unmatched rows get nulls.
        """
        columns = [F.col(source).alias(alias) for alias, source in column_map.items()]
        documents = self._rows.select(TITLE_ID, *columns)
        return left_join_one_to_many(
            df, documents, TITLE_ID, self._hot_titles, unique_left=one_per_title
        )


def join_movie_ratings(
    movies: DataFrame, ratings: DataFrame, documents: TitleDocuments
) -> DataFrame:
    """Left join movies to their IMDb and TMDB ratings, either of which may be missing.

    Movies and ratings are unique by id, so all three inputs can share one partitioning.
    """
    with_ratings = movies.join(ratings, TITLE_ID, "left")
    return documents.add_to(with_ratings, DOCUMENT_RATING_COLUMNS, one_per_title=True)


def movies_titles(titles: DataFrame, scope: Scope) -> DataFrame:
    """Build the title dimension from the distinct :func:`local_titles` in the scope's language."""
    return distinct_titles(titles.where(scope.covers_language()))


def tmdb_movies(documents: DataFrame) -> DataFrame:
    """Select the ten stored fields from every TMDB document, without filtering or deduplicating."""
    return documents.select(*DOCUMENT.names)


def movies_titles_details(titles: DataFrame, documents: TitleDocuments) -> DataFrame:
    """Build the details dimension: all :func:`local_titles`, with overview and release date."""
    return documents.add_to(titles, DOCUMENT_DETAIL_COLUMNS).select(
        TITLE_ID,
        "title",
        "original_title",
        "primary_title",
        "is_original_title",
        "ordering",
        "genres",
        "language",
        "region",
        "overview",
        "start_year",
        "runtime",
        "release_date",
    )


def movies_ratings(
    titles: DataFrame, ratings: DataFrame, documents: TitleDocuments
) -> DataFrame:
    """Build the ratings fact table by joining IMDb and TMDB ratings to the title dimension."""
    with_ratings = skew_join(titles, ratings, TITLE_ID, "left")
    return documents.add_to(with_ratings, DOCUMENT_RATING_COLUMNS).select(
        *RATING_COLUMNS
    )


def movies_finances(titles: DataFrame, documents: TitleDocuments) -> DataFrame:
    """Build the finance fact table by joining revenue and budget to the title dimension."""
    return documents.add_to(titles, DOCUMENT_FINANCE_COLUMNS).select(*FINANCE_COLUMNS)


def movies_principal_crew(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Return credits for movies in the title dimension, using a semi join to avoid fan-out."""
    return semi_join(credits, titles, TITLE_ID)


def movies_crew_names(people: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the people with at least one row in ``credits``."""
    return semi_join(people, credits, NAME_ID)
