"""Build star schema tables directly from the inputs, without writing intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kinolake.operators.joins import skew_join
from kinolake.plans import star_schema
from kinolake.scope import WORLDWIDE, Scope
from kinolake.sources.catalogue import Catalogue
from kinolake.sources.schemas import DOCUMENT, TITLE_ID


def title_dimension(catalogue: Catalogue, scope: Scope = WORLDWIDE) -> DataFrame:
    """Build the ``movies_titles`` dimension table."""
    titles = star_schema.local_titles(catalogue.movies(), catalogue.akas(), scope)
    return star_schema.movies_titles(titles, scope)


def document_fields(catalogue: Catalogue) -> DataFrame:
    """Build the ``tmdb_movies`` table."""
    return star_schema.tmdb_movies(catalogue.table("tmdb_raw", DOCUMENT.names))


def title_documents(catalogue: Catalogue) -> star_schema.TitleDocuments:
    return star_schema.TitleDocuments(document_fields(catalogue))


def ratings_fact(catalogue: Catalogue, scope: Scope = WORLDWIDE) -> DataFrame:
    """Build the ``movies_ratings`` fact table."""
    movies = catalogue.movies().where(scope.covers_year())
    ratings = star_schema.join_movie_ratings(
        movies, catalogue.ratings(), title_documents(catalogue)
    )
    return _join_titles(ratings, catalogue, scope).select(*star_schema.RATING_COLUMNS)


def finance_fact(catalogue: Catalogue, scope: Scope = WORLDWIDE) -> DataFrame:
    """Build the ``movies_finances`` fact table."""
    movies = catalogue.movies().where(scope.covers_year())
    documents = title_documents(catalogue)
    finances = documents.add_to(
        movies, star_schema.DOCUMENT_FINANCE_COLUMNS, one_per_title=True
    )
    return _join_titles(finances, catalogue, scope).select(*star_schema.FINANCE_COLUMNS)


def _join_titles(movies: DataFrame, catalogue: Catalogue, scope: Scope) -> DataFrame:
    """Join movies to their localized titles.

    Title rows are the widest and most numerous, so they are filtered and deduplicated first and
    joined last.
    """
    akas = catalogue.akas().where(scope.covers_region() & scope.covers_language())
    titles = akas.select(TITLE_ID, "title", "region", "language").distinct()
    return skew_join(titles, movies, TITLE_ID)
