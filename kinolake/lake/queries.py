"""Trial builds: each query writes tables to a new scratch directory and reads the result back.

``data_dir`` holds raw files or typed tables. For a persistent lake, call ``build_lake`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kinolake.ingest.masters import load_available_deliveries
from kinolake.lake import reports
from kinolake.lake.audit import audit
from kinolake.lake.build import build_lake
from kinolake.lake.layouts import CREDITS_BY_MOVIE_LAYOUT, TABLES
from kinolake.lake.refresh import apply_deliveries, refresh_ratings
from kinolake.lake.store import Lake
from kinolake.operators.checks import EmptyTableError
from kinolake.operators.joins import semi_join
from kinolake.operators.ranking import top_k
from kinolake.plans.direct import ratings_fact
from kinolake.plans.movie_facts import (
    award_candidates,
    movies_in_scope,
    order_by_votes_desc,
)
from kinolake.scope import AWARD_SCOPE, WORLDWIDE, Scope
from kinolake.sources.catalogue import Catalogue
from kinolake.sources.schemas import BIGINT, BOOLEAN, INT, TITLE_ID, schema
from kinolake.sources.scratch import new_scratch_path, output_folder
from kinolake.sources.tables import ParquetTable, literal_table

# The first and last scopes are valid; the others are a mistyped year and a SQL injection attempt.
_GUARD_TEST_SCOPES = (
    Scope(2021, "US"),
    Scope(1800, "US"),
    Scope(2021, "US OR TRUE"),
    Scope(2020, "US"),
)

_MOVIES_BY_STATUS_SQL = """
    SELECT d.status, count(DISTINCT t.imdb_title_id) AS movie_count
    FROM (SELECT DISTINCT imdb_title_id FROM movies_titles) t
    LEFT JOIN (SELECT DISTINCT imdb_id, status FROM tmdb_movies) d ON d.imdb_id = t.imdb_title_id
    GROUP BY d.status
"""


def lake_build(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Build all seven tables and return the row count and distinct ID count of each."""
    return _build_temp_lake(spark, data_dir, scope).status().drop("attempt")


def lake_build_worldwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven tables for every region and year, and return row counts per partition."""
    return _build_temp_lake(spark, data_dir, WORLDWIDE).partition_sizes()


def lake_rebuild_other_scope(
    spark: SparkSession,
    data_dir: str,
    previous_scope: Scope = Scope(region="US"),
    scope: Scope = Scope(year=2021),
) -> DataFrame:
    """Build the title dimension for ``previous_scope``, rebuild it for ``scope`` and return it."""
    lake = _build_temp_lake(spark, data_dir, previous_scope, "movies_titles")
    build_lake(spark, data_dir, lake.path, scope, tables=["movies_titles"])
    return lake.read("movies_titles")


def lake_empty_scope_guard(
    spark: SparkSession, data_dir: str, scopes: Sequence[Scope] = _GUARD_TEST_SCOPES
) -> DataFrame:
    """Build each scope in turn; report whether it was accepted and the resulting title count."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    runs = []
    for run_no, scope in enumerate(scopes, start=1):
        try:
            build_lake(spark, data_dir, lake.path, scope, tables=["movies_titles"])
            accepted = True
        except EmptyTableError:
            accepted = False
        runs.append(
            (run_no, accepted, lake.table("movies_titles").read_or_empty().count())
        )
    return literal_table(
        spark, runs, schema(run_no=INT, accepted=BOOLEAN, stored_rows=BIGINT)
    )


def lake_audit(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Build all seven tables and run the cross-table consistency checks."""
    return audit(_build_temp_lake(spark, data_dir, scope))


def movies_titles(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Build the title dimension: distinct English movie titles for one year and region."""
    return _stored(spark, data_dir, scope, "movies_titles")


def tmdb_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all TMDB movie documents into a single table."""
    return _stored(spark, data_dir, WORLDWIDE, "tmdb_movies")


def movies_titles_details(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Build the details dimension: in-scope localized titles with movie attributes and plot."""
    return _stored(spark, data_dir, scope, "movies_titles_details")


def movies_ratings(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Build the ratings fact table: both sources' votes and average ratings per in-scope title."""
    return _stored(spark, data_dir, scope, "movies_ratings")


def movies_finances(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Build the finance fact table: revenue and budget per in-scope title."""
    return _stored(spark, data_dir, scope, "movies_finances")


def movies_principal_crew(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Build the credits dimension: the principal cast and crew of in-scope movies."""
    return _stored(spark, data_dir, scope, "movies_principal_crew")


def movies_crew_names(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Build the people dimension: everyone credited on an in-scope movie."""
    return _stored(spark, data_dir, scope, "movies_crew_names")


def titles_of_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the award year's title dimension, reading each region from its partition path."""
    return movies_titles(spark, data_dir, replace(AWARD_SCOPE, region=None))


def finances_of_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the award year's finance fact table, partitioned by region."""
    return movies_finances(spark, data_dir, replace(AWARD_SCOPE, region=None))


def people_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full people dump partitioned by birth year. Unknown years read back as null."""
    table = Lake(spark, new_scratch_path(spark, "lake")).table("movies_crew_names")
    return table.replace(Catalogue(spark, data_dir).people()).read()


def credits_folder_per_kept_movie(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = AWARD_SCOPE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the credits dimension partitioned by movie, for tools that expect that layout."""
    catalogue = Catalogue(spark, data_dir)
    scoped_movies = movies_in_scope(catalogue.movies(), catalogue.akas(), scope)
    return _write_credits_by_movie(
        catalogue, scoped_movies, output_folder(spark, output_dir, "credits")
    )


def credits_folder_per_movie(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = AWARD_SCOPE,
    output_dir: str | None = None,
    k: int = 50,
) -> DataFrame:
    """Export credits for the jury: one partition for each of the ``k`` most-voted in-scope movies."""
    catalogue = Catalogue(spark, data_dir)
    candidates = award_candidates(
        catalogue.movies(), catalogue.akas(), catalogue.ratings(), scope
    )
    top_movies = top_k(candidates, order_by_votes_desc(), k)
    return _write_credits_by_movie(
        catalogue, top_movies, output_folder(spark, output_dir, "longlist")
    )


def top_voted_movies(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """The award report: the ten most-voted movies, each with all its titles."""
    return reports.top_voted(
        _build_report_lake(spark, data_dir, scope, "movies_ratings"), scope
    ).drop("place")


def top_voted_unknown_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The award report when titles without a recorded language compete too."""
    return top_voted_movies(
        spark, data_dir, replace(AWARD_SCOPE, include_unknown_language=True)
    )


def top_grossing_movies(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Return the box-office report: the ten highest revenues, each with the movie's titles."""
    lake = _build_report_lake(spark, data_dir, scope, "movies_finances")
    return reports.top_grossing(lake, scope).drop("place")


def awards_from_raw_files(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Build all seven tables and generate the votes and revenue reports from them."""
    return reports.award_lists(_build_temp_lake(spark, data_dir, scope), scope)


def movies_by_status(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Count in-scope movies by production status, using a SQL join of two lake tables."""
    return _build_temp_lake(spark, data_dir, scope, "movies_titles", "tmdb_movies").sql(
        _MOVIES_BY_STATUS_SQL
    )


def lake_sql_slice(
    spark: SparkSession,
    data_dir: str,
    region: str = "GB",
    first_year: int = 2012,
    last_year: int = 2021,
) -> DataFrame:
    """Query the worldwide ratings fact table in SQL for one region and year range."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    lake.table("movies_ratings").replace(
        ratings_fact(Catalogue(spark, data_dir), WORLDWIDE)
    )
    return reports.ratings_by_year(lake, region, first_year, last_year)


def lake_daily_run(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Apply a new title dump, crawl and ratings to a fresh lake; return the changes per table."""
    delivery_types = ("title_dump_lines", "tmdb_files", "rating_updates")
    deliveries = load_available_deliveries(Catalogue(spark, data_dir), delivery_types)
    return apply_deliveries(_build_temp_lake(spark, data_dir, scope), deliveries)


def ratings_refresh_one_scope(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Build a region's ratings fact table for all years, then refresh only the award year."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    catalogue = Catalogue(spark, data_dir)
    lake.table("movies_ratings").replace(
        ratings_fact(catalogue, replace(scope, year=None))
    )
    refresh_ratings(lake, catalogue.table("rating_updates"), scope)
    return lake.read("movies_ratings")


def _build_temp_lake(
    spark: SparkSession, data_dir: str, scope: Scope, *tables: str
) -> Lake:
    return build_lake(
        spark, data_dir, new_scratch_path(spark, "lake"), scope, tables=tables or TABLES
    )


def _build_report_lake(
    spark: SparkSession, data_dir: str, scope: Scope, table: str
) -> Lake:
    """Build a single-table lake for a report. An empty scope yields an empty report."""
    lake_dir = new_scratch_path(spark, "lake")
    return build_lake(
        spark, data_dir, lake_dir, scope, tables=[table], allow_empty=True
    )


def _stored(spark: SparkSession, data_dir: str, scope: Scope, table: str) -> DataFrame:
    return _build_temp_lake(spark, data_dir, scope, table).read(table)


def _write_credits_by_movie(
    catalogue: Catalogue, movies: DataFrame, path: str
) -> DataFrame:
    table = ParquetTable(catalogue.spark, path, CREDITS_BY_MOVIE_LAYOUT)
    return table.replace(semi_join(catalogue.credits(), movies, TITLE_ID)).read()
