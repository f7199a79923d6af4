"""Individual build steps, each run on a full input directory without writing output.

Use them to trace where the pipeline drops or duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinolake.operators import checks, joins
from kinolake.plans import star_schema
from kinolake.plans.direct import (
    document_fields,
    finance_fact,
    ratings_fact,
    title_dimension,
    title_documents,
)
from kinolake.plans.entries import BY_VOTES, has_revenue, in_report_language
from kinolake.scope import AWARD_SCOPE, WORLDWIDE, Scope
from kinolake.sources.catalogue import Catalogue
from kinolake.sources.schemas import TITLE_ID


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all titles with columns renamed to match the lake schema."""
    return Catalogue(spark, data_dir).titles()


def project_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten stored fields from every TMDB document."""
    return document_fields(Catalogue(spark, data_dir))


def filter_non_adult_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-adult movies. Titles with a null type or adult flag are dropped."""
    return Catalogue(spark, data_dir).movies()


def filter_complete_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie akas that have both partition keys, region and year."""
    return filter_scope(spark, data_dir, WORLDWIDE)


def filter_scope(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Return movie akas for the scope's year and region, in any language."""
    catalogue = Catalogue(spark, data_dir)
    titles = star_schema.local_titles(catalogue.movies(), catalogue.akas(), scope)
    return titles.select(*star_schema.TITLE_COLUMNS)


def filter_english_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return English movie akas that have a region and a year, before deduplication."""
    return filter_complete_partition_keys(spark, data_dir).where(
        WORLDWIDE.covers_language()
    )


def filter_english_or_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the akas eligible for reports: those in English or with no recorded language."""
    return filter_complete_partition_keys(spark, data_dir).where(in_report_language())


def filter_known_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worldwide finance fact rows eligible for the box-office report."""
    return join_titles_tmdb(spark, data_dir).where(has_revenue() & in_report_language())


def join_movies_akas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join movies to their akas. A movie without akas keeps one row."""
    catalogue = Catalogue(spark, data_dir)
    return joins.left_join_one_to_many(
        catalogue.movies().select(TITLE_ID, "primary_title", "start_year"),
        catalogue.akas().drop("is_original_title"),
        TITLE_ID,
        unique_left=True,
    )


def join_movies_akas_tmdb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join movies and their akas to the overview and release date of each TMDB document."""
    documents = title_documents(Catalogue(spark, data_dir))
    return documents.add_to(
        join_movies_akas(spark, data_dir), star_schema.DOCUMENT_DETAIL_COLUMNS
    )


def join_titles_tmdb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the finance fact table for all regions and years."""
    return finance_fact(Catalogue(spark, data_dir))


def join_titles_ratings_tmdb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all movies, with or without akas, to their IMDb and TMDB ratings."""
    catalogue = Catalogue(spark, data_dir)
    movies = catalogue.movies().select(TITLE_ID, "primary_title", "start_year")
    return star_schema.join_movie_ratings(
        movies, catalogue.ratings(), title_documents(catalogue)
    )


def join_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`join_titles_tmdb` with only sort-merge joins, for underestimated input sizes."""
    table_names = ("title_basics", "title_akas", "tmdb_raw")
    return finance_fact(_disable_broadcast(Catalogue(spark, data_dir), *table_names))


def movies_ratings_worldwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ratings fact table for all regions and years without broadcasting any input."""
    table_names = ("title_basics", "title_akas", "title_ratings", "tmdb_raw")
    return ratings_fact(_disable_broadcast(Catalogue(spark, data_dir), *table_names))


def semi_join_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits of movies that have an English title in any region."""
    catalogue = Catalogue(spark, data_dir)
    return star_schema.movies_principal_crew(
        catalogue.credits(), title_dimension(catalogue)
    )


def semi_join_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people referenced by :func:`semi_join_credits`."""
    people = Catalogue(spark, data_dir).people()
    return star_schema.movies_crew_names(people, semi_join_credits(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct localized titles of all movies, in every language."""
    return star_schema.distinct_titles(filter_complete_partition_keys(spark, data_dir))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct movie ids included in a worldwide build."""
    return joins.distinct_keys(title_dimension(Catalogue(spark, data_dir)), TITLE_ID)


def group_collect_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries of the worldwide votes report, each with its array of titles."""
    return BY_VOTES.entries(ratings_fact(Catalogue(spark, data_dir)))


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort :func:`group_collect_titles` by votes descending, with unrated movies last."""
    return group_collect_titles(spark, data_dir).orderBy(*BY_VOTES.order())


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` report entries by votes without a full sort."""
    return sort_descending(spark, data_dir).limit(k)


def check_non_empty(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Report whether a build of ``scope`` would pass the non-empty data quality check."""
    return checks.check_has_rows(
        filter_scope(spark, data_dir, scope).where(scope.covers_language())
    )


def _disable_broadcast(catalogue: Catalogue, *table_names: str) -> Catalogue:
    return catalogue.with_tables(
        **{name: catalogue.table(name).hint("merge") for name in table_names}
    )
