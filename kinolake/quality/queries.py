"""Data quality queries over the inputs in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinolake.quality import coverage, feed, integrity, linking, plausibility, profile
from kinolake.scope import AWARD_SCOPE, Scope
from kinolake.sources.catalogue import DUMPS, Catalogue

# Maps each primary key to the foreign keys that reference it.
_FOREIGN_KEYS = {
    "title_basics.tconst": (
        "title_akas.titleid",
        "title_ratings.tconst",
        "title_principals.tconst",
        "tmdb_raw.imdb_id",
    ),
    "name_basics.nconst": ("title_principals.nconst",),
}


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five source dumps."""
    catalogue = Catalogue(spark, data_dir)
    return profile.profile_columns(
        spark, {name: catalogue.table(name) for name in DUMPS}
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title and person ids missing from parent tables. A build silently drops their rows."""
    catalogue = Catalogue(spark, data_dir)

    def read_ids(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return catalogue.table(table, [column])

    orphan_titles, orphan_people = (
        integrity.find_orphan_ids(
            {key: read_ids(key) for key in foreign_keys}, read_ids(primary_key)
        )
        for primary_key, foreign_keys in _FOREIGN_KEYS.items()
    )
    return orphan_titles.unionByName(orphan_people)


def tmdb_conflicting_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with multiple TMDB documents and flag conflicting revenue or budget values."""
    return integrity.conflicting_documents(Catalogue(spark, data_dir).table("tmdb_raw"))


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible input values, such as a death before birth, to report upstream."""
    return plausibility.find_implausible_values(Catalogue(spark, data_dir))


def rating_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, duplicate, late, incomplete and unknown-title rating updates per day."""
    catalogue = Catalogue(spark, data_dir)
    return feed.feed_health(catalogue.rating_updates(), catalogue.titles())


def scope_preview(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Preview row counts for the four year and region filter combinations before a long build."""
    catalogue = Catalogue(spark, data_dir)
    return coverage.preview_scopes(catalogue.movies(), catalogue.akas(), scope)


def title_exclusion_funnel(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Count the titles and votes that each filter excludes from the awards."""
    catalogue = Catalogue(spark, data_dir)
    return coverage.exclusion_funnel(
        catalogue.titles(), catalogue.akas(), catalogue.ratings(), scope
    )


def source_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies with English titles, ratings, credits, documents and revenue per year."""
    catalogue = Catalogue(spark, data_dir)
    return coverage.source_coverage(
        catalogue.movies(),
        catalogue.akas(),
        catalogue.ratings(),
        catalogue.credits(),
        catalogue.documents(),
    )


def link_unmatched_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match documents without a valid title id to movies by title and year."""
    catalogue = Catalogue(spark, data_dir)
    return linking.link_documents(catalogue.documents("title"), catalogue.titles())
