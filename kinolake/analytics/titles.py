"""Display title selection and ambiguous title detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.functions.text import plain_title
from kinolake.operators.joins import skew_join
from kinolake.sources.schemas import TITLE_ID


def select_display_titles(
    movies: DataFrame, akas: DataFrame, language: str = "en"
) -> DataFrame:
    """Select one title per movie and region, preferring non-working titles, then ``language``."""
    sort_key = F.struct(
        F.col("types").eqNullSafe("working"),
        ~F.col("language").eqNullSafe(language),
        "ordering",
        "title",
        "language",
    )
    return (
        _join_regional_akas(movies, akas)
        .groupBy(TITLE_ID, "region")
        .agg(
            F.min(sort_key).alias("chosen"),
            F.count_distinct("title").alias("title_count"),
        )
        .select(TITLE_ID, "region", "chosen.title", "chosen.language", "title_count")
    )


def find_ambiguous_titles(movies: DataFrame, akas: DataFrame) -> DataFrame:
    """Find titles shared by movies in the same region and year, ignoring case and extra spaces."""
    group_cols = ["region", "start_year", "plain_title"]
    return (
        _join_regional_akas(movies.where(F.col("start_year").isNotNull()), akas)
        .where(F.trim("title") != "")
        .withColumn("plain_title", plain_title("title"))
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_set(TITLE_ID)).alias("imdb_title_ids"))
        .withColumn("movie_count", F.size("imdb_title_ids").cast("bigint"))
        .where(F.col("movie_count") > 1)
        .select(*group_cols, "movie_count", "imdb_title_ids")
    )


def _join_regional_akas(movies: DataFrame, akas: DataFrame) -> DataFrame:
    regional_akas = akas.where(F.col("region").isNotNull() & F.col("title").isNotNull())
    return skew_join(regional_akas, movies, TITLE_ID)
