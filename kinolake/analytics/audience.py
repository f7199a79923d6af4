"""Audience rating metrics across the two rating sources and across genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinolake.operators.ranking import with_cumulative_counts
from kinolake.plans import movie_facts
from kinolake.sources.schemas import TITLE_ID


def compute_source_agreement(
    movies: DataFrame, ratings: DataFrame, documents: DataFrame, min_movies: int = 10
) -> DataFrame:
    """Compute yearly agreement metrics between IMDb and TMDB ratings of the same movies.

    The correlation is null for years with fewer than ``min_movies`` movies, or if either rating
    has zero variance.
    """
    imdb_rating = F.col("imdb_avg_rating")
    tmdb_rating = F.col("vote_average")
    is_correlation_valid = (
        (F.count("*") >= min_movies)
        & (F.min(imdb_rating) < F.max(imdb_rating))
        & (F.min(tmdb_rating) < F.max(tmdb_rating))
    )
    pearson = F.try_divide(
        F.covar_pop(imdb_rating, tmdb_rating),
        F.stddev_pop(imdb_rating) * F.stddev_pop(tmdb_rating),
    )
    return (
        movies.where(F.col("start_year").isNotNull())
        .join(ratings.where(imdb_rating.isNotNull()), TITLE_ID)
        .join(movie_facts.document_ratings(documents), TITLE_ID)
        .groupBy("start_year")
        .agg(
            F.count("*").alias("movie_count"),
            F.avg(imdb_rating).alias("imdb_mean"),
            F.avg(tmdb_rating).alias("tmdb_mean"),
            F.avg(F.abs(imdb_rating - tmdb_rating)).alias("mean_gap"),
            F.when(is_correlation_valid, pearson).alias("correlation"),
        )
    )


def blend_ratings(
    movies: DataFrame, ratings: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compute each movie's vote-weighted rating and vote percentile (``cume_dist``) in its year."""
    valid_ratings = ratings.where(
        (F.col("imdb_total_votes") > 0) & F.col("imdb_avg_rating").isNotNull()
    )
    total_votes = F.zeroifnull("imdb_total_votes") + F.zeroifnull("vote_count")
    weighted_sum = F.zeroifnull(
        F.col("imdb_total_votes") * F.col("imdb_avg_rating")
    ) + F.zeroifnull(F.col("vote_count") * F.col("vote_average"))
    blended = (
        movies.join(valid_ratings, TITLE_ID, "left")
        .join(movie_facts.document_ratings(documents), TITLE_ID, "left")
        .where(total_votes > 0)
        .select(
            TITLE_ID,
            "start_year",
            total_votes.alias("total_votes"),
            (weighted_sum / total_votes).alias("blended_rating"),
        )
    )
    return with_cumulative_counts(blended, ["start_year"], "total_votes").select(
        *blended.columns, (F.col("at_most") / F.col("total")).alias("vote_percentile")
    )


def compute_genre_trends(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute movie count, its five-year moving average, share and mean rating by genre and year."""
    movies_with_year = movies.where(F.col("start_year").isNotNull())
    yearly_counts = movies_with_year.groupBy("start_year").agg(
        F.count("*").alias("year_count")
    )
    genre_stats = (
        movie_facts.explode_genres(movies_with_year.join(ratings, TITLE_ID, "left"))
        .groupBy("genre", "start_year")
        .agg(
            F.count("*").alias("movie_count"),
            F.avg("imdb_avg_rating").alias("mean_rating"),
        )
    )
    # Each window partition has one row per calendar year, regardless of the genre's movie count.
    five_year_window = (
        Window.partitionBy("genre")
        .orderBy(F.col("start_year").cast("bigint"))
        .rangeBetween(-4, 0)
    )
    return genre_stats.join(yearly_counts, "start_year").select(
        "genre",
        "start_year",
        "movie_count",
        (F.col("movie_count") / F.col("year_count")).alias("year_share"),
        "mean_rating",
        (F.sum("movie_count").over(five_year_window) / 5).alias("five_year_mean"),
    )
