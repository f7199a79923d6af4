"""Revenue and budget metrics. Each movie is counted once, even if it has multiple documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.functions.dates import decade, parse_strict_date
from kinolake.functions.text import unpack
from kinolake.operators.joins import skew_join
from kinolake.operators.ranking import (
    median_of_distribution,
    value_distribution,
    with_cumulative_counts,
)
from kinolake.plans.movie_facts import aggregate_finances
from kinolake.sources.schemas import TITLE_ID
from kinolake.sources.scratch import materialize


def compute_profitability(movies: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute each movie's profit, revenue-to-budget ratio and profit rank within its year."""
    revenue = F.col("revenue")
    budget = F.col("budget")
    profits = (
        _join_known_revenue(_filter_known_year(movies), documents)
        .where(budget.isNotNull())
        .select(
            TITLE_ID,
            "start_year",
            revenue,
            budget,
            (revenue - budget).alias("profit"),
            (revenue / budget).alias("multiple"),
        )
    )
    profit_rank = (
        (F.col("total") - F.col("at_most") + 1).cast("int").alias("profit_place")
    )
    return with_cumulative_counts(profits, ["start_year"], "profit").select(
        *profits.columns, profit_rank
    )


def rollup_by_genre_and_decade(movies: DataFrame, documents: DataFrame) -> DataFrame:
    """Aggregate revenue by genre and decade, with subtotals for each and a grand total.

    Each movie is exploded to one row per genre plus a null-genre row, all with its full revenue.
    Cross-genre totals are computed from the null-genre rows to avoid double counting.
    """
    exploded_movies = _join_known_revenue(_filter_known_year(movies), documents).select(
        "revenue",
        decade(F.col("start_year")).alias("decade"),
        F.explode(F.array_append(unpack("genres"), F.lit(None).cast("string"))).alias(
            "genre"
        ),
    )
    has_genre = F.col("genre").isNotNull()
    has_decade = F.col("decade").isNotNull()
    grain = (
        F.when(has_genre & has_decade, "genre_decade")
        .when(has_genre, "genre")
        .when(has_decade, "decade")
        .otherwise("all")
    )
    return (
        exploded_movies.groupingSets(
            [["genre", "decade"], ["genre"]], "genre", "decade"
        )
        .agg(
            F.count("*").alias("movie_count"),
            F.sum("revenue").alias("total_revenue"),
            F.max("revenue").alias("top_revenue"),
        )
        .select(grain.alias("grain"), "*")
    )


def revenue_by_release_month(movies: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute total and exact median revenue by decade and month of earliest valid release date."""
    first_release_date = F.min(parse_strict_date("release_date")).alias("released")
    group_keys = ["decade", "release_month"]
    revenues = (
        _join_known_revenue(movies, documents, first_release_date)
        .where(F.col("released").isNotNull())
        .select(decade(F.year("released")), F.month("released"), "revenue")
        .toDF(*group_keys, "revenue")
    )
    return (
        value_distribution(revenues, group_keys, "revenue")
        .groupBy(*group_keys)
        .agg(
            F.sum("tied").alias("movie_count"),
            F.sum(F.col("tied") * F.col("revenue")).alias("total_revenue"),
            median_of_distribution("revenue").alias("median_revenue"),
        )
    )


def compute_studio_market_share(movies: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute each production company's share of annual revenue.

    A co-production counts in full for each company, so a year's shares can add up to more than 1.
    """
    movie_revenues = materialize(
        _join_known_revenue(_filter_known_year(movies), documents).select(
            TITLE_ID, "start_year", "revenue"
        ),
        "earners",
    )
    movie_studios = (
        documents.select(
            TITLE_ID, F.explode("production_companies.id").alias("studio_id")
        )
        .where(F.col("studio_id").isNotNull())
        .distinct()
    )
    studio_totals = (
        skew_join(movie_studios, movie_revenues, TITLE_ID)
        .groupBy("start_year", "studio_id")
        .agg(F.count("*").alias("movie_count"), F.sum("revenue").alias("total_revenue"))
    )
    yearly_totals = movie_revenues.groupBy("start_year").agg(
        F.sum("revenue").alias("year_revenue")
    )
    revenue_share = (F.col("total_revenue") / F.col("year_revenue")).alias(
        "revenue_share"
    )
    return skew_join(studio_totals, yearly_totals, "start_year").select(
        *studio_totals.columns, revenue_share
    )


def summarize_franchises(
    movies: DataFrame, ratings: DataFrame, documents: DataFrame
) -> DataFrame:
    """Summarize each collection that has at least two movies with a known year: its year range,
    total revenue, and rating change from the first rated movie to the latest.
    """
    movie_collections = documents.select(
        TITLE_ID, F.col("belongs_to_collection.id").alias("collection_id")
    )
    movie_metrics = (
        _filter_known_year(movies)
        .join(ratings, TITLE_ID, "left")
        .join(aggregate_finances(documents), TITLE_ID)
    )
    rating = F.col("imdb_avg_rating")
    sort_key = F.when(rating.isNotNull(), F.struct("start_year", TITLE_ID))
    return (
        skew_join(movie_collections.dropna().distinct(), movie_metrics, TITLE_ID)
        .groupBy("collection_id")
        .agg(
            F.count("*").alias("movie_count"),
            F.min("start_year").alias("first_year"),
            F.max("start_year").alias("last_year"),
            F.sum("revenue").alias("total_revenue"),
            (F.max_by(rating, sort_key) - F.min_by(rating, sort_key)).alias(
                "rating_change"
            ),
        )
        .where(F.col("movie_count") > 1)
    )


def _filter_known_year(movies: DataFrame) -> DataFrame:
    return movies.where(F.col("start_year").isNotNull())


def _join_known_revenue(
    movies: DataFrame, documents: DataFrame, *extra_aggs: Column
) -> DataFrame:
    return movies.join(
        aggregate_finances(documents, *extra_aggs).where(F.col("revenue").isNotNull()),
        TITLE_ID,
    )
