"""Award winner and nominee rankings across all regions and years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.operators.joins import (
    left_join_one_to_many,
    left_join_small_to_large,
    skew_join,
)
from kinolake.operators.ranking import number_rows, top_k, top_k_per_group
from kinolake.plans import movie_facts
from kinolake.plans.movie_facts import order_by_votes_desc
from kinolake.scope import Scope
from kinolake.sources.schemas import NAME_ID, TITLE_ID
from kinolake.sources.scratch import materialize

_RATING_COLUMNS = ("imdb_total_votes", "imdb_avg_rating")


def rank_all_by_votes(
    movies: DataFrame, akas: DataFrame, ratings: DataFrame, scope: Scope
) -> DataFrame:
    """Rank all (movie, region) pairs in ``scope`` globally by vote count."""
    movies_with_ratings = movies.where(scope.covers_year()).join(
        ratings, TITLE_ID, "left"
    )
    regional_movies = skew_join(
        _collect_regional_titles(akas, scope), movies_with_ratings, TITLE_ID
    ).select(TITLE_ID, "region", "start_year", "title", *_RATING_COLUMNS)
    return number_rows(regional_movies, [*order_by_votes_desc(), "region"])


def most_voted_per_region_and_year(
    movies: DataFrame, akas: DataFrame, ratings: DataFrame, scope: Scope, k: int = 10
) -> DataFrame:
    """Return the top ``k`` movies by votes per region and year. Unrated movies rank last."""
    return _top_k_per_region_and_year(
        movies.join(ratings, TITLE_ID, "left"), akas, scope, _RATING_COLUMNS, k
    )


def top_grossing_per_region_and_year(
    movies: DataFrame, akas: DataFrame, documents: DataFrame, scope: Scope, k: int = 10
) -> DataFrame:
    """Return the top ``k`` distinct movies by revenue per region and year."""
    movies_with_revenue = movies.join(
        movie_facts.aggregate_finances(documents), TITLE_ID
    ).dropna(subset="revenue")
    return _top_k_per_region_and_year(
        movies_with_revenue, akas, scope, ("revenue", "budget"), k
    )


def best_rated_per_year(
    movies: DataFrame, ratings: DataFrame, prior_votes: int = 1000, k: int = 10
) -> DataFrame:
    """Return the top ``k`` movies per year by Bayesian average rating.

    The prior adds ``prior_votes`` votes at the global mean rating, so that movies with only a few
    high votes do not dominate the ranking.
    """
    votes = F.col("imdb_total_votes").cast("bigint")
    rating = F.col("imdb_avg_rating")
    rated_movies = movies.join(ratings, TITLE_ID).where(
        F.col("start_year").isNotNull() & rating.isNotNull() & (votes > 0)
    )
    global_mean = rated_movies.agg(F.avg(rating)).scalar()
    scored_movies = rated_movies.withColumn(
        "weighted_rating",
        (votes * rating + prior_votes * global_mean) / (votes + prior_votes),
    )
    order_by = [F.desc("weighted_rating"), *order_by_votes_desc()]
    return top_k_per_group(scored_movies, ["start_year"], order_by, k).select(
        "start_year", "place", TITLE_ID, *_RATING_COLUMNS, "weighted_rating"
    )


def genre_nominees(movies: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` movies by votes per genre and year, including ties."""
    movies_with_votes = movies.join(ratings, TITLE_ID).where(
        F.col("start_year").isNotNull() & F.col("imdb_total_votes").isNotNull()
    )
    group_keys = ["start_year", "genre"]
    return top_k_per_group(
        movie_facts.explode_genres(movies_with_votes),
        group_keys,
        [F.desc("imdb_total_votes")],
        k,
        with_ties=True,
    ).select(*group_keys, TITLE_ID, "place", "primary_title", "imdb_total_votes")


def people_nominees(
    movies: DataFrame,
    ratings: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` people per credit category and year by their movies' total votes."""
    movies_with_votes = movies.join(ratings, TITLE_ID).where(
        F.col("start_year").isNotNull() & F.col("imdb_total_votes").isNotNull()
    )
    group_keys = ["start_year", "category"]
    person_totals = (
        skew_join(
            credits.where(F.col("category").isNotNull()), movies_with_votes, TITLE_ID
        )
        .select(*group_keys, NAME_ID, TITLE_ID, "imdb_total_votes")
        .distinct()
        .groupBy(*group_keys, NAME_ID)
        .agg(
            F.count("*").alias("movie_count"),
            F.sum("imdb_total_votes").alias("total_votes"),
        )
    )
    nominees = top_k_per_group(
        person_totals, group_keys, [F.desc("total_votes"), NAME_ID], k
    )
    return left_join_small_to_large(
        materialize(nominees, "nominees"), people, NAME_ID
    ).select(
        *group_keys, "place", NAME_ID, "primary_name", "movie_count", "total_votes"
    )


def build_shortlist_details(
    candidates: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    documents: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` ``candidates`` by votes with their overviews, one row per credit."""
    detail_columns = [TITLE_ID, "primary_title", "genres", "runtime"]
    candidate_details = candidates.select(*detail_columns, "imdb_total_votes")
    shortlist = materialize(
        top_k(candidate_details, order_by_votes_desc(), k), "shortlist"
    )

    def filter_to_shortlist(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(shortlist.select(TITLE_ID)), TITLE_ID, "left_semi")

    shortlist_credits = (
        filter_to_shortlist(credits)
        .select(TITLE_ID, "ordering", NAME_ID, "category")
        .distinct()
    )
    movies_with_overviews = shortlist.join(
        movie_facts.longest_overviews(filter_to_shortlist(documents)), TITLE_ID, "left"
    )
    credits_with_people = left_join_small_to_large(
        materialize(shortlist_credits, "shortlist-crew"), people, NAME_ID
    )
    return left_join_one_to_many(
        movies_with_overviews, credits_with_people, TITLE_ID
    ).select(
        "place",
        *detail_columns,
        "overview",
        "ordering",
        NAME_ID,
        "category",
        "primary_name",
        "birth_year",
    )


def _collect_regional_titles(akas: DataFrame, scope: Scope) -> DataFrame:
    return (
        akas.where(scope.covers_region() & scope.covers_language())
        .groupBy(TITLE_ID, "region")
        .agg(F.sort_array(F.collect_set("title")).alias("title"))
    )


def _top_k_per_region_and_year(
    movies: DataFrame,
    akas: DataFrame,
    scope: Scope,
    metric_columns: tuple[str, str],
    k: int,
) -> DataFrame:
    """Rank by ``metric_columns[0]``, then collect regional titles for the top ``k`` movies only."""
    group_keys = ["region", "start_year"]
    join_keys = [TITLE_ID, "region"]
    candidates = movie_facts.releases(movies, akas, scope).select(
        *group_keys, TITLE_ID, *metric_columns
    )
    order_by = [F.desc_nulls_last(metric_columns[0]), TITLE_ID]
    top_movies = materialize(
        top_k_per_group(candidates, group_keys, order_by, k), "winners"
    )
    top_movie_akas = skew_join(
        akas, top_movies.select(*join_keys), join_keys, "left_semi"
    )
    return top_movies.join(
        _collect_regional_titles(top_movie_akas, scope), join_keys
    ).select(*group_keys, "place", TITLE_ID, "title", *metric_columns)
