"""Regression models that estimate missing movie revenues and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.learning.features import held_out, fit_predict_ridge
from kinolake.operators.joins import skew_join
from kinolake.plans import movie_facts
from kinolake.sources.schemas import NAME_ID, TITLE_ID
from kinolake.sources.scratch import materialize

_CRAFTS = ("director", "writer", "performer", "other")


def estimate_revenue(
    movies: DataFrame, ratings: DataFrame, documents: DataFrame
) -> DataFrame:
    """Predict the natural log of revenue for each movie with a known budget."""
    movies_with_budget = (
        movies.select(TITLE_ID, "start_year", "runtime", "genres")
        .join(
            movie_facts.aggregate_finances(documents).where(
                F.col("budget").isNotNull()
            ),
            TITLE_ID,
        )
        .join(ratings, TITLE_ID, "left")
    )
    feature_cols = [
        F.log("budget"),
        F.log("imdb_total_votes"),
        F.col("imdb_avg_rating"),
        F.col("start_year"),
        F.log("runtime"),
    ]
    return fit_predict_ridge(movies_with_budget, feature_cols, F.log("revenue")).select(
        TITLE_ID,
        "held_out",
        "budget",
        "revenue",
        F.col("prediction").alias("log_estimate"),
    )


def forecast_rating(
    movies: DataFrame, ratings: DataFrame, credits: DataFrame
) -> DataFrame:
    """Predict each movie's rating from its genres, runtime, year and its crew's other movies."""
    movie_ratings = materialize(
        movies.select(TITLE_ID, "start_year", "runtime", "genres").join(
            ratings.select(TITLE_ID, "imdb_avg_rating"), TITLE_ID, "left"
        ),
        "rated",
    )
    crew_features = _target_encode_crew(movie_ratings, credits)
    feature_cols = [
        F.col("start_year"),
        F.log("runtime"),
        *map(F.col, crew_features.columns[1:]),
    ]
    predictions = fit_predict_ridge(
        movie_ratings.join(crew_features, TITLE_ID, "left"),
        feature_cols,
        F.col("imdb_avg_rating"),
    )
    prediction = F.col("prediction")
    clipped = (
        F.when(prediction < 1, 1.0).when(prediction > 10, 10.0).otherwise(prediction)
    )
    return predictions.select(
        TITLE_ID, "held_out", "imdb_avg_rating", clipped.alias("forecast")
    )


def _target_encode_crew(
    movie_ratings: DataFrame, credits: DataFrame, smoothing: int = 3
) -> DataFrame:
    """Target-encode each movie's crew by role, using mean-centered ratings of training movies.

    The encoding is leave-one-out: a movie's own rating is excluded from its features. Each person
    gets ``smoothing`` pseudo-observations at the mean rating to limit the effect of one outlier.
    """
    train_rating = F.when(~held_out(), F.col("imdb_avg_rating"))
    residuals = movie_ratings.select(
        TITLE_ID,
        (train_rating - movie_ratings.agg(F.avg(train_rating)).scalar()).alias(
            "margin"
        ),
    )
    role = (
        F.when(movie_facts.is_performer(), "performer")
        .when(F.col("category").isin(*_CRAFTS), F.col("category"))
        .otherwise("other")
    )
    crew_roles = materialize(
        skew_join(credits, residuals, TITLE_ID)
        .groupBy(TITLE_ID, NAME_ID, "margin")
        .agg(*[F.bool_or(role == name).alias(name) for name in _CRAFTS]),
        "work",
    )
    person_stats = crew_roles.groupBy(NAME_ID).agg(
        F.sum("margin").alias("margins"), F.count("margin").alias("movies")
    )
    other_movie_count = F.col("movies") - F.col("margin").isNotNull().cast("int")
    encoding = (F.zeroifnull("margins") - F.zeroifnull("margin")) / (
        other_movie_count + smoothing
    )
    return (
        skew_join(crew_roles, person_stats, NAME_ID)
        .groupBy(TITLE_ID)
        .agg(
            *[
                F.avg(F.when(F.col(name), encoding)).alias(f"{name}_record")
                for name in _CRAFTS
            ]
        )
    )
