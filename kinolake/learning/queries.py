"""Queries that train each model on the inputs in ``data_dir`` and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinolake.learning import estimates, genres, segments
from kinolake.sources.catalogue import Catalogue


def revenue_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue from budget, audience and genre, to cover movies that report none."""
    catalogue = Catalogue(spark, data_dir)
    return estimates.estimate_revenue(
        catalogue.movies(), catalogue.ratings(), catalogue.documents()
    )


def rating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings, including for movies that have no votes yet."""
    catalogue = Catalogue(spark, data_dir)
    return estimates.forecast_rating(
        catalogue.movies(), catalogue.ratings(), catalogue.credits()
    )


def genre_from_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict genres from plot overviews, so movies with no genre can enter the genre awards."""
    catalogue = Catalogue(spark, data_dir)
    return genres.predict_genre(catalogue.movies(), catalogue.documents())


def movie_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies into eight segments for like-for-like comparison."""
    catalogue = Catalogue(spark, data_dir)
    return segments.segment_movies(catalogue.movies(), catalogue.ratings())
