"""Clustering of movies by rating, vote count, runtime and release year."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.sources.schemas import TITLE_ID
from kinolake.sources.scratch import materialize


def segment_movies(
    movies: DataFrame, ratings: DataFrame, num_segments: int = 8, seed: int = 7
) -> DataFrame:
    """Assign a k-means ``segment`` to each movie whose four features are all non-null.

    Votes and runtime are log-transformed, and all features are standardized.
    """
    feature_cols = [
        F.col("imdb_avg_rating"),
        F.col("start_year").cast("double"),
        F.log("imdb_total_votes"),
        F.log("runtime"),
    ]
    features = movies.join(ratings, TITLE_ID).select(
        TITLE_ID, F.array(*feature_cols).alias("traits")
    )
    points = materialize(features.where(F.forall("traits", F.isnotnull)), "traits")
    if points.isEmpty():
        return points.select(TITLE_ID, F.lit(0).alias("segment"))

    points = points.withColumn("traits", array_to_vector("traits"))
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    scaled = scaler.fit(points).transform(points)
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=40,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    )
    return k_means.fit(scaled).transform(scaled).select(TITLE_ID, "segment")
