"""Approximate aggregations that use fixed-size, mergeable sketches to avoid a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.operators.joins import left_join_small_to_large, skew_join
from kinolake.plans import movie_facts
from kinolake.sources.schemas import NAME_ID, TITLE_ID
from kinolake.sources.scratch import materialize


def estimate_people_per_region_and_year(
    movies: DataFrame, akas: DataFrame, credits: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate distinct credited people per region and year, plus region totals with a null year.

    Uses HyperLogLog sketches with ``2 ** precision`` registers (about 1% error at the default).
    Region totals merge the yearly sketches to avoid double counting.
    """
    movie_regions = (
        akas.where(F.col("region").isNotNull())
        .groupBy(TITLE_ID)
        .agg(F.collect_set("region").alias("regions"))
    )
    movies_with_regions = movies.where(F.col("start_year").isNotNull()).join(
        movie_regions, TITLE_ID
    )
    return (
        skew_join(credits, movies_with_regions, TITLE_ID)
        .withColumn("region", F.explode("regions"))
        .groupBy("region", "start_year")
        .agg(F.hll_sketch_agg(NAME_ID, precision).alias("sketch"))
        .groupingSets([["region", "start_year"], ["region"]], "region", "start_year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"))
    )


def estimate_vote_quantiles(
    movies: DataFrame, ratings: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 vote counts per genre, with rank error within ``1 / accuracy``."""
    movies_with_votes = movies.join(
        ratings.where(F.col("imdb_total_votes").isNotNull()), TITLE_ID
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "imdb_total_votes", [p / 100 for p in percentiles], accuracy
    )
    return (
        movie_facts.explode_genres(movies_with_votes)
        .groupBy("genre")
        .agg(
            F.count("*").alias("movie_count"),
            *[
                quantiles[index].alias(f"votes_p{p}")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def most_credited(
    credits: DataFrame, people: DataFrame, min_share_denominator: int = 5000
) -> DataFrame:
    """Return heavy hitters: people with at least ``1 / min_share_denominator`` of all credits.

    Map-side partial aggregation makes exact counts about as cheap as a sketch.
    """
    credit_counts = credits.groupBy(NAME_ID).agg(F.count("*").alias("credit_count"))
    is_heavy_hitter = (
        F.col("credit_count") * min_share_denominator
        >= credits.agg(F.count("*")).scalar()
    )
    heavy_hitters = materialize(credit_counts.where(is_heavy_hitter), "most-credited")
    return left_join_small_to_large(heavy_hitters, people, NAME_ID).select(
        NAME_ID, "primary_name", "credit_count"
    )
