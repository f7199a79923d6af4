"""Coverage metrics: how much of the catalogue a scope selects, and why the rest is excluded."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.operators.joins import union_all
from kinolake.scope import WORLDWIDE, Scope
from kinolake.sources.schemas import TITLE_ID


def preview_scopes(movies: DataFrame, akas: DataFrame, scope: Scope) -> DataFrame:
    """Count the rows a build would select when filtering by year, region, both or neither.

    ``aka_rows`` counts akas in any language, ``title_rows`` counts title dimension rows, and
    ``movie_count`` counts movies in that dimension. All four variants are computed in one pass.
    """
    title_key = F.when(scope.covers_language(), F.struct("language", "title")).alias(
        "kept"
    )
    aka_counts = (
        akas.where(WORLDWIDE.covers_region())
        .groupBy(TITLE_ID, "region", title_key)
        .count()
    )
    region_filters = {"here": scope.covers_region(), "anywhere": F.lit(True)}
    per_movie = aka_counts.groupBy(TITLE_ID).agg(
        *[
            F.struct(
                F.sum(F.when(in_region, F.col("count"))).alias("akas"),
                F.count_if(in_region & F.col("kept").isNotNull()).alias("titles"),
            ).alias(name)
            for name, in_region in region_filters.items()
        ]
    )

    all_years_scope = replace(scope, year=None)
    variants = {
        "both": (scope, "here"),
        "year": (scope, "anywhere"),
        "region": (all_years_scope, "here"),
        "none": (all_years_scope, "anywhere"),
    }
    totals = []
    for name, (year_scope, region_col) in variants.items():
        counts = F.when(year_scope.covers_year(), F.col(region_col))
        totals.append(
            F.struct(
                F.lit(name).alias("scope"),
                F.zeroifnull(F.sum(counts["akas"])).alias("aka_rows"),
                F.zeroifnull(F.sum(counts["titles"])).alias("title_rows"),
                F.count_if(counts["titles"] > 0).alias("movie_count"),
            )
        )
    summary = movies.join(per_movie, TITLE_ID).agg(F.array(*totals).alias("scopes"))
    return summary.select(F.inline("scopes"))


def exclusion_funnel(
    titles: DataFrame, akas: DataFrame, ratings: DataFrame, scope: Scope
) -> DataFrame:
    """Count titles and votes by the first build filter they fail, or ``kept`` if they pass all."""
    aka_flags = akas.groupBy(TITLE_ID).agg(
        F.bool_or(scope.covers_region()).alias("in_region"),
        F.bool_or(scope.covers_region() & scope.covers_language()).alias("in_language"),
        F.lit(True).alias("has_aka"),
    )
    filters = {
        "not_movie": F.col("title_type") == "movie",
        "adult": F.col("is_adult") == 0,
        "no_year": F.col("start_year").isNotNull(),
        "other_year": scope.covers_year(),
        "no_aka": F.col("has_aka"),
        "other_region": F.col("in_region"),
        "other_language": F.col("in_language"),
    }
    failures = [
        F.when(~predicate.eqNullSafe(True), name) for name, predicate in filters.items()
    ]
    counts = (
        titles.join(aka_flags, TITLE_ID, "left")
        .join(ratings, TITLE_ID, "left")
        .groupBy(F.coalesce(*failures, F.lit("kept")).alias("outcome"))
        .agg(
            F.count("*").alias("title_count"),
            F.sum("imdb_total_votes").alias("total_votes"),
        )
    )
    outcomes = titles.sparkSession.tvf.explode(F.lit([*filters, "kept"])).toDF(
        "outcome"
    )
    return outcomes.join(counts, "outcome", "left").fillna(0)


def source_coverage(
    movies: DataFrame,
    akas: DataFrame,
    ratings: DataFrame,
    credits: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    """Count the movies covered by each source, per year.

    The sources are unioned and grouped by title, which takes one shuffle and no join.
    """
    is_english = WORLDWIDE.covers_language() & WORLDWIDE.covers_region()
    source_checks = [
        (akas, {"with_english_title": is_english}),
        (ratings, {"with_rating": F.col("imdb_avg_rating").isNotNull()}),
        (credits, {"with_credits": F.lit(True)}),
        (
            documents,
            {"with_document": F.lit(True), "with_revenue": F.col("revenue") > 0},
        ),
    ]
    flags = [name for _, checks in source_checks for name in checks]
    combined_df = union_all(
        [
            movies.select(TITLE_ID, "start_year", F.lit(True).alias("is_movie")),
            *[
                df.withColumns(checks).select(TITLE_ID, *checks)
                for df, checks in source_checks
            ],
        ]
    )
    return (
        combined_df.groupBy(TITLE_ID)
        .agg(*[F.max(name).alias(name) for name in ("start_year", "is_movie", *flags)])
        .where("is_movie")
        .groupBy("start_year")
        .agg(
            F.count("*").alias("movie_count"),
            *[F.count_if(name).alias(name) for name in flags],
        )
    )
