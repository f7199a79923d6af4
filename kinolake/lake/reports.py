"""Reports that read only from the tables of a completed build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.lake.store import Lake
from kinolake.plans.entries import BY_REVENUE, BY_VOTES, has_revenue, in_report_language
from kinolake.scope import WORLDWIDE, Scope
from kinolake.sources.schemas import TITLE_ID

_RATINGS_BY_YEAR_SQL = """
    WITH per_movie AS (
        SELECT start_year, count(*) AS fact_rows,
               max(imdb_total_votes) AS votes, max(imdb_avg_rating) AS rating
        FROM movies_ratings
        WHERE region = :region AND start_year BETWEEN :first_year AND :last_year
        GROUP BY start_year, imdb_title_id
    )
    SELECT start_year, sum(fact_rows) AS fact_rows, count(*) AS movie_count,
           sum(votes) AS total_votes, avg(rating) AS mean_rating
    FROM per_movie
    GROUP BY start_year
"""


def top_voted(lake: Lake, scope: Scope = WORLDWIDE, k: int = 10) -> DataFrame:
    """Return the top ``k`` entries ordered by vote count. Ratings do not affect the ranking.

    By default the report covers the whole lake. A narrower ``scope`` reads only the matching
    partitions.
    """
    return BY_VOTES.leaders(_read_fact_in_scope(lake, "movies_ratings", scope), k)


def top_grossing(lake: Lake, scope: Scope = WORLDWIDE, k: int = 10) -> DataFrame:
    """Rank the top ``k`` entries by revenue. A movie with conflicting documents can appear twice."""
    return BY_REVENUE.leaders(
        _read_fact_in_scope(lake, "movies_finances", scope).where(has_revenue()), k
    )


def award_lists(lake: Lake, scope: Scope = WORLDWIDE, k: int = 10) -> DataFrame:
    """Union both reports as ``report``, ``place``, movie ID, title and the ranked ``amount``."""

    def format_report(report_name: str, ranked: DataFrame, measure: str) -> DataFrame:
        amount = F.col(measure).cast("bigint").alias("amount")
        return ranked.select(
            F.lit(report_name).alias("report"), "place", TITLE_ID, "title", amount
        )

    return format_report(
        "votes", top_voted(lake, scope, k), BY_VOTES.measure
    ).unionByName(
        format_report("revenue", top_grossing(lake, scope, k), BY_REVENUE.measure)
    )


def ratings_by_year(
    lake: Lake, region: str, first_year: int, last_year: int
) -> DataFrame:
    """Return a region's movie count, votes and mean rating by year, counting each movie once."""
    return lake.sql(
        _RATINGS_BY_YEAR_SQL, region=region, first_year=first_year, last_year=last_year
    )


def _read_fact_in_scope(lake: Lake, fact_table: str, scope: Scope) -> DataFrame:
    return lake.view(fact_table).where(
        scope.covers_partition() & in_report_language(scope.language)
    )
