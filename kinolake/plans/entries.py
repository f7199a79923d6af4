"""Aggregate fact rows into report entries, collecting each movie's titles into an array."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.operators.ranking import top_k
from kinolake.scope import Scope
from kinolake.sources.schemas import TITLE_ID

_ENTRY_DIMENSIONS = ("region", "language", "start_year")


def in_report_language(language: str = "en") -> Column:
    """Return a predicate matching titles in ``language`` or with no recorded language."""
    return Scope(language=language, include_unknown_language=True).covers_language()


def has_revenue() -> Column:
    """Return a predicate matching rows with non-null revenue, including zero."""
    return F.col("revenue").isNotNull()


def collect_titles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and collect non-null titles in ascending order, keeping duplicates."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list("title")).alias("title"))


@dataclass(frozen=True)
class Ranking:
    """A ranking of fact rows by ``measure``, with ``companion`` reported as a secondary metric.

    Both metrics are part of the grouping key, along with movie, region, language and year. They
    are never summed, because fact tables repeat them for every title.
    """

    measure: str
    companion: str

    @property
    def keys(self) -> list[str]:
        return [TITLE_ID, self.measure, self.companion, *_ENTRY_DIMENSIONS]

    def order(self) -> list[Column]:
        """Return a deterministic sort order: measure descending, other keys as tie-breakers."""
        tie_breakers = [
            F.asc_nulls_last(key) for key in self.keys if key != self.measure
        ]
        return [F.desc_nulls_last(self.measure), *tie_breakers]

    def entries(self, fact_df: DataFrame) -> DataFrame:
        """Return all report entries, unsorted."""
        return collect_titles(fact_df, self.keys).select(
            TITLE_ID, "title", *self.keys[1:]
        )

    def leaders(self, fact_df: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` entries in order, ranked in ``place``.

        Entries are ranked on their keys alone, so titles are collected only for the top movies.
        """
        top_keys = fact_df.select(*self.keys).distinct().orderBy(*self.order()).limit(k)
        matched_df = fact_df.join(
            F.broadcast(top_keys.select(TITLE_ID)), TITLE_ID, "left_semi"
        )
        return top_k(self.entries(matched_df), self.order(), k)


BY_VOTES = Ranking("imdb_total_votes", "imdb_avg_rating")
BY_REVENUE = Ranking("revenue", "budget")
