"""Fuzzy matching of TMDB documents to movies when the title id is missing or orphaned.

Two titles are within edit distance 1 if and only if they share a pattern, where a pattern is a
title with at most one wildcard. Matching is therefore an equi-join on pattern and year. Only the
lowest movie id is kept per pattern and year, so common titles do not cause join fan-out.

Spark estimates exploded data at the size of its source table, and would collect it on the driver
for a broadcast. The joins on title halves and on patterns therefore use sort-merge hints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.functions.text import match_title
from kinolake.operators.joins import semi_join, skew_join
from kinolake.sources.catalogue import is_movie
from kinolake.sources.schemas import TITLE_ID
from kinolake.sources.scratch import materialize

# ``match_title`` strips punctuation, so this cannot appear in a normalized title.
_WILDCARD = "*"


def link_documents(
    documents: DataFrame, titles: DataFrame, year_tolerance: int = 1
) -> DataFrame:
    """Suggest a movie per unmatched document by lowest edit distance, year gap, then title id."""
    search_keys = materialize(
        _build_search_keys(documents, titles, year_tolerance), "searches"
    )
    candidates = _prefilter_candidates(_movie_names(titles), search_keys)
    best_per_pattern = (
        _with_patterns(candidates, _replace_char)
        .groupBy("pattern", "start_year")
        .agg(F.min(TITLE_ID).alias(TITLE_ID))
    )
    search_patterns = _with_patterns(
        search_keys, _replace_char, _delete_char, _insert_wildcard
    )
    return (
        skew_join(
            search_patterns.hint("merge"), best_per_pattern, ["pattern", "start_year"]
        )
        .groupBy("id")
        .agg(F.min(F.struct("edits", "year_gap", TITLE_ID)).alias("best"))
        .select("id", f"best.{TITLE_ID}", "best.edits", "best.year_gap")
    )


def _build_search_keys(
    documents: DataFrame, titles: DataFrame, year_tolerance: int
) -> DataFrame:
    """Return one row per unmatched document and candidate start year."""
    dated = documents.where(
        F.col("id").isNotNull() & F.col("release_date").rlike(r"\A[0-9]{4}")
    )
    unmatched = skew_join(dated, titles.select(TITLE_ID), TITLE_ID, "left_anti")
    year = F.substring("release_date", 1, 4).cast("int").alias("year")
    offsets = F.lit(list(range(-year_tolerance, year_tolerance + 1)))
    return (
        unmatched.select("id", match_title("title").alias("name"), year)
        .where(F.col("name") != "")
        .distinct()
        .withColumn("offset", F.explode(offsets))
        .select(
            "id",
            "name",
            (F.col("year") + F.col("offset")).alias("start_year"),
            F.abs("offset").alias("year_gap"),
        )
    )


def _movie_names(titles: DataFrame) -> DataFrame:
    names = F.array_distinct(
        F.array(match_title("primary_title"), match_title("original_title"))
    )
    return (
        titles.where(is_movie() & F.col("start_year").isNotNull())
        .select(TITLE_ID, "start_year", F.explode(names).alias("name"))
        .where(F.col("name") != "")
    )


def _prefilter_candidates(names: DataFrame, search_keys: DataFrame) -> DataFrame:
    """Prune candidate movies before pattern expansion, using title halves as blocking keys.

    A single edit always leaves one half of a title unchanged.
    """

    def hash_halves(length: Column) -> list[Column]:
        prefix_length = (length / 2).cast("int")
        halves = enumerate(
            [F.left("name", prefix_length), F.right("name", length - prefix_length)]
        )
        return [
            F.xxhash64("start_year", length, F.lit(side), half) for side, half in halves
        ]

    length = F.length("name")
    blocking_keys = [key for delta in (-1, 0, 1) for key in hash_halves(length + delta)]
    search_hashes = search_keys.select(F.explode(F.array(*blocking_keys)).alias("half"))
    candidates = names.withColumn("half", F.explode(F.array(*hash_halves(length))))
    return (
        semi_join(candidates, search_hashes.hint("merge"), "half")
        .groupBy("name", "start_year")
        .agg(F.min(TITLE_ID).alias(TITLE_ID))
    )


def _with_patterns(
    names: DataFrame, *edit_fns: Callable[[Column], Column]
) -> DataFrame:
    """Explode names into patterns: the name itself, plus each of ``edit_fns`` at every position."""
    position = F.col("position")
    pattern = F.col("pattern")
    patterns = F.when(position == 0, F.array("name")).otherwise(
        F.array(*[edit_fn(position) for edit_fn in edit_fns])
    )
    return (
        names.withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.length("name") + 1))
        )
        .withColumns(
            {"pattern": F.explode(patterns), "edits": (position > 0).cast("int")}
        )
        .where(pattern.isNotNull())
        # Long names produce many patterns, so hash them to reduce shuffle size.
        .withColumn(
            "pattern",
            F.when(F.length(pattern) >= 32, F.md5(pattern)).otherwise(pattern),
        )
    )


def _replace_char(position: Column, by: str = _WILDCARD) -> Column:
    return F.when(
        position <= F.length("name"), F.overlay("name", F.lit(by), position, 1)
    )


def _delete_char(position: Column) -> Column:
    return _replace_char(position, by="")


def _insert_wildcard(position: Column) -> Column:
    return F.overlay("name", F.lit(_WILDCARD), position, 0)
