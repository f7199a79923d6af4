"""Consistency checks across the stored tables, e.g. after a job was killed manually."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.lake.store import Lake
from kinolake.operators.changes import compare_row_counts
from kinolake.operators.joins import union_all
from kinolake.sources.schemas import NAME_ID, TITLE_ID
from kinolake.sources.scratch import materialize

_TITLE_COLUMNS = (TITLE_ID, "title", "language", "region", "start_year")


class InconsistentLakeError(RuntimeError):
    """Raised when the stored tables fail a consistency check."""


def require_consistent(lake: Lake) -> DataFrame:
    """Run :func:`audit` and return its results, raising if any rule is violated."""
    audit_df = materialize(audit(lake), "audit")
    if failed_rules := audit_df.where(F.col("violations") > 0).collect():
        raise InconsistentLakeError(
            ", ".join(f"{row.rule}: {row.violations}" for row in failed_rules)
        )
    return audit_df


def audit(lake: Lake) -> DataFrame:
    """Return one row per ``rule`` with counts of distinct keys ``checked`` and ``violations``."""
    titles, details, ratings, finances, credits, people = map(
        lake.read,
        (
            "movies_titles",
            "movies_titles_details",
            "movies_ratings",
            "movies_finances",
            "movies_principal_crew",
            "movies_crew_names",
        ),
    )
    left_count = F.col("before")
    right_count = F.col("after")
    # Each rule compares per-key row counts between a left and a right table.
    rules = {
        "titles_are_distinct": (
            titles,
            titles.limit(0),
            _TITLE_COLUMNS,
            left_count > 1,
        ),
        "titles_have_details": (titles, details, _TITLE_COLUMNS, right_count == 0),
        "ratings_match_titles": (
            titles,
            ratings,
            _TITLE_COLUMNS,
            (left_count == 0) | (right_count == 0),
        ),
        "facts_have_the_same_rows": (
            ratings,
            finances,
            _TITLE_COLUMNS,
            left_count != right_count,
        ),
        "credits_are_of_kept_movies": (credits, titles, [TITLE_ID], right_count == 0),
        "people_are_credited_once": (
            people,
            credits,
            [NAME_ID],
            (left_count > 1) | (right_count == 0),
        ),
    }
    return union_all(
        compare_row_counts(
            left_df.select(*key_columns), right_df.select(*key_columns)
        ).agg(
            F.lit(rule).alias("rule"),
            F.count("*").alias("checked"),
            F.count_if(is_violation).alias("violations"),
        )
        for rule, (left_df, right_df, key_columns, is_violation) in rules.items()
    )
