"""Plausibility checks for values that match the schema but violate domain rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.functions.dates import parse_strict_date
from kinolake.operators.joins import union_all
from kinolake.sources.catalogue import Catalogue

MAX_RUNTIME_MINUTES = 24 * 60


def find_implausible_values(catalogue: Catalogue) -> DataFrame:
    """Return one row per violation, with its ``record_id``, ``rule`` and ``value``.

    Nulls are not violations. Each input is scanned once, with no shuffle.
    """
    runtime_in_range = F.col("runtimeminutes").between(1, MAX_RUNTIME_MINUTES)
    is_invalid_runtime = (F.col("titletype") == "movie") & ~runtime_in_range
    title_violations = _find_violations(
        catalogue.table("title_basics"),
        adult_flag_not_0_or_1=("isadult", ~F.col("isadult").isin(0, 1)),
        ends_before_start=("endyear", F.col("endyear") < F.col("startyear")),
        movie_runtime_out_of_range=("runtimeminutes", is_invalid_runtime),
    )
    rating_violations = _find_violations(
        catalogue.table("title_ratings"),
        rating_out_of_range=("averagerating", ~F.col("averagerating").between(1, 10)),
        rating_without_votes=("averagerating", F.col("numvotes") < 1),
    )
    person_violations = _find_violations(
        catalogue.table("name_basics"),
        death_before_birth=("deathyear", F.col("deathyear") < F.col("birthyear")),
    )
    is_invalid_date = (F.col("release_date") != "") & parse_strict_date(
        "release_date"
    ).isNull()
    document_violations = _find_violations(
        catalogue.table("tmdb_raw"),
        malformed_title_id=("imdb_id", ~F.col("imdb_id").rlike(r"\A(tt[0-9]+)?\z")),
        invalid_release_date=("release_date", is_invalid_date),
        negative_revenue=("revenue", F.col("revenue") < 0),
        negative_budget=("budget", F.col("budget") < 0),
    )
    return union_all(
        [title_violations, rating_violations, person_violations, document_violations]
    )


def _find_violations(df: DataFrame, **rules: tuple[str, Column]) -> DataFrame:
    """Return violations of ``rules``, each a (reported column, violation predicate) pair.

    The first column of ``df`` is used as the record id.
    """
    checks = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.when(violated, F.col(name).cast("string")).alias("value"),
        )
        for rule, (name, violated) in rules.items()
    ]
    record_id = F.col(df.columns[0]).cast("string").alias("record_id")
    return df.select(record_id, F.inline(F.array(*checks))).where(
        F.col("value").isNotNull()
    )
