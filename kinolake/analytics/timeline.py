"""Rating history from the updates feed. Duplicates and arrival order do not affect the results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinolake.functions.dates import (
    HOUR,
    add_duration,
    time_slot,
    to_utc_date,
    week_start,
)
from kinolake.operators.changes import latest_per_key
from kinolake.operators.ranking import top_k_per_group
from kinolake.plans.movie_facts import order_by_votes_desc
from kinolake.sources.schemas import READING_VERSION, TITLE_ID
from kinolake.sources.scratch import materialize


def build_rating_versions(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each title's average rating."""
    return readings_to_versions(deduplicate_rating_readings(updates))


def deduplicate_rating_readings(updates: DataFrame) -> DataFrame:
    """Return the latest update with a non-null rating for each title and observation time."""
    rated = updates.where(F.col("averagerating").isNotNull()).drop("received_at")
    return latest_per_key(rated, ["tconst", "observed_at"], ["update_id"])


def readings_to_versions(readings: DataFrame) -> DataFrame:
    """Collapse the output of :func:`deduplicate_rating_readings` into rating versions.

    Readings are first merged within each hour, so no task processes all readings of a title. Only
    the first and last version of each hour can then merge with an adjacent version.
    """
    readings = readings.select(
        "tconst",
        time_slot("observed_at", HOUR).alias("section"),
        F.col("observed_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        "averagerating",
        F.col("numvotes").alias("opening_votes"),
        F.lit(1).alias("readings"),
    )
    is_interior = (F.col("version") > 1) & F.col("valid_to").isNotNull()
    hourly = _merge_periods(readings).withColumn(
        "section", F.when(is_interior, F.col("valid_from"))
    )
    return _merge_periods(hourly).drop("section", "version")


def _merge_periods(periods: DataFrame) -> DataFrame:
    """Close open periods and merge adjacent ones with the same rating, per title and section."""
    window = Window.partitionBy("tconst", "section").orderBy("valid_from")
    extends_previous = F.lag("valid_to").over(window).isNull() & F.col(
        "averagerating"
    ).eqNullSafe(F.lag("averagerating").over(window))
    return (
        periods.withColumns(
            {
                "opens": (~extends_previous).cast("int"),
                "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            }
        )
        .withColumn("version", F.sum("opens").over(window))
        .groupBy("tconst", "section", "version")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.min("averagerating").alias("averagerating"),
            F.min_by("opening_votes", "valid_from").alias("opening_votes"),
            F.sum("readings").alias("readings"),
        )
    )


def backfill_daily_top_k(
    candidates: DataFrame,
    updates: DataFrame,
    run_time: timedelta = timedelta(hours=7),
    k: int = 10,
) -> DataFrame:
    """Backfill the top ``k`` movies as of ``run_time`` UTC for each day of the feed.

    ``candidates`` has one row per eligible movie, with its vote count before any update. Each vote
    count is valid for a range of run dates, and only the top ``k`` movies sharing a range can rank.
    Only those are expanded to daily rows, which avoids a cross join of movies and dates.
    """
    arrival_dates = updates.select(to_utc_date("received_at").alias("run_date"))
    run_dates = materialize(arrival_dates.distinct(), "run-dates")
    date_bounds = run_dates.agg(F.min("run_date"), F.max("run_date")).first()
    first_run, last_run = (F.lit(day).cast("date") for day in date_bounds)

    votes = F.col("imdb_total_votes").alias("votes")
    effective_date = F.date_add(to_utc_date(add_duration("received_at", -run_time)), 1)
    daily_updates = (
        updates.where(
            F.col("imdb_total_votes").isNotNull() & (effective_date <= last_run)
        )
        .groupBy(TITLE_ID, effective_date.alias("since"))
        .agg(F.max(F.struct(*READING_VERSION, votes)).alias("reading"))
        .join(candidates, TITLE_ID, "left_semi")
    )
    # Null version fields make the baseline reading sort before every update.
    undated = F.struct(*[F.lit(None).alias(name) for name in READING_VERSION], votes)
    baseline = candidates.select(
        TITLE_ID, first_run.alias("since"), undated.alias("reading")
    )

    window = Window.partitionBy(TITLE_ID).orderBy("since", "reading")
    intervals = (
        daily_updates.unionByName(baseline)
        .select(
            TITLE_ID,
            "since",
            F.coalesce(F.date_sub(F.lead("since").over(window), 1), last_run).alias(
                "until"
            ),
            F.max("reading").over(window)["votes"].alias("votes"),
        )
        .where(F.col("votes").isNotNull() & (F.col("since") <= F.col("until")))
    )
    pruned = top_k_per_group(
        intervals, ["since", "until"], order_by_votes_desc("votes"), k
    )
    daily_votes = (
        pruned.withColumn(
            "year", F.explode(F.sequence(F.year("since"), F.year("until")))
        )
        .join(run_dates.withColumn("year", F.year("run_date")), "year")
        .where(F.col("run_date").between(F.col("since"), F.col("until")))
    )
    return top_k_per_group(
        daily_votes, ["run_date"], order_by_votes_desc("votes"), k
    ).select("run_date", "place", TITLE_ID, "votes")


def top_weekly_vote_gainers(
    movies: DataFrame, ratings: DataFrame, updates: DataFrame, k: int = 10
) -> DataFrame:
    """Return each week's top ``k`` movies by votes gained since their previous closing count."""
    vote_updates = updates.where(F.col("imdb_total_votes").isNotNull()).select(
        TITLE_ID,
        week_start("observed_at").alias("week_start"),
        F.col("imdb_total_votes").alias("closing_votes"),
        *READING_VERSION,
    )
    weekly_votes = latest_per_key(
        vote_updates, [TITLE_ID, "week_start"], READING_VERSION
    )
    previous_votes = F.lag("closing_votes").over(
        Window.partitionBy(TITLE_ID).orderBy("week_start")
    )
    opening_votes = F.coalesce(previous_votes, "imdb_total_votes", F.lit(0))
    gains = (
        weekly_votes.join(movies, TITLE_ID, "left_semi")
        .join(ratings, TITLE_ID, "left")
        .withColumn("gain", F.col("closing_votes").cast("bigint") - opening_votes)
    )
    return top_k_per_group(
        gains, ["week_start"], order_by_votes_desc("gain"), k
    ).select("week_start", "place", TITLE_ID, "closing_votes", "gain")
