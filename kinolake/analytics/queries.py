"""Entry points that run the analytics queries on the inputs in ``data_dir``.

Queries that publish a table overwrite their own subdirectory of ``output_dir``, which defaults to
scratch storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from kinolake.analytics import (
    audience,
    awards,
    box_office,
    estimates,
    people,
    serving,
    timeline,
    titles,
)
from kinolake.analytics.history import RatingHistory
from kinolake.ingest.masters import MasterTables, load_available_deliveries
from kinolake.plans.movie_facts import award_candidates
from kinolake.scope import AWARD_SCOPE, WORLDWIDE, Scope
from kinolake.sources.catalogue import Catalogue
from kinolake.sources.scratch import new_scratch_path, output_folder
from kinolake.sources.tables import Layout, ParquetTable

_NOMINATION_TIME = datetime(2022, 5, 16, 7, tzinfo=timezone.utc)

# Sort by year instead of partitioning by it, as each partition would hold only ten rows.
_WINNERS_LAYOUT = {"partition_by": ("region",), "sort_by": ("start_year", "place")}


def votes_ranking_full(
    spark: SparkSession, data_dir: str, scope: Scope = WORLDWIDE
) -> DataFrame:
    """Return the votes report with no top-k limit, ranked across all regions and years."""
    catalogue = Catalogue(spark, data_dir)
    return awards.rank_all_by_votes(
        catalogue.movies(), catalogue.akas(), catalogue.ratings(), scope
    )


def top_voted_by_region_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ten most-voted movies per region and year."""
    catalogue = Catalogue(spark, data_dir)
    top_movies = awards.most_voted_per_region_and_year(
        catalogue.movies(), catalogue.akas(), catalogue.ratings(), WORLDWIDE
    )
    return _publish(top_movies, "top_voted", output_dir, **_WINNERS_LAYOUT)


def top_grossing_by_region_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ten highest-grossing movies per region and year."""
    catalogue = Catalogue(spark, data_dir)
    top_movies = awards.top_grossing_per_region_and_year(
        catalogue.movies(), catalogue.akas(), catalogue.documents(), WORLDWIDE
    )
    return _publish(top_movies, "top_grossing", output_dir, **_WINNERS_LAYOUT)


def award_shortlist_details(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Return the ten shortlisted movies with their details, credits and credited people."""
    catalogue = Catalogue(spark, data_dir)
    candidates = award_candidates(
        catalogue.movies(), catalogue.akas(), catalogue.ratings(), scope
    )
    return awards.build_shortlist_details(
        candidates, catalogue.credits(), catalogue.people(), catalogue.documents()
    )


def best_rated_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten movies by Bayesian average rating, discounting low vote counts."""
    catalogue = Catalogue(spark, data_dir)
    return awards.best_rated_per_year(catalogue.movies(), catalogue.ratings())


def genre_award_nominees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-voted movies per genre and year, including ties."""
    catalogue = Catalogue(spark, data_dir)
    return awards.genre_nominees(catalogue.movies(), catalogue.ratings())


def people_award_nominees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five people per credit category and year by their movies' total votes."""
    catalogue = Catalogue(spark, data_dir)
    return awards.people_nominees(
        catalogue.movies(), catalogue.ratings(), catalogue.credits(), catalogue.people()
    )


def rating_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly agreement metrics between IMDb and TMDB ratings."""
    catalogue = Catalogue(spark, data_dir)
    return audience.compute_source_agreement(
        catalogue.movies(), catalogue.ratings(), catalogue.documents()
    )


def blended_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating blended from both sources and its vote percentile in its year."""
    catalogue = Catalogue(spark, data_dir)
    return audience.blend_ratings(
        catalogue.movies(), catalogue.ratings(), catalogue.documents()
    )


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's movie count, share and mean rating by year."""
    catalogue = Catalogue(spark, data_dir)
    return audience.compute_genre_trends(catalogue.movies(), catalogue.ratings())


def movie_serving_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one denormalized record per movie so that consumers can avoid expensive joins."""
    records = serving.build_serving_records(Catalogue(spark, data_dir))
    return _publish(records, "movie_records", output_dir)


def serving_store_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the initial serving records, then ingest all deliveries and export the changes."""
    catalogue = Catalogue(spark, data_dir)
    export_dir = output_folder(spark, output_dir, "serving_exports")
    serving.export_changes(serving.build_serving_records(catalogue), export_dir)
    master_tables = MasterTables(
        spark, new_scratch_path(spark, "masters"), lambda _: catalogue
    )
    master_tables.take_in(
        load_available_deliveries(catalogue), new_scratch_path(spark, "quarantine")
    )
    return serving.export_changes(
        serving.build_serving_records(master_tables.catalogue()), export_dir
    )


def return_on_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's profit, return on budget and profit rank within its year."""
    catalogue = Catalogue(spark, data_dir)
    return box_office.compute_profitability(catalogue.movies(), catalogue.documents())


def box_office_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by genre and decade, with subtotals that count each movie once."""
    catalogue = Catalogue(spark, data_dir)
    return box_office.rollup_by_genre_and_decade(
        catalogue.movies(), catalogue.documents()
    )


def release_month_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and median revenue by decade and release month."""
    catalogue = Catalogue(spark, data_dir)
    return box_office.revenue_by_release_month(
        catalogue.movies(), catalogue.documents()
    )


def studio_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each production company's share of annual box office revenue."""
    catalogue = Catalogue(spark, data_dir)
    return box_office.compute_studio_market_share(
        catalogue.movies(), catalogue.documents("production_companies")
    )


def franchise_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each franchise's total revenue and rating change from first to latest rated movie."""
    catalogue = Catalogue(spark, data_dir)
    documents = catalogue.documents("belongs_to_collection")
    return box_office.summarize_franchises(
        catalogue.movies(), catalogue.ratings(), documents
    )


def regional_display_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one display title per movie and region."""
    catalogue = Catalogue(spark, data_dir)
    return titles.select_display_titles(catalogue.movies(), catalogue.akas("types"))


def ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles shared by different movies in the same region and year."""
    catalogue = Catalogue(spark, data_dir)
    return titles.find_ambiguous_titles(catalogue.movies(), catalogue.akas())


def person_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each credited person's movie career."""
    catalogue = Catalogue(spark, data_dir)
    return people.summarize_careers(
        catalogue.movies(), catalogue.ratings(), catalogue.credits(), catalogue.people()
    )


def director_actor_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find director-performer pairs who share at least two movies."""
    catalogue = Catalogue(spark, data_dir)
    return people.find_partnerships(
        catalogue.movies(), catalogue.ratings(), catalogue.credits()
    )


def recurring_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find performers who played the same character in multiple movies."""
    catalogue = Catalogue(spark, data_dir)
    return people.find_recurring_roles(catalogue.movies(), catalogue.credits())


def known_for_titles_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode known-for lists and flag whether each entry has a matching title and credit."""
    catalogue = Catalogue(spark, data_dir)
    return people.resolve_known_for(
        catalogue.people(), catalogue.titles(), catalogue.credits()
    )


def ratings_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each title's rating history as SCD Type 2 versions with validity periods."""
    updates = Catalogue(spark, data_dir).table("rating_updates")
    return _publish(
        timeline.build_rating_versions(updates), "ratings_history", output_dir
    )


def ratings_as_of(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = AWARD_SCOPE,
    output_dir: str | None = None,
    as_of_time: datetime = _NOMINATION_TIME,
) -> DataFrame:
    """Store the rating history and return each movie's rating and rank at ``as_of_time``."""
    catalogue = Catalogue(spark, data_dir)
    history = RatingHistory(spark, output_folder(spark, output_dir, "rating_history"))
    return history.store(catalogue.table("rating_updates")).standings(
        catalogue, as_of_time, scope
    )


def daily_top_voted_backfill(
    spark: SparkSession, data_dir: str, scope: Scope = AWARD_SCOPE
) -> DataFrame:
    """Backfill the top ten that the 7 am run would have published on each past day."""
    catalogue = Catalogue(spark, data_dir)
    candidates = award_candidates(
        catalogue.movies(), catalogue.akas(), catalogue.ratings(), scope
    )
    return timeline.backfill_daily_top_k(candidates, catalogue.rating_updates())


def weekly_vote_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies that gained the most votes in each week."""
    catalogue = Catalogue(spark, data_dir)
    return timeline.top_weekly_vote_gainers(
        catalogue.movies(), catalogue.ratings(), catalogue.rating_updates()
    )


def approx_people_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct credited people per region and year, with region totals."""
    catalogue = Catalogue(spark, data_dir)
    return estimates.estimate_people_per_region_and_year(
        catalogue.movies(), catalogue.akas(), catalogue.credits()
    )


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 vote counts per genre, for setting minimum-vote thresholds."""
    catalogue = Catalogue(spark, data_dir)
    return estimates.estimate_vote_quantiles(catalogue.movies(), catalogue.ratings())


def approx_most_credited_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IDs in the credits, such as stars and placeholders for withheld names."""
    catalogue = Catalogue(spark, data_dir)
    return estimates.most_credited(catalogue.credits(), catalogue.people())


def _publish(
    rows: DataFrame, name: str, output_dir: str | None, **layout: tuple[str, ...]
) -> DataFrame:
    spark = rows.sparkSession
    path = output_folder(spark, output_dir, name)
    return ParquetTable(spark, path, Layout(rows.schema, **layout)).replace(rows).read()
