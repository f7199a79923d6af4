"""Denormalize the star schema to one record per movie for a serving store without join support."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.operators.joins import skew_join
from kinolake.plans.movie_facts import aggregate_finances, is_director, is_performer
from kinolake.sources import files
from kinolake.sources.catalogue import Catalogue
from kinolake.sources.schemas import NAME_ID, TITLE_ID
from kinolake.sources.versioned import SUCCESS_MARKER_OPTIONS


def build_serving_records(catalogue: Catalogue) -> DataFrame:
    """Join each movie to its rating, finances, regions, directors and cast. Arrays are never null."""
    movies = catalogue.movies().select(TITLE_ID, "primary_title", "start_year")
    movie_regions = (
        catalogue.akas()
        .where(F.col("region").isNotNull())
        .groupBy(TITLE_ID)
        .agg(F.sort_array(F.collect_set("region")).alias("regions"))
    )
    array_columns = ("regions", "director_names", "cast_names")
    return (
        movies.join(catalogue.ratings(), TITLE_ID, "left")
        .join(aggregate_finances(catalogue.documents()), TITLE_ID, "left")
        .join(movie_regions, TITLE_ID, "left")
        .join(
            _collect_directors_and_cast(
                movies, catalogue.credits(), catalogue.people()
            ),
            TITLE_ID,
            "left",
        )
        .select(
            *movies.columns,
            "imdb_total_votes",
            "imdb_avg_rating",
            "revenue",
            "budget",
            *[F.coalesce(name, F.array()).alias(name) for name in array_columns],
        )
    )


def export_changes(records: DataFrame, export_dir: str) -> DataFrame:
    """Export and return the inserts, updates and deletes that sync a store to ``records``.

    Each sync writes a numbered directory with its ``changes`` and a ``records`` snapshot for the
    next sync to diff against. A sync is committed once ``changes/_SUCCESS`` exists, so an
    interrupted sync can be safely retried. Apply exports in version order. The first export
    inserts every record.
    """
    spark = records.sparkSession
    committed_versions = (
        int(name)
        for name in reversed(files.list_names(spark, export_dir))
        if name.isdecimal()
        and files.exists(spark, f"{export_dir}/{name}/changes/_SUCCESS")
    )
    latest_version = next(committed_versions, 0)
    reader = spark.read.schema(records.schema)
    target_dir = f"{export_dir}/{latest_version + 1:09d}"
    previous_snapshot = (
        reader.parquet(f"{export_dir}/{latest_version:09d}/records")
        if latest_version
        else records.limit(0)
    )
    records.write.parquet(f"{target_dir}/records", "overwrite")

    payload = F.struct(*records.drop(TITLE_ID).columns)
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changes = (
        reader.parquet(f"{target_dir}/records")
        .select(TITLE_ID, payload.alias("new"))
        .join(
            previous_snapshot.select(TITLE_ID, payload.alias("old")), TITLE_ID, "full"
        )
        .where(~old.eqNullSafe(new))
        .select(TITLE_ID, change_kind.alias("change_kind"), "new.*")
    )
    changes.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
        f"{target_dir}/changes", "overwrite"
    )
    return spark.read.schema(changes.schema).parquet(f"{target_dir}/changes")


def _collect_directors_and_cast(
    movies: DataFrame, credits: DataFrame, people: DataFrame
) -> DataFrame:
    """Collect each movie's non-null director and performer names, ordered by first credit."""
    first_credits = (
        skew_join(
            credits.where(is_director() | is_performer()), movies, TITLE_ID, "left_semi"
        )
        .groupBy(TITLE_ID, NAME_ID, is_director().alias("directs"))
        .agg(F.min("ordering").alias("ordering"))
    )

    def collect_names(condition: Column) -> Column:
        entries = F.collect_list(
            F.when(condition, F.struct("ordering", "primary_name"))
        )
        return F.sort_array(entries)["primary_name"]

    return (
        skew_join(
            first_credits, people.where(F.col("primary_name").isNotNull()), NAME_ID
        )
        .groupBy(TITLE_ID)
        .agg(
            collect_names(F.col("directs")).alias("director_names"),
            collect_names(~F.col("directs")).alias("cast_names"),
        )
    )
