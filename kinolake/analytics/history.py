"""Persisted rating history with point-in-time lookups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinolake.analytics.timeline import (
    deduplicate_rating_readings,
    readings_to_versions,
)
from kinolake.operators.changes import latest_per_key
from kinolake.operators.ranking import number_rows
from kinolake.plans.movie_facts import movies_in_scope, order_by_votes_desc
from kinolake.scope import Scope
from kinolake.sources.catalogue import Catalogue, with_lake_names
from kinolake.sources.schemas import STRING, TIMESTAMP, TITLE_ID, TITLE_RATINGS, schema
from kinolake.sources.scratch import materialize
from kinolake.sources.tables import Layout, ParquetTable

# Sort by observation time so that point-in-time lookups can skip files with only later data.
_READINGS_LAYOUT = Layout(
    schema(*TITLE_RATINGS, observed_at=TIMESTAMP), sort_by=("observed_at", "tconst")
)
_VERSIONS_LAYOUT = Layout(
    schema(tconst=STRING, valid_from=TIMESTAMP, valid_to=TIMESTAMP)
)


class RatingHistory:
    """Two tables under ``folder``: rating readings with vote counts, and rating validity periods."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._readings = ParquetTable(spark, f"{folder}/readings", _READINGS_LAYOUT)
        self._versions = ParquetTable(spark, f"{folder}/versions", _VERSIONS_LAYOUT)

    def store(self, updates: DataFrame) -> RatingHistory:
        """Overwrite the history from a complete feed of rating updates."""
        self._versions.replace(
            readings_to_versions(
                self._readings.replace(deduplicate_rating_readings(updates)).read()
            )
        )
        return self

    def as_of(self, as_of_time: datetime) -> DataFrame:
        """Return each title's latest reading as of ``as_of_time`` and its rating's ``valid_from``."""
        readings_to_date = self._readings.read().where(
            F.col("observed_at") <= as_of_time
        )
        is_unexpired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_time)
        active_versions = self._versions.read().where(
            (F.col("valid_from") <= as_of_time) & is_unexpired
        )
        latest_readings = latest_per_key(readings_to_date, ["tconst"], ["observed_at"])
        return latest_readings.join(active_versions, "tconst").select(
            *TITLE_RATINGS.names, "valid_from"
        )

    def standings(
        self, catalogue: Catalogue, as_of_time: datetime, scope: Scope
    ) -> DataFrame:
        """Return all movie ratings at ``as_of_time``, with ``award_place`` for movies in ``scope``.

        Movies with no reading by that time fall back to the values in the ratings dump.
        """
        metric_columns = ["imdb_avg_rating", "imdb_total_votes"]
        readings = with_lake_names(self.as_of(as_of_time)).select(
            TITLE_ID, F.struct(*metric_columns).alias("reading"), "valid_from"
        )
        effective_metrics = F.coalesce("reading", F.struct(*metric_columns))
        ratings_snapshot = materialize(
            catalogue.movies()
            .join(catalogue.ratings(), TITLE_ID, "left")
            .join(readings, TITLE_ID, "left")
            .select(
                TITLE_ID,
                *(effective_metrics[name].alias(name) for name in metric_columns),
                "valid_from",
            ),
            "ratings-as-of",
        )
        candidates = movies_in_scope(catalogue.movies(), catalogue.akas(), scope)
        ranked_candidates = number_rows(
            ratings_snapshot.join(candidates, TITLE_ID, "left_semi"),
            order_by_votes_desc(),
        )
        award_place = F.col("place").cast("int").alias("award_place")
        return ratings_snapshot.join(
            ranked_candidates.select(TITLE_ID, award_place), TITLE_ID, "left"
        )
