"""Health metrics for the rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.functions.dates import HOUR, to_micros, to_utc_date
from kinolake.ingest.ratings import is_late
from kinolake.sources.schemas import TITLE_ID


def feed_health(updates: DataFrame, titles: DataFrame) -> DataFrame:
    """Count total, duplicate, late, incomplete and unknown-title updates per UTC arrival date.

    Only ``redeliveries`` counts duplicates; all other metrics use deduplicated updates.
    """
    delay_micros = F.unix_micros("received_at") - F.unix_micros("observed_at")
    is_incomplete = (
        F.col("imdb_avg_rating").isNull() | F.col("imdb_total_votes").isNull()
    )
    title_metrics = (
        updates.groupBy(*updates.columns)
        .count()
        .groupBy(to_utc_date("received_at").alias("received_date"), TITLE_ID)
        .agg(
            F.count("*").alias("updates"),
            F.sum(F.col("count") - 1).alias("redeliveries"),
            F.count_if(is_late()).alias("late"),
            F.count_if(is_incomplete).alias("incomplete"),
            F.max(delay_micros).alias("delay"),
        )
    )
    count_cols = ("updates", "redeliveries", "late", "incomplete")
    known_titles = titles.select(TITLE_ID, F.lit(True).alias("known"))
    return (
        title_metrics.join(known_titles, TITLE_ID, "left")
        .groupBy("received_date")
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            F.sum(F.when(F.col("known"), 0).otherwise(F.col("updates"))).alias(
                "of_unknown_titles"
            ),
            (F.max("delay") / to_micros(HOUR)).alias("longest_delay_hours"),
        )
    )
