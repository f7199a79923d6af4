"""Collaboration graph queries that run on the inputs in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinolake.graph import centrality, groups
from kinolake.operators.joins import distinct_keys
from kinolake.plans import movie_facts
from kinolake.sources.catalogue import Catalogue
from kinolake.sources.schemas import TITLE_ID
from kinolake.sources.scratch import materialize


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate networks of colleagues, which show who is cut off from the mainstream."""
    return groups.networks(_load_crew(spark, data_dir))


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circles of people who mostly work with each other, such as studios and local scenes."""
    return groups.communities(_load_crew(spark, data_dir))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shared movies separate each person from the makers of the most-voted movie."""
    crew = materialize(_load_crew(spark, data_dir), "crew")
    most_voted_movie = (
        distinct_keys(crew, TITLE_ID)
        .join(Catalogue(spark, data_dir).ratings(), TITLE_ID, "left")
        .orderBy(*movie_facts.order_by_votes_desc())
        .limit(1)
    )
    return centrality.separation(crew, most_voted_movie)


def people_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each person is, as input to a lifetime achievement award."""
    return centrality.influence(_load_crew(spark, data_dir))


def _load_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    catalogue = Catalogue(spark, data_dir)
    return movie_facts.crew(catalogue.credits(), catalogue.movies())
