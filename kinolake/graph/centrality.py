"""Distance and centrality measures for people in the collaboration graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.graph.network import BipartiteGraph, degree
from kinolake.operators.joins import semi_join, skew_join, union_all
from kinolake.sources.schemas import NAME_ID, TITLE_ID
from kinolake.sources.scratch import Scratch, materialize


def separation(crew: DataFrame, source_movies: DataFrame) -> DataFrame:
    """Compute each person's shortest-path distance to the crew of ``source_movies``.

    ``degrees`` counts the shared movies on the path and is null for unreachable people. The search
    is breadth-first with no depth limit. Edges are partitioned once, and each level shuffles and
    writes only the people it reaches.
    """
    movie_cols = [TITLE_ID, F.col(f"{TITLE_ID}_degree").alias("degree")]
    person_cols = [NAME_ID, F.col(f"{NAME_ID}_degree").alias("degree")]
    with Scratch(crew.sparkSession, "separation") as scratch:
        edges = crew
        for key in (TITLE_ID, NAME_ID):
            edges = skew_join(
                edges, crew.groupBy(key).agg(degree().alias(f"{key}_degree")), key
            )
        edges = scratch.materialize(edges)
        source_people = (
            semi_join(edges, source_movies, TITLE_ID).select(*person_cols).distinct()
        )
        levels = [scratch.materialize(source_people)]
        with BipartiteGraph(edges) as graph:
            while not levels[-1].isEmpty():
                movies = graph.from_people(levels[-1]).select(*movie_cols).distinct()
                neighbours = graph.from_movies(movies).select(*person_cols).distinct()
                # An already visited neighbour can only be in the current or previous level.
                visited = union_all(levels[-2:])
                levels.append(
                    scratch.materialize(neighbours.join(visited, NAME_ID, "left_anti"))
                )

        reached = (
            level.withColumn("degrees", F.lit(depth))
            for depth, level in enumerate(levels)
        )
        by_person = union_all([edges.select(NAME_ID), *reached]).groupBy(NAME_ID)
        return materialize(by_person.agg(F.min("degrees").alias("degrees")), "degrees")


def influence(crew: DataFrame, passes: int = 10, damping: float = 0.85) -> DataFrame:
    """Run bipartite PageRank and return each person's ``movie_count`` and ``influence``.

    A person's score is split among their movies, and a movie's total among its people. The scores
    start at 1 and always sum to the number of people.
    """
    with Scratch(crew.sparkSession, "influence") as scratch:
        crew = scratch.materialize(crew)
        scores = crew.groupBy(NAME_ID).agg(degree(), F.lit(1.0).alias("influence"))
        contrib = F.avg(F.col("influence") / F.col("degree")).alias("payout")
        score = (1 - damping + damping * F.sum("payout")).alias("influence")
        with BipartiteGraph(crew) as graph:
            for _ in range(passes):
                scores = scratch.materialize(scores)
                contribs = (
                    graph.from_people(scores).groupBy(TITLE_ID).agg(degree(), contrib)
                )
                scores = (
                    graph.from_movies(contribs).groupBy(NAME_ID).agg(degree(), score)
                )
            return materialize(
                scores.withColumnRenamed("degree", "movie_count"), "influence"
            )
