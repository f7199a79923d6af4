"""Connected components and community detection on the collaboration graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.graph.network import BipartiteGraph, degree
from kinolake.operators.joins import distinct_keys, skew_join
from kinolake.sources.schemas import NAME_ID, TITLE_ID
from kinolake.sources.scratch import Scratch, materialize


def networks(crew: DataFrame) -> DataFrame:
    """Return each person's connected component as ``network_id`` and ``network_size``.

    Uses randomized contraction (Boegeholz et al., "In-database connected component analysis",
    2020). Each step maps every node to the node with the lowest hash in its neighbourhood, and
    drops movies whose people have merged into a single node. This takes a logarithmic number of
    steps over shrinking data, even for long chains.
    """
    with Scratch(crew.sparkSession, "networks") as scratch:
        crew = scratch.materialize(crew)
        edges, mappings = crew.withColumnRenamed(NAME_ID, "node"), []
        for step in count():
            priority = F.struct(F.xxhash64("node", F.lit(step)), "node")
            active_movies = (
                edges.groupBy(TITLE_ID)
                .agg(F.min(priority).alias("lowest"), F.count("*").alias("nodes"))
                .where(F.col("nodes") > 1)
            )
            active = scratch.materialize(
                skew_join(edges, active_movies.drop("nodes"), TITLE_ID)
            )
            if active.isEmpty():
                break
            mappings.append(
                active.groupBy("node").agg(F.min("lowest")["node"].alias("label"))
            )
            contracted = skew_join(active, mappings[-1], "node")
            edges = contracted.select(TITLE_ID, F.col("label").alias("node")).distinct()

        initial_labels = (
            distinct_keys(crew, NAME_ID).select(NAME_ID, NAME_ID).toDF("node", "label")
        )
        *earlier_mappings, labels = [initial_labels, *mappings]
        for mapping in reversed(earlier_mappings):
            resolved = skew_join(
                mapping, labels.toDF("label", "final"), "label", "left"
            )
            labels = resolved.select(
                "node", F.coalesce("final", "label").alias("label")
            )
        return _canonicalize_labels(labels.toDF(NAME_ID, "label"), "network")


def communities(crew: DataFrame, passes: int = 5) -> DataFrame:
    """Group frequent collaborators, returning ``community_id`` and ``community_size`` per person.

    Uses modularity-based label propagation (Barber and Clark, 2009). Each person starts with the
    label of one of their movies. In each pass, every movie proposes its most common label and each
    person adopts the proposal with the highest modularity gain. The gain penalizes large
    communities, which prevents a hub node from merging them all into one.
    """
    with Scratch(crew.sparkSession, "communities") as scratch:
        crew = scratch.materialize(crew)
        with BipartiteGraph(crew) as graph:
            labels = scratch.materialize(
                graph.from_movies(crew.groupBy(TITLE_ID).agg(degree()))
                .groupBy(NAME_ID)
                .agg(
                    F.sum(F.col("degree") - 1.0).alias("ties"),
                    F.min(F.xxhash64(TITLE_ID)).alias("label"),
                    degree(),
                )
            )
            total_weight = labels.agg(F.sum("ties")).first()[0]
            for _ in range(passes if total_weight else 0):
                labels = scratch.materialize(
                    _update_labels(graph, labels, total_weight)
                )
        return _canonicalize_labels(labels.select(NAME_ID, "label"), "community")


def _update_labels(
    graph: BipartiteGraph, labels: DataFrame, total_weight: float
) -> DataFrame:
    """Run one label propagation pass.

    ``ties`` is a person's weighted degree: each collaborator counts once per shared movie.
    """
    votes = graph.from_people(labels).withColumn("count", F.lit(1))
    proposals = (
        graph.gather(votes, TITLE_ID, ["label"], "count")
        .groupBy(TITLE_ID)
        .agg(
            _top_scoring_label("label", F.col("count")).alias("proposal"),
            F.max("count").alias("support"),
            F.sum("count").alias("degree"),
        )
    )
    volumes = labels.groupBy(F.col("label").alias("proposal")).agg(
        F.sum("ties").alias("volume")
    )
    messages = graph.from_movies(skew_join(proposals, volumes, "proposal"))
    messages = messages.withColumn("movies", F.lit(1))
    candidates = graph.gather(
        messages, NAME_ID, ["proposal", "volume"], "support", "movies"
    )
    # Exclude each person's own contribution to avoid a bias towards their current community.
    is_current = (F.col("proposal") == F.col("label")).cast("int")
    observed = F.col("support") - is_current * F.col("movies")
    expected = (
        F.col("ties") * (F.col("volume") - is_current * F.col("ties")) / total_weight
    )
    return (
        candidates.join(graph.copies(labels).hint("merge"), [NAME_ID, "shard"])
        .groupBy(NAME_ID, "ties", "degree")
        .agg(_top_scoring_label("proposal", observed - expected).alias("label"))
    )


def _top_scoring_label(label_col: str, score: Column) -> Column:
    """Aggregate to the highest-scoring label, breaking ties deterministically by label hash."""
    return F.max_by(label_col, score + F.hash(label_col) * 1e-16)


def _canonicalize_labels(labels: DataFrame, prefix: str) -> DataFrame:
    """Replace arbitrary labels with each group's minimum person id, and add the group size."""
    labels = materialize(labels, prefix)
    groups = labels.groupBy("label").agg(
        F.min(NAME_ID).alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return skew_join(labels, groups, "label").drop("label")
