"""Tests for the graph algorithms against pure Python reference implementations."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from kinolake.graph import centrality, groups, queries
from kinolake.graph.network import BipartiteGraph, degree
from kinolake.session import session_settings
from tests.support import connect, final_plan, operator_outputs, rows_of, stage_figures

CREW_SQL = """
    SELECT DISTINCT tconst, nconst FROM title_principals JOIN title_basics USING (tconst)
    WHERE titletype = 'movie' AND isadult = 0
"""


def make_crew_df(spark, edges):
    return spark.createDataFrame(
        sorted(set(edges)), "imdb_title_id string, imdb_name_id string"
    )


def group_crews_by_movie(edges):
    crews = defaultdict(set)
    for movie, person in edges:
        crews[movie].add(person)
    return crews


def reference_distances(crews, sources):
    distances, frontier, depth = {}, set(sources), 0
    while frontier:
        distances.update(dict.fromkeys(frontier, depth))
        neighbours = set().union(*[crew for crew in crews.values() if crew & frontier])
        frontier, depth = neighbours - distances.keys(), depth + 1
    return distances


def reference_components(edges):
    crews = group_crews_by_movie(edges)
    components = {}
    for _, person in edges:
        if person not in components:
            members = reference_distances(crews, [person])
            components.update(dict.fromkeys(members, (min(members), len(members))))
    return Counter((person, *component) for person, component in components.items())


def modularity(crews, community_labels):
    internal_weight, volumes = 0, Counter()
    for crew in crews.values():
        for label, size in Counter(community_labels[person] for person in crew).items():
            internal_weight += size * (size - 1)
            volumes[label] += size * (len(crew) - 1)
    total = volumes.total()
    return internal_weight / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def make_chain_edges(length):
    return [(f"m{n}", f"p{n + step}") for n in range(length) for step in (0, 1)]


def test_hot_key_edges_are_spread_across_partitions_without_reshuffle(spark):
    edges = make_chain_edges(20) + [(f"m{movie}", "star") for movie in range(600)]
    crew_df = make_crew_df(spark, edges)
    with BipartiteGraph(crew_df, links_per_shard=10) as graph:
        messages_df = graph.from_people(crew_df.groupBy("imdb_name_id").agg(degree()))
        plan_above_cache = final_plan(messages_df).split("InMemoryTableScan")[0]
        partition_counts = rows_of(
            messages_df.select("imdb_name_id", F.spark_partition_id())
        )

        assert rows_of(messages_df, *crew_df.columns) == Counter(edges)
        assert "Exchange" not in plan_above_cache
        assert (
            max(partition_counts.values()) < 600
            or spark.sparkContext.defaultParallelism == 1
        )


def test_connected_components_handle_long_chains_and_isolated_people(spark):
    edges = make_chain_edges(150) + [
        ("solo1", "alone"),
        ("solo2", "alone"),
        ("duo", "a"),
        ("duo", "b"),
    ]
    assert rows_of(groups.networks(make_crew_df(spark, edges))) == reference_components(
        edges
    )


def test_connected_components_match_reference_on_sample(spark, sample_dir):
    edges = connect(sample_dir).sql(CREW_SQL).fetchall()
    assert rows_of(
        queries.collaboration_components(spark, sample_dir)
    ) == reference_components(edges)


def test_separation_uses_shortest_path(spark):
    edges = make_chain_edges(8) + [
        ("shortcut", "p2"),
        ("shortcut", "p6"),
        ("island", "far"),
    ]
    source_df = spark.createDataFrame([("m0",)], "imdb_title_id string")
    distances = dict(
        centrality.separation(make_crew_df(spark, edges), source_df).collect()
    )
    assert distances == {
        "far": None,
        **reference_distances(group_crews_by_movie(edges), ["p0", "p1"]),
    }


def test_separation_writes_only_frontier_at_each_bfs_level(spark):
    unreachable_edges = [
        (f"far{movie}", f"extra{n}") for movie in range(40) for n in range(50)
    ]
    source_df = spark.createDataFrame([("m0",)], "imdb_title_id string")
    with operator_outputs(spark, "InsertInto") as written_row_counts:
        centrality.separation(
            make_crew_df(spark, make_chain_edges(6) + unreachable_edges), source_df
        )
    assert (
        len(unreachable_edges) < sum(written_row_counts) < 1.1 * len(unreachable_edges)
    )


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir"])
def test_separation_starts_at_most_voted_movie(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    conn = connect(data_dir)
    edges = conn.sql(CREW_SQL).fetchall()
    ratings = conn.sql("SELECT tconst, coalesce(numvotes, -1) FROM title_ratings")
    crews = group_crews_by_movie(edges)
    votes = dict(ratings.fetchall())
    distances = reference_distances(
        crews, crews[min(crews, key=lambda movie: (-votes.get(movie, -1), movie))]
    )

    expected = Counter(
        (person, distances.get(person)) for person in {person for _, person in edges}
    )
    assert rows_of(queries.degrees_of_separation(spark, data_dir)) == expected


def test_hub_vertex_does_not_merge_communities(spark):
    rng = Random(5)
    edges = [("solo", "alone")] + [
        (f"{studio}-movie{movie}", person)
        for studio in "abc"
        for movie in range(12)
        for person in ["star", *(f"{studio}{n}" for n in rng.sample(range(8), 6))]
    ]
    labels = {
        row[0]: row[1]
        for row in groups.communities(make_crew_df(spark, edges)).collect()
    }
    assert labels.pop("star") in {"a0", "b0", "c0"}
    assert labels == {
        "alone": "alone",
        **{f"{s}{n}": f"{s}0" for s in "abc" for n in range(8)},
    }


def test_community_detection_shuffles_each_edge_only_twice_per_pass(spark):
    rng = Random(7)
    edges = [
        (f"m{m}", f"p{p}") for m in range(1000) for p in rng.sample(range(1000), 20)
    ]
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        stage_figures(spark, "shuffleWriteRecords") as shuffle_row_counts,
    ):
        groups.communities(make_crew_df(spark, edges).coalesce(1), passes=1)
    # Partitioning the edges takes two more shuffles; the rest move a few rows per person or movie.
    assert 0 < sum(shuffle_row_counts) < 5.5 * len(edges)


def test_gather_sums_hot_key_messages_once_per_topic(spark):
    edges = [
        (f"m{movie}", person)
        for movie in range(90)
        for person in ("star", f"p{movie // 5}")
    ]
    crew_df = make_crew_df(spark, edges)
    movies_df = crew_df.groupBy("imdb_title_id").agg(degree())
    with BipartiteGraph(crew_df, links_per_shard=10) as graph:
        messages_df = graph.from_movies(
            movies_df.withColumn("topic", F.right("imdb_title_id", F.lit(1)))
        )
        sums_df = graph.gather(messages_df, "imdb_name_id", ["topic"], "degree")
        actual = rows_of(sums_df, "imdb_name_id", "topic", "degree")
    expected = Counter((person, movie[-1]) for movie, person in edges)
    assert actual == Counter((*key, 2 * count) for key, count in expected.items())


def test_sample_communities_have_high_modularity_and_stay_within_components(
    spark, sample_dir
):
    edges = connect(sample_dir).sql(CREW_SQL).fetchall()
    rows = queries.collaboration_communities(spark, sample_dir).collect()
    components = {person: label for person, label, _ in reference_components(edges)}
    members = group_crews_by_movie((label, person) for person, label, _ in rows)

    assert sorted(person for person, _, _ in rows) == sorted(components)
    assert all(
        (min(members[label]), len(members[label])) == (label, n) for _, label, n in rows
    )
    assert all(components[person] == components[label] for person, label, _ in rows)
    assert (
        modularity(
            group_crews_by_movie(edges), {person: label for person, label, _ in rows}
        )
        > 0.6
    )


def reference_nearest_crews(edges):
    crews = group_crews_by_movie(edges)
    expected = Counter()
    for movie, crew in crews.items():
        neighbours = sorted(
            (
                -len(crew & other_crew) / len(crew | other_crew),
                other_movie,
                len(crew & other_crew),
            )
            for other_movie, other_crew in crews.items()
            if other_movie != movie and len(crew & other_crew) >= 3
        )
        for rank, (neg_jaccard, other_movie, shared_count) in enumerate(
            neighbours[:5], start=1
        ):
            expected[movie, rank, other_movie, shared_count, -neg_jaccard] += 1
    return expected
