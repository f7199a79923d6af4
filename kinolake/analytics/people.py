"""Career, partnership and role analytics. Duplicate credits on a movie are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.functions.json import parse_string_array
from kinolake.operators.joins import distinct_keys, semi_join, skew_join, union_all
from kinolake.plans.movie_facts import is_director, is_performer
from kinolake.sources.schemas import NAME_ID, TITLE_ID
from kinolake.sources.scratch import materialize


def summarize_careers(
    movies: DataFrame, ratings: DataFrame, credits: DataFrame, people: DataFrame
) -> DataFrame:
    """Summarize each person's active year range, longest gap, mean rating and most-voted movie."""
    votes = F.col("imdb_total_votes")
    filmography = (
        skew_join(credits, movies.join(ratings, TITLE_ID, "left"), TITLE_ID)
        .select(NAME_ID, TITLE_ID, "start_year", "imdb_avg_rating", votes)
        .distinct()
    )
    votes_sort_key = F.struct(votes.isNull(), -votes.cast("bigint"), TITLE_ID)
    summary = filmography.groupBy(NAME_ID).agg(
        *_count_and_year_range_aggs(),
        # The set of distinct years stays small regardless of how many credits a person has.
        _longest_gap(F.sort_array(F.collect_set("start_year"))).alias("longest_break"),
        F.avg("imdb_avg_rating").alias("mean_rating"),
        F.min(votes_sort_key)[TITLE_ID].alias("top_title_id"),
    )
    return summary.join(people, NAME_ID, "left").select(
        NAME_ID, "primary_name", *summary.columns[1:]
    )


def find_partnerships(
    movies: DataFrame, ratings: DataFrame, credits: DataFrame
) -> DataFrame:
    """Find director-performer pairs who share at least two movies, with those movies' mean rating.

    People with a single movie cannot qualify and are filtered out. Those with the same role on
    exactly the same movies are grouped, and only one representative per group is used to generate
    pairs. Only pairs of groups that share at least two movies are expanded to their members.
    """
    roles = materialize(
        skew_join(credits.where(is_director() | is_performer()), movies, TITLE_ID)
        .select(TITLE_ID, NAME_ID, is_director().alias("directs"))
        .distinct(),
        "roles",
    )
    groups = materialize(_group_by_filmography(roles), "teams")
    representatives = groups.where(F.col(NAME_ID) == F.col("leader"))
    representative_roles = semi_join(roles, representatives, [NAME_ID, "directs"])
    pairs = _find_repeated_pairs(
        materialize(representative_roles, "leading-roles"), movies, ratings
    )
    for id_column, directs in (("director_id", True), ("performer_id", False)):
        members = groups.where(F.col("directs") == directs).withColumnRenamed(
            "leader", id_column
        )
        expanded_pairs = skew_join(pairs, members, id_column).withColumn(
            id_column, F.col(NAME_ID)
        )
        pairs = expanded_pairs.select(*pairs.columns)
    return pairs.where(F.col("director_id") != F.col("performer_id"))


def _group_by_filmography(roles: DataFrame) -> DataFrame:
    """Group people with multiple movies in a role by identical filmography.

    The ``leader`` column holds the group's representative, the member with the smallest ID.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), TITLE_ID)) for seed in (1, 2)]
    fingerprint = F.struct(F.count("*").alias("count"), *hashes).alias("movies")
    multi_movie_people = (
        roles.groupBy(NAME_ID, "directs").agg(fingerprint).where("movies.count > 1")
    )
    representatives = multi_movie_people.groupBy("directs", "movies").agg(
        F.min(NAME_ID).alias("leader")
    )
    return skew_join(multi_movie_people, representatives, ["directs", "movies"]).drop(
        "movies"
    )


def _find_repeated_pairs(
    roles: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return director-performer pairs that share at least two movies."""
    return (
        skew_join(
            _find_shared_movies(roles), movies.join(ratings, TITLE_ID, "left"), TITLE_ID
        )
        .groupBy("director_id", "performer_id")
        .agg(
            *_count_and_year_range_aggs(), F.avg("imdb_avg_rating").alias("mean_rating")
        )
        .where(F.col("movie_count") > 1)
    )


def _find_shared_movies(roles: DataFrame) -> DataFrame:
    """Return (movie, director, performer) rows, complete for pairs sharing at least two movies.

    Two high-fanout roles on a movie are not joined directly. The pair becomes a candidate if it is
    joined directly on another movie, or shares two movies on which both roles are high-fanout.
    Shared high-fanout movies are then looked up for candidate pairs only.
    """
    roles, is_high_fanout = materialize(
        _flag_high_fanout_roles(roles), "crowded-roles"
    ), F.col("crowded")

    def select_directors(condition: Column) -> DataFrame:
        return roles.where(F.col("directs") & condition).select(
            TITLE_ID, _name_id_as("director_id")
        )

    def select_performers(condition: Column) -> DataFrame:
        return roles.where(~F.col("directs") & condition).select(
            TITLE_ID, _name_id_as("performer_id")
        )

    direct_matches = union_all(
        [
            skew_join(
                select_directors(~is_high_fanout),
                select_performers(F.lit(True)),
                TITLE_ID,
            ),
            skew_join(
                select_directors(is_high_fanout),
                select_performers(~is_high_fanout),
                TITLE_ID,
            ),
        ]
    )
    movie_pair_matches = skew_join(
        _build_movie_pairs(select_directors(is_high_fanout), "director_id"),
        _build_movie_pairs(select_performers(is_high_fanout), "performer_id"),
        [TITLE_ID, "second"],
    )
    candidate_matches = union_all(
        [
            semi_join(
                direct_matches, select_performers(is_high_fanout), "performer_id"
            ),
            movie_pair_matches,
        ]
    )
    candidate_pairs = distinct_keys(candidate_matches, ["director_id", "performer_id"])
    candidate_movies = skew_join(
        candidate_pairs, select_directors(is_high_fanout), "director_id"
    )
    high_fanout_matches = semi_join(
        candidate_movies, select_performers(is_high_fanout), [TITLE_ID, "performer_id"]
    )
    return union_all([direct_matches, high_fanout_matches])


def _flag_high_fanout_roles(roles: DataFrame) -> DataFrame:
    """Flag a role as ``crowded`` if its partner count exceeds the person's movie count squared."""
    movie_counts = roles.groupBy(NAME_ID, "directs").agg(F.count("*").alias("movies"))
    opposite_role = (~F.col("directs")).alias("directs")
    partner_counts = roles.groupBy(TITLE_ID, opposite_role).agg(
        F.count("*").alias("partners")
    )
    roles_with_counts = skew_join(
        skew_join(roles, movie_counts, [NAME_ID, "directs"]),
        partner_counts,
        [TITLE_ID, "directs"],
    )
    return roles_with_counts.select(
        *roles.columns, (F.col("partners") > F.col("movies") ** 2).alias("crowded")
    )


def _build_movie_pairs(roles: DataFrame, person_key: str) -> DataFrame:
    pairs = skew_join(roles, roles.withColumnRenamed(TITLE_ID, "second"), person_key)
    return pairs.where(F.col(TITLE_ID) < F.col("second"))


def _name_id_as(alias: str) -> Column:
    return F.col(NAME_ID).alias(alias)


def find_recurring_roles(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Find performers credited with the same character name in multiple movies."""
    roles = (
        skew_join(
            credits.where(is_performer() & F.col("characters").isNotNull()),
            movies,
            TITLE_ID,
        )
        .withColumn("character_name", F.explode_outer(parse_string_array("characters")))
        .where(F.col("character_name") != "")
        .select(NAME_ID, "character_name", TITLE_ID, "start_year")
        .distinct()
    )
    role_stats = roles.groupBy(NAME_ID, "character_name").agg(
        *_count_and_year_range_aggs()
    )
    return role_stats.where(F.col("movie_count") > 1)


def resolve_known_for(
    people: DataFrame, titles: DataFrame, credits: DataFrame
) -> DataFrame:
    """Explode known-for lists and flag whether each entry has a matching title and credit."""
    exploded_titles = F.posexplode(F.split("known_for_titles", ",")).alias(
        "index", TITLE_ID
    )
    credit_flags = credits.groupBy(NAME_ID, TITLE_ID).agg(F.lit(True).alias("credited"))
    known_for = (
        people.select(NAME_ID, exploded_titles)
        .where(F.col(TITLE_ID) != "")
        .groupBy(NAME_ID, TITLE_ID)
        .agg((F.min("index") + 1).alias("list_place"))
        .join(credit_flags, [NAME_ID, TITLE_ID], "left")
    )
    detail_columns = ("primary_title", "title_type")
    return (
        skew_join(known_for, titles.withColumn("listed", F.lit(True)), TITLE_ID, "left")
        .select(NAME_ID, TITLE_ID, "list_place", "listed", *detail_columns, "credited")
        .fillna(False)
    )


def _count_and_year_range_aggs() -> list[Column]:
    return [
        F.count("*").alias("movie_count"),
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
    ]


def _longest_gap(sorted_values: Column) -> Column:
    """Return the largest gap in an ascending array: 0 for a single value, null if empty."""
    initial_state = F.lit(None).cast("struct<previous: int, gap: int>")

    def update_max_gap(state: Column, value: Column) -> Column:
        max_gap = F.greatest(state["gap"], value - state["previous"], F.lit(0))
        return F.struct(value.alias("previous"), max_gap.alias("gap"))

    return F.aggregate(sorted_values, initial_state, update_max_gap)["gap"]
