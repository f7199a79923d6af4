"""Edge case tests for the analytics queries, with hand-computed expected results."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

from kinolake.analytics import queries
from kinolake.analytics.history import RatingHistory
from kinolake.analytics.serving import export_changes
from kinolake.quality.queries import link_unmatched_documents
from kinolake.sources.schemas import RATING_UPDATES
from tests.support import operator_outputs, rows_of, utc, write_inputs


def movie(tconst, title="A", year=2021):
    return (tconst, "movie", title, None, 0, year, None, 90, "Drama")


def test_backfill_uses_only_updates_received_before_7am_cutoff(spark, tmp_path):
    def make_update(update_id, votes, observed_at, received_at):
        return (update_id, "tt1", 7.0, votes, utc(observed_at), utc(received_at))

    data_dir = write_inputs(
        tmp_path,
        title_basics=[movie("tt1")],
        title_akas=[("tt1", 1, "A", "US", "en")],
        title_ratings=[("tt1", 7.0, 10)],
        rating_updates=[
            make_update(1, 20, "2022-05-02 06:00", "2022-05-02 07:00"),
            make_update(2, 30, "2022-05-04 06:00", "2022-05-04 06:59:59.999999"),
            make_update(3, 25, "2022-05-03 06:00", "2022-05-05 01:00"),
            make_update(4, 40, "2022-05-06 06:00", "9999-01-01 00:00"),
        ],
    )
    backfill_df = queries.daily_top_voted_backfill(spark, data_dir).select(
        "run_date", "votes"
    )
    assert dict(backfill_df.collect()) == {
        date(2022, 5, 2): 10,
        date(2022, 5, 4): 30,
        date(2022, 5, 5): 30,
        date(9999, 1, 1): 40,
    }


def test_history_versions_span_hours_and_reverted_rating_starts_new_version(
    spark, tmp_path
):
    def at_minute(minutes):
        return utc("2022-05-02 23:00") + timedelta(minutes=minutes)

    ratings = {0: 7.0, 10: 8.0, 20: 7.0, 70: 7.0, 200: 7.0, 210: None, 260: 6.0}
    updates = [
        (m, "tt1", rating, m, at_minute(m), at_minute(m))
        for m, rating in ratings.items()
    ]
    history_df = queries.ratings_history(
        spark, write_inputs(tmp_path, rating_updates=updates), str(tmp_path / "out")
    )
    assert sorted(rows_of(history_df.drop("tconst")).elements()) == [
        (at_minute(0), at_minute(10), 7.0, 0, 1),
        (at_minute(10), at_minute(20), 8.0, 10, 1),
        (at_minute(20), at_minute(260), 7.0, 20, 3),
        (at_minute(260), None, 6.0, 260, 1),
    ]
    assert spark.read.parquet(str(tmp_path / "out" / "ratings_history")).count() == 4


def test_partnerships_handle_movie_with_thousands_of_directors_and_actors(
    spark, tmp_path
):
    large_crew = [
        ("tt1", n, f"nm{n}", "director" if n % 2 else "actor") for n in range(100_000)
    ]
    data_dir = write_inputs(
        tmp_path,
        title_basics=[movie("tt1", year=2001), movie("tt2", year=2005)],
        title_ratings=[("tt1", 6.0, 10), ("tt2", 9.0, 10)],
        title_principals=[
            *large_crew,
            ("tt2", 1, "nm1", "director"),
            ("tt2", 2, "nm2", "actress"),
        ],
    )
    partnerships_df = queries.director_actor_partnerships(spark, data_dir)
    assert partnerships_df.collect() == [("nm1", "nm2", 2, 2001, 2005, 7.5)]


def test_partnerships_avoid_join_explosion_with_many_directors(spark, tmp_path):
    size, movies = 300, ["tt1", "tt2"]
    people = [(f"nm{n}", "director", movies) for n in range(size)] + [
        ("nm0", "actor", movies)
    ]
    people += [(f"{m}-{n}", "actor", [m, f"{m}0"]) for m in movies for n in range(size)]
    credits = [
        (m, n, name, role)
        for n, (name, role, movie_ids) in enumerate(people)
        for m in movie_ids
    ]
    titles = [movie(tconst) for tconst in ("tt1", "tt2", "tt10", "tt20")]
    data_dir = write_inputs(tmp_path, title_basics=titles, title_principals=credits)
    with operator_outputs(spark, "Join") as join_row_counts:
        actual = rows_of(queries.director_actor_partnerships(spark, data_dir))
    assert actual == {(f"nm{n}", "nm0", 2, 2021, 2021, None): 1 for n in range(1, size)}
    assert 0 < max(join_row_counts) <= len(credits)


def test_partnerships_avoid_join_explosion_with_distinct_filmographies(spark, tmp_path):
    size, large_movies = 200, ["tt1", "tt2"]
    people = [
        (f"nm{n}", "director", [*large_movies, f"tt1-{n}", f"tt2-{n}"])
        for n in range(size)
    ]
    people += [
        (f"{m}-star{n}", "actor", [m, f"{m}-{n}"])
        for m in large_movies
        for n in range(size)
    ]
    people += [("regular", "actress", large_movies)]
    credits = [
        (m, n, name, role)
        for n, (name, role, movie_ids) in enumerate(people)
        for m in movie_ids
    ]
    titles = [movie(tconst) for tconst in {credit[0] for credit in credits}]
    data_dir = write_inputs(tmp_path, title_basics=titles, title_principals=credits)
    with operator_outputs(spark, "Join") as join_row_counts:
        actual = rows_of(queries.director_actor_partnerships(spark, data_dir))
    assert actual == {
        (f"nm{n}", performer, 2, 2021, 2021, None): 1
        for n in range(size)
        for performer in (f"tt1-star{n}", f"tt2-star{n}", "regular")
    }
    assert 0 < max(join_row_counts) <= 2 * len(credits)


def test_partnerships_match_brute_force_across_crew_sizes(spark, tmp_path):
    rng = random.Random(3)
    people = [f"nm{n}" for n in range(150)]
    sizes = [60, 50, 40, 30, 20, 10] + [rng.randint(1, 5) for _ in range(60)]
    crews = {
        f"tt{n}": [rng.sample(people, size) for _ in (0, 1)]
        for n, size in enumerate(sizes)
    }
    credits = [
        (tconst, 1000 * role_index + n, name, role)
        for tconst, crew in crews.items()
        for role_index, role in enumerate(("director", "actor"))
        for n, name in enumerate(crew[role_index])
    ]
    data_dir = write_inputs(
        tmp_path, title_basics=list(map(movie, crews)), title_principals=credits
    )
    pair_counts = Counter(pair for crew in crews.values() for pair in product(*crew))
    expected = {
        (a, b, count): 1
        for (a, b), count in pair_counts.items()
        if count > 1 and a != b
    }
    partnerships_df = queries.director_actor_partnerships(spark, data_dir)
    assert (
        rows_of(partnerships_df, "director_id", "performer_id", "movie_count")
        == expected
    )


def test_stored_history_supports_point_in_time_queries_without_feed(spark, tmp_path):
    hours = [utc(f"2022-05-02 0{hour}:00") for hour in range(5)]
    observations = [(7.0, 10), (7.0, None), (None, 99), (6.0, 30)]
    updates = [
        (n, "tt1", *pair, hours[n + 1], hours[4]) for n, pair in enumerate(observations)
    ]
    RatingHistory(spark, str(tmp_path)).store(
        spark.createDataFrame(updates, RATING_UPDATES)
    )
    snapshots = [
        list(rows_of(RatingHistory(spark, str(tmp_path)).as_of(hour))) for hour in hours
    ]
    assert snapshots == [
        [],
        [("tt1", 7.0, 10, hours[1])],
        [("tt1", 7.0, None, hours[1])],
        [("tt1", 7.0, None, hours[1])],
        [("tt1", 6.0, 30, hours[4])],
    ]


def test_interrupted_export_loses_no_changes(spark, tmp_path):
    def run_export(*rows):
        records_df = spark.createDataFrame(
            list(rows), "imdb_title_id string, names array<string>"
        )
        return set(rows_of(export_changes(records_df, str(tmp_path))))

    assert len(run_export(("tt1", ["a", "b"]), ("tt2", None), ("tt3", []))) == 3
    current = [("tt1", ["b", "a"]), ("tt2", None), ("tt4", None)]
    changes = {
        ("tt1", "update", ("b", "a")),
        ("tt3", "delete", None),
        ("tt4", "insert", None),
    }
    assert run_export(*current) == changes
    (tmp_path / "000000002" / "changes" / "_SUCCESS").unlink()
    assert run_export(*current) == changes
    assert run_export(*current) == set()


def test_links_short_and_long_titles_within_edit_distance_one(spark, tmp_path):
    titles = {"tt1": "xyz", "tt2": "abcdefghijklmnopqrstuvwxyz01234\U0001f3ac"}
    matches = [
        (tconst, title[:pos] + inserted + title[pos + num_removed :])
        for tconst, title in titles.items()
        for inserted, num_removed in (("\u591c", 1), ("\u591c", 0), ("", 1))
        for pos in range(len(title) + 1 - num_removed)
    ]
    non_matches = [(None, "yxz"), (None, "x"), (None, titles["tt2"][2:])]
    documents = [
        {"id": doc_id, "title": title, "release_date": "2020"}
        for doc_id, (_, title) in enumerate(matches + non_matches)
    ]
    data_dir = write_inputs(
        tmp_path,
        title_basics=[movie(*item) for item in titles.items()],
        tmdb_raw=documents,
    )
    assert set(rows_of(link_unmatched_documents(spark, data_dir))) == {
        (doc_id, tconst, 1, 1) for doc_id, (tconst, _) in enumerate(matches)
    }


def test_unmatched_title_patterns_are_not_broadcast(spark, tmp_path):
    titles = {number: f"the long voyage number {number:03d}" for number in range(200)}
    data_dir = write_inputs(
        tmp_path,
        title_basics=[movie(f"tt{number}", title) for number, title in titles.items()],
        tmdb_raw=[
            {"id": n, "title": title, "release_date": "2021"}
            for n, title in titles.items()
        ],
    )
    with operator_outputs(spark, "BroadcastExchange") as broadcast_row_counts:
        links = set(rows_of(link_unmatched_documents(spark, data_dir)))
    assert links == {(number, f"tt{number}", 0, 0) for number in titles}
    assert sum(broadcast_row_counts) <= len(titles)
