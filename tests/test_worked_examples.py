"""Test analytics queries against hand-calculated results for four synthetic movies."""

from collections import Counter
from datetime import date

import pytest

from kinolake.registry import all_queries
from tests.support import rows_of, started_ahead, utc, write_inputs

EXPECTED = {
    # The Bayesian average uses the mean rating of 7 as its prior, weighted as 1,000 votes.
    "best_rated_by_year": [
        (2021, 1, "tt2", 1000, 9.0, 8.0),
        (2021, 2, "tt1", 3000, 8.0, 7.75),
        (2018, 1, "tt3", 1000, 4.0, 5.5),
    ],
    "blended_ratings": [
        ("tt1", 2021, 4000, 7.0, 1.0),
        ("tt2", 2021, 1000, 9.0, 0.5),
        ("tt3", 2018, 1000, 4.0, 1.0),
    ],
    "return_on_budget": [
        ("tt1", 2021, 300, 100, 200, 3.0, 1),
        ("tt4", 2021, 400, 200, 200, 2.0, 1),
        ("tt2", 2021, 100, 200, -100, 0.5, 3),
    ],
    "box_office_rollup": [
        ("genre_decade", "Drama", 2020, 2, 400, 300),
        ("genre_decade", "Drama", 2010, 1, 50, 50),
        ("genre_decade", "War", 2020, 1, 300, 300),
        ("genre", "Drama", None, 3, 450, 300),
        ("genre", "War", None, 1, 300, 300),
        ("decade", None, 2020, 3, 800, 400),
        ("decade", None, 2010, 1, 50, 50),
        ("all", None, None, 4, 850, 400),
    ],
    "release_month_box_office": [(2020, 3, 2, 400, 200.0), (2020, 4, 1, 400, 400.0)],
    "studio_revenue_share": [(2021, 1, 2, 400, 0.5), (2021, 2, 1, 300, 0.375)],
    "genre_trends": [
        ("Drama", 2018, 1, 1.0, 4.0, 0.2),
        ("Drama", 2021, 2, 2 / 3, 8.5, 0.6),
        ("War", 2021, 1, 1 / 3, 8.0, 0.2),
    ],
    "person_careers": [
        ("nm1", "Ana Sol", 2, 2018, 2021, 3, 6.0, "tt1"),
        ("nm2", None, 1, 2021, 2021, 0, None, "tt4"),
    ],
    "weekly_vote_gainers": [
        (date(2022, 5, 2), 1, "tt4", 70, 70),
        (date(2022, 5, 2), 2, "tt1", 3050, 50),
        (date(2022, 5, 16), 1, "tt1", 3040, -10),
    ],
}


def movie(tconst, year, genres):
    return (tconst, "movie", "A", "A", 0, year, None, 90, genres)


def document(tconst, revenue, budget, release_date, *studio_ids, **extra_fields):
    companies = [{"id": studio_id, "name": "S"} for studio_id in studio_ids]
    box_office_fields = {
        "revenue": revenue,
        "budget": budget,
        "production_companies": companies,
    }
    return {
        "imdb_id": tconst,
        "release_date": release_date,
        **box_office_fields,
        **extra_fields,
    }


def reading(update_id, tconst, votes, day):
    return (update_id, tconst, 8.0, votes, *[utc(f"2022-05-{day} 12:00")] * 2)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dir = write_inputs(
        tmp_path_factory.mktemp("worked"),
        title_basics=[
            movie("tt1", 2021, "Drama,War"),
            movie("tt2", 2021, "Drama"),
            movie("tt3", 2018, "Drama"),
            movie("tt4", 2021, None),
        ],
        title_ratings=[("tt1", 8.0, 3000), ("tt2", 9.0, 1000), ("tt3", 4.0, 1000)],
        tmdb_raw=[
            document(
                "tt1", 300, 0, "2021-03-04", 1, 2, vote_count=1000, vote_average=4.0
            ),
            document("tt1", 0, 100, "2021-09-09", 1),
            document("tt2", 100, 200, "2021-03-30", 1),
            document("tt3", 50, 0, "2018-02-30"),
            document("tt4", 400, 200, "2021-04-01"),
        ],
        title_principals=[
            ("tt1", 1, "nm1", "actor"),
            ("tt1", 2, "nm1", "director"),
            ("tt3", 1, "nm1", "actor"),
            ("tt4", 1, "nm2", "writer"),
        ],
        name_basics=[("nm1", "Ana Sol")],
        rating_updates=[
            reading(1, "tt1", 3100, "02"),
            reading(2, "tt1", 3050, "08"),
            reading(3, "tt4", 70, "03"),
            reading(4, "tt1", 3040, "17"),
        ],
    )
    with started_ahead(
        request, lambda name: rows_of(all_queries()[name](spark, input_dir))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(request, results, name):
    assert results[request.node.name].result() == Counter(EXPECTED[name])
