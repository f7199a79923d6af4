"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from kinolake.analytics import estimates, queries
from kinolake.sources.catalogue import Catalogue
from tests.support import connect

MOVIES = "(FROM title_basics WHERE titletype = 'movie' AND isadult = 0)"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_people_by_region_year_is_within_tolerance(spark, folder):
    exact = connect(folder).sql(f"""
        SELECT region, startyear, count(DISTINCT nconst)
        FROM {MOVIES} JOIN title_principals USING (tconst) JOIN title_akas ON titleid = tconst
        WHERE region IS NOT NULL AND startyear IS NOT NULL
        GROUP BY region, ROLLUP (startyear)
    """)
    expected = {(region, year): count for region, year, count in exact.fetchall()}
    rows = queries.approx_people_by_region_year(spark, folder).collect()
    assert len(rows) == len(expected)
    for region, year, estimate in rows:
        assert estimate == pytest.approx(expected[region, year], rel=0.05, abs=2)


def test_approx_vote_quantiles_are_within_rank_error_bound(spark, folder):
    exact = connect(folder).sql(f"""
        SELECT genre, list(numvotes ORDER BY numvotes)
        FROM (SELECT *, unnest(list_distinct(string_split(genres, ','))) AS genre FROM {MOVIES})
        JOIN title_ratings USING (tconst)
        WHERE genre <> '' AND numvotes IS NOT NULL
        GROUP BY genre
    """)
    votes = dict(exact.fetchall())
    rows = queries.approx_vote_quantiles(spark, folder).collect()
    assert {row.genre: row.movie_count for row in rows} == {
        g: len(v) for g, v in votes.items()
    }
    for genre, count, *quantile_values in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), quantile_values):
            ranks = range(
                bisect_left(votes[genre], value), bisect_right(votes[genre], value)
            )
            assert (
                min(abs(rank + 1 - quantile * count) for rank in ranks)
                <= 0.002 * count + 1
            )


@pytest.mark.parametrize("one_in", [500, 5000])
def test_most_credited_finds_heavy_hitters_within_error_bound(spark, folder, one_in):
    exact = connect(folder).sql("""
        SELECT nconst, primaryname, count(*)
        FROM title_principals LEFT JOIN name_basics USING (nconst) GROUP BY ALL
    """)
    expected = {(person, name): count for person, name, count in exact.fetchall()}
    threshold = sum(expected.values()) / one_in
    catalogue = Catalogue(spark, folder)
    rows = estimates.most_credited(
        catalogue.credits(), catalogue.people(), one_in
    ).collect()
    actual = {(person, name): estimate for person, name, estimate in rows}

    assert {
        person for person, count in expected.items() if count >= threshold
    } <= actual.keys()
    for person, estimate in actual.items():
        assert (
            expected[person] >= threshold / 2
            and abs(estimate - expected[person]) <= threshold / 2
        )
