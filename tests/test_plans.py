"""Test physical plan properties that determine whether a job scales to large datasets."""

import re

import pytest

from kinolake import AWARD_SCOPE
from kinolake.analytics import queries as analytics
from kinolake.plans import queries
from kinolake.plans.direct import finance_fact
from kinolake.quality import queries as quality
from kinolake.sources.catalogue import Catalogue


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_scans_push_down_scope_filters_and_prune_columns(spark, sample_dir, explain):
    plan = explain(finance_fact(Catalogue(spark, sample_dir), AWARD_SCOPE))
    for operands in (
        "titletype,movie",
        "isadult,0",
        "startyear,2021",
        "region,US",
        "language,en",
    ):
        assert f"EqualTo({operands})" in plan
    columns = {
        re.sub(r":\w+", "", schema)
        for schema in re.findall(r"Schema: struct<(.*)>", plan)
    }
    assert columns == {
        "tconst,titletype,isadult,startyear",
        "titleid,title,region,language",
        "imdb_id,revenue,budget",
    }


def test_revenue_filter_is_pushed_down_to_document_scan(spark, sample_dir, explain):
    assert "IsNotNull(revenue)" in explain(
        queries.filter_known_revenue(spark, sample_dir)
    )


def test_worldwide_fact_shuffles_titles_twice_and_other_inputs_together(
    spark, sample_dir, explain
):
    plan = explain(queries.movies_ratings_worldwide(spark, sample_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        len(shuffle_inputs) <= 6
        and sum("title#" in columns for columns in shuffle_inputs) == 2
    )
    assert "Subquery" not in plan


def test_non_empty_check_stops_at_first_row(spark, sample_dir, explain):
    plan = explain(queries.check_non_empty(spark, sample_dir))
    assert "LocalLimit" in plan and plan.count("HashAggregate (") == 2


@pytest.mark.parametrize(
    "query", [queries.movies_ratings_worldwide, queries.join_sort_merge]
)
def test_worldwide_facts_use_sort_merge_join_without_broadcast(
    spark, sample_dir, explain, query
):
    plan = explain(query(spark, sample_dir))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "query",
    [
        queries.semi_join_people,
        queries.join_movies_akas_tmdb,
        analytics.best_rated_by_year,
        analytics.genre_trends,
        analytics.recurring_characters,
        quality.scope_preview,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample_dir, explain, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", explain(query(spark, sample_dir))
    )


def test_source_coverage_plan_has_no_joins(spark, sample_dir, explain):
    assert "Join" not in explain(quality.source_coverage_by_year(spark, sample_dir))


def test_full_report_sorts_by_votes_descending_with_nulls_last(spark, awkward_dir):
    votes = [
        row.imdb_total_votes
        for row in queries.sort_descending(spark, awkward_dir).collect()
    ]
    sorted_votes = sorted((count for count in votes if count is not None), reverse=True)
    assert None in votes and votes[: len(sorted_votes)] == sorted_votes
