"""Test that each query with reference SQL matches the result of that SQL in DuckDB."""

import pytest

from kinolake.registry import all_queries, expected_sql
from tests.support import assert_matches_sql, started_ahead

QUERIES = {name: query for name, query in all_queries().items() if expected_sql(query)}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, sample_dir):
    input_dirs = {"awkward": awkward_dir, "sample": sample_dir}

    def compare_with_sql(name, inputs):
        query = QUERIES[name]
        input_dir = input_dirs[inputs]
        assert_matches_sql(
            query(spark.newSession(), input_dir), expected_sql(query), input_dir
        )

    with started_ahead(request, compare_with_sql) as futures:
        yield futures


@pytest.mark.parametrize("inputs", ["awkward", "sample"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(request, comparisons, name, inputs):
    comparisons[request.node.name].result()
