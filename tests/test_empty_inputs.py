"""On empty inputs, queries must return empty or zero results, or raise ``EmptyTableError``."""

import pytest

from kinolake.operators.checks import EmptyTableError
from kinolake.registry import all_queries
from tests.support import started_ahead

FIXED_ROW_COUNTS = {
    "check_non_empty": 1,
    "input_column_profile": 32,
    "lake_empty_scope_guard": 4,
    "scope_preview": 4,
    "title_exclusion_funnel": 8,
}
QUERIES_REQUIRING_ROWS = {
    "awards_from_raw_files",
    "finances_of_all_regions",
    "lake_audit",
    "lake_build",
    "lake_build_worldwide",
    "lake_daily_run",
    "lake_rebuild_other_scope",
    "movies_by_status",
    "movies_crew_names",
    "movies_finances",
    "movies_principal_crew",
    "movies_ratings",
    "movies_titles",
    "titles_of_all_regions",
}


@pytest.fixture(scope="module")
def runs(request, spark, empty_dir):
    def run_query(name):
        return (
            all_queries()[name](spark.newSession(), empty_dir).drop("run_no").collect()
        )

    with started_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_ROWS))
def test_builds_raise_empty_table_error(request, runs, name):
    with pytest.raises(EmptyTableError):
        runs[request.node.name].result()


@pytest.mark.parametrize("name", sorted(all_queries().keys() - QUERIES_REQUIRING_ROWS))
def test_other_queries_return_empty_or_zero_results(request, runs, name):
    rows = runs[request.node.name].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    assert not any(value for row in rows for value in row if not isinstance(value, str))
