"""Helpers for writing small test inputs and comparing results."""

from __future__ import annotations

import gzip
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from kinolake.sources.schemas import INPUT_SCHEMAS

_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "array<string>": "VARCHAR[]",
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_rows(path: Path, name: str, rows: list) -> None:
    """Write an input table's rows (dicts or tuples) to a Parquet file. Missing values are null."""
    schema = INPUT_SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_gzip(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return str(path)


def write_inputs(folder: Path, **tables: list) -> str:
    """Write every input table with its declared schema. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return conn


def rows_of(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, converting lists to tuples and timestamps to UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match a DuckDB query, in any order and within float tolerance."""
    expected = connect(data_dir).sql(sql)
    actual_types = {name: _SQL_TYPES[dtype] for name, dtype in df.dtypes}
    assert actual_types == dict(zip(expected.columns, map(str, expected.types)))

    actual_rows = sorted(rows_of(df, *expected.columns).elements(), key=_sort_key)
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected.fetchall()),
        key=_sort_key,
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_close, row, expected_row)), f"{row} instead of {expected_row}"


@contextmanager
def started_ahead(request, check: Callable) -> Iterator[dict[str, Future]]:
    """Run ``check`` concurrently on the parameters of each selected test that uses the fixture.

    Small Spark jobs spend most of their time waiting on stages, so running several at once speeds
    up the suite considerably. Yields futures keyed by test name; each test waits only for its own.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {test.name: pool.submit(check, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)


def final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def operator_outputs(spark, operators: str) -> Iterator[list[int]]:
    """Capture output row counts of plan nodes run in the block whose names match ``operators``."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_ids() -> list[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return [
            execution.executionId()
            for execution in _items(status_store.executionsList())
        ]

    previous_ids = set(get_execution_ids())
    row_counts = []
    yield row_counts
    for execution_id in set(get_execution_ids()) - previous_ids:
        values = {
            pair._1(): pair._2()
            for pair in _items(status_store.executionMetrics(execution_id))
        }
        for node in _items(status_store.planGraph(execution_id).allNodes()):
            for metric in (
                _items(node.metrics()) if re.search(operators, node.name()) else ()
            ):
                if metric.name() == "number of output rows":
                    row_counts.append(
                        int(values.get(metric.accumulatorId(), "0").replace(",", ""))
                    )


@contextmanager
def stage_figures(spark, figure: str) -> Iterator[list[int]]:
    """Capture a metric, such as ``shuffleWriteBytes``, for each stage run in the block."""
    sc, metric_values = spark.sparkContext, []
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()

    def get_job_ids() -> set[int]:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    previous_ids = get_job_ids()
    yield metric_values
    stages = {
        stage
        for job in get_job_ids() - previous_ids
        for stage in tracker.getJobInfo(job).stageIds
    }
    # In a long session, Spark evicts skipped stages from the status store immediately.
    retained_stages = filter(tracker.getStageInfo, stages)
    metric_values += [
        getattr(status_store.lastStageAttempt(stage), figure)()
        for stage in retained_stages
    ]


def file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, to detect rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _items(jvm_collection) -> Iterator:
    iterator = jvm_collection.iterator()
    while iterator.hasNext():
        yield iterator.next()


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (value is None, value if isinstance(value, float) else 0) for value in row
    ]


def _close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
