"""Build small test DataFrames with extra columns whose names conflict with internal ones."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONFLICTING_COLUMNS = (
    "key row root place lot score keep spans fingerprint component_id n_words n_tokens content good"
    " license folder shared vector point rank"
).split()

_LONG_TEXT = " ".join(
    random.Random(5).choices("ab cde éf 漢字 gh, Ij. k\n 🎬".split(" "), k=60_000)
)
EDGE_CASE_ROWS = [
    (10_000, None),
    (10_001, ""),
    (10_002, " \t\n\x0b\x0c\r "),
    (10_003, "One"),
    (10_004, "a row that is repeated as a whole, id and all, at more than fifty bytes"),
    (10_004, "a row that is repeated as a whole, id and all, at more than fifty bytes"),
    (10_004, "another text under the same id"),
    (
        None,
        "no id, but a row that is repeated as a whole, id and all, at more than fifty bytes",
    ),
    (None, None),
    (-7, "Ünïcödé İß \x00 nul     \x1c \x85 😀 it's  DON'T ²½"),
    (2**62, _LONG_TEXT),
]


def make_df(spark: SparkSession, rows: list[tuple], **types: pa.DataType) -> DataFrame:
    """Create a three-partition DataFrame from ``rows`` and add the conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in types
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def runs_python(result: DataFrame) -> bool:
    plan = result._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
