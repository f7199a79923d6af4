"""Tests for small file compaction, including recovery from interrupted jobs."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from kinolake import cli
from kinolake.sources.compaction import compact, file_counts
from kinolake.sources.schemas import BIGINT, STRING, schema
from kinolake.sources.tables import Layout, ParquetTable
from tests.support import file_mtimes, rows_of

COLUMNS = schema(day=STRING, value=BIGINT)


def make_fragmented_table(
    spark, path, layout=Layout(COLUMNS, ("day",)), size=60
) -> ParquetTable:
    """Create a table with duplicate rows, six files per partition and one single-file partition."""
    table = ParquetTable(spark, str(path / "table"), layout)
    df = spark.range(size, numPartitions=6)
    df = df.selectExpr(
        "if(id % 2 = 0, '007', NULL) AS day", "xxhash64(id div 3) AS value"
    )
    table.save(df, "error")
    return table.append(spark.createDataFrame([("tidy", 1)], COLUMNS))


def test_merges_small_files_and_skips_compacted_partitions(spark, tmp_path):
    table = make_fragmented_table(spark, tmp_path)
    rows = rows_of(table.read())
    partition_mtimes = file_mtimes(Path(table.path, "day=tidy"))
    cli.execute(spark, cli.parse_arguments(["compact", table.path]))
    assert rows_of(table.read()) == rows
    assert set(rows_of(file_counts(table), "day", "files")) == {
        ("007", 1),
        (None, 1),
        ("tidy", 1),
    }
    assert file_mtimes(Path(table.path, "day=tidy")) == partition_mtimes

    mtimes_before = file_mtimes(tmp_path)
    compact(table)
    assert file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    "layout",
    [Layout(COLUMNS, ("day",)), Layout(COLUMNS), Layout(COLUMNS, sort_by=("value",))],
)
def test_compacts_large_partitions_to_near_target_file_size(spark, tmp_path, layout):
    table = make_fragmented_table(spark, tmp_path, layout, size=60_000)
    rows = rows_of(table.read())
    target_bytes = int(
        max(size for (size,) in rows_of(file_counts(table), "bytes")) / 2.2
    )
    compact(table, target_bytes)
    assert rows_of(table.read()) == rows
    assert max(rows_of(file_counts(table), "files")) == (2,)

    mtimes_before = file_mtimes(tmp_path)
    compact(table, target_bytes)
    assert file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("moment", ["before", "during", "after"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, moment
):
    table = make_fragmented_table(spark, tmp_path)
    original_save = ParquetTable.save
    rows = rows_of(table.read())

    def interrupted_save(self, df, *args, **kwargs):
        if moment != "before":
            original_save(
                self, df.limit(3) if moment == "during" else df, *args, **kwargs
            )
        raise ConnectionError("the cluster went away")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetTable, "save", interrupted_save)
        compact(table)
    appended_df = spark.createDataFrame([("007", 5)], COLUMNS)
    compact(table.append(appended_df))
    assert rows_of(table.read()) == rows + rows_of(appended_df)
    assert set(rows_of(file_counts(table), "files")) == {(1,)}


def test_restores_table_deleted_by_failed_overwrite(spark, tmp_path):
    table = make_fragmented_table(spark, tmp_path, Layout(COLUMNS))
    rows = rows_of(table.read())
    original_save = ParquetTable.save

    def failing_save(self, df, *args, **kwargs):
        original_save(
            self, df.where("isnull(raise_error('executor lost')) OR rand() < 0"), *args
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(ParquetTable, "save", failing_save)
        compact(table)
    cli.execute(spark, cli.parse_arguments(["compact", table.path]))
    assert rows_of(table.read()) == rows
