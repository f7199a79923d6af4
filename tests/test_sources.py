"""Tests for readers, tables and scratch space. All data, valid or malformed, is synthetic."""

import json
from itertools import product

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kinolake.session import run_concurrently, session_settings, size_shuffles
from kinolake.sources import documents, dumps, files, scratch
from kinolake.sources.catalogue import DUMPS, Catalogue
from kinolake.sources.schemas import INPUT_SCHEMAS, INT, STRING, TITLE_RATINGS, schema
from kinolake.sources.tables import Layout, ParquetTable
from kinolake.sources.versioned import VersionedTable
from tests.support import file_mtimes, rows_of, write_gzip

JOB_FAILURE = (PySparkException, Py4JJavaError)
PAIR_SCHEMA = schema(key=STRING, value=INT)


def make_pairs_df(spark, *rows):
    return spark.createDataFrame(list(rows), PAIR_SCHEMA)


def test_dump_columns_are_matched_by_header_name(spark, tmp_path):
    path = write_gzip(
        tmp_path / "ratings.tsv.gz",
        "numVotes\tsource\ttconst\taverageRating",
        "12\tweb\ttt1\t7.5",
        "many\tweb\ttt2\t\\N",
    )
    df = dumps.read_dump(spark, path, TITLE_RATINGS)
    assert df.schema == TITLE_RATINGS
    assert set(rows_of(df)) == {("tt1", 7.5, 12), ("tt2", None, None)}


@pytest.mark.parametrize("rows", [1, 18_000])
def test_blank_lines_are_skipped_at_any_file_size(spark, tmp_path, rows):
    filler = [f"{'x' * 1000}\t0"] * rows
    lines = [
        "",
        "Key\tvalue",
        '"Open\t1',
        "  ",
        "",
        "short",
        "a\t2\textra",
        *filler,
        "\t",
    ]
    (tmp_path / "a.tsv").write_text("\n".join(lines))
    df = dumps.read_dump(spark, str(tmp_path / "a.tsv"), PAIR_SCHEMA)
    assert rows_of(df.select(F.left("key", F.lit(5)), "value")) == {
        ('"Open', 1): 1,
        ("short", None): 1,
        ("a", 2): 1,
        ("xxxxx", 0): rows,
    }


def test_missing_dump_column_raises(spark, tmp_path):
    path = write_gzip(tmp_path / "ratings.tsv.gz", "tconst\taverageRating", "tt1\t7.5")
    with pytest.raises(dumps.MissingColumnError, match="numvotes"):
        dumps.read_dump(spark, path, TITLE_RATINGS)


def test_mismatched_part_file_headers_raise(spark, tmp_path):
    write_gzip(tmp_path / "1.tsv.gz", "key\tvalue", "a\t1")
    write_gzip(tmp_path / "2.tsv.gz", "value\tkey", "2\tb")
    with pytest.raises(JOB_FAILURE):
        dumps.read_dump(spark, str(tmp_path), PAIR_SCHEMA).collect()


def test_quotes_are_literal_unless_quoting_is_enabled(spark, tmp_path):
    path = write_gzip(tmp_path / "a.tsv.gz", "key\tvalue", '"Open\t1', '"Closed"\t2')
    assert set(rows_of(dumps.read_dump(spark, path, PAIR_SCHEMA))) == {
        ('"Open', 1),
        ('"Closed"', 2),
    }
    assert ("Closed", 2) in rows_of(
        dumps.read_dump(spark, path, PAIR_SCHEMA, quoted=True)
    )


def test_schema_inference_ignores_null_markers(spark, tmp_path):
    path = write_gzip(tmp_path / "a.tsv.gz", "key\tvalue", "a\t\\N", "\\N\t7")
    df = dumps.read_dump_inferred(spark, path)
    assert (df.schema, df.collect()) == (PAIR_SCHEMA, [("a", None), (None, 7)])


def test_untyped_dump_preserves_null_marker(spark, tmp_path):
    path = write_gzip(tmp_path / "a.tsv.gz", "key\tValue", " a\\b \t\\N", "#c\t007")
    df = dumps.read_dump_untyped(spark, path)
    assert df.columns == ["key", "Value"]
    assert set(rows_of(df)) == {(" a\\b ", "\\N"), ("#c", "007")}


@pytest.mark.parametrize("quoted", [False, True])
@pytest.mark.parametrize("name", DUMPS)
def test_dump_round_trip_preserves_rows(spark, awkward_dir, tmp_path, name, quoted):
    df = Catalogue(spark, awkward_dir).table(name)
    path = str(tmp_path / "dump")
    dumps.write_dump(df, path, quoted=quoted)
    actual_df = dumps.read_dump(spark, path, INPUT_SCHEMAS[name], quoted=quoted)
    assert rows_of(actual_df) == rows_of(df)


def test_quoted_round_trip_preserves_quotes_backslashes_and_spaces(spark, tmp_path):
    keys = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product('"\\ a', repeat=length)
    ]
    df = make_pairs_df(spark, *[(key, 1) for key in keys])
    path = str(tmp_path / "dump")
    dumps.write_dump(df, path, quoted=True)
    assert rows_of(dumps.read_dump(spark, path, PAIR_SCHEMA, quoted=True)) == rows_of(
        df
    )


def test_dump_round_trip_preserves_control_characters(spark, tmp_path):
    df = make_pairs_df(
        spark, *[(text, 1) for text in ["#a", "\0a", "a\0", "\\\0", '""', " ", "\x1f"]]
    )
    path = str(tmp_path / "dump")
    dumps.write_dump(df, path)
    assert rows_of(dumps.read_dump(spark, path, PAIR_SCHEMA)) == rows_of(df)


def test_dump_lines_are_numbered_in_file_order(spark, tmp_path):
    lines_df = dumps.read_dump_lines(
        spark, write_gzip(tmp_path / "a.tsv.gz", "z", "", "a\tb")
    )
    assert [row.line_text for row in lines_df.orderBy("line_no").collect()] == [
        "z",
        "",
        "a\tb",
    ]


def test_dump_line_numbers_follow_part_and_split_order_regardless_of_size(
    spark, tmp_path
):
    sizes = {"part-1": 3, "part-2 é": 900, "part-10": 40, "part-11": 500}
    expected = [f"{part} {i}" for part, size in sizes.items() for i in range(size)]
    for part, size in sizes.items():
        (tmp_path / part).write_text("\n".join(f"{part} {i}" for i in range(size)))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, split_conf):
        lines = dumps.read_dump_lines(spark, str(tmp_path)).collect()
    assert (
        len(dict(lines)) == len(lines)
        and [text for _, text in sorted(lines)] == expected
    )


def test_empty_and_malformed_files_produce_rows_by_default(spark, tmp_path):
    (tmp_path / "a b+%").mkdir()
    bodies = {
        "a b+%/none": "",
        "blank": " \n",
        "junk": '{"id":6} junk',
        "a b+%/sound": '{"id":7}',
    }
    for name, body in bodies.items():
        (tmp_path / name).write_text(body)
    path = str(tmp_path)
    assert rows_of(documents.read_documents(spark, path), "id") == {(None,): 3, (7,): 1}
    assert rows_of(
        documents.read_documents(spark, path, mode="DROPMALFORMED"), "id"
    ) == {(7,): 1}
    assert rows_of(documents.read_crawl(spark, path), "file_name", "body") == {
        (f"file:{path}/{name}", body): 1 for name, body in bodies.items()
    }


def test_malformed_documents_become_null_rows(spark, tmp_path):
    document = {"id": 1, "overview": "a\nb", "cast": [{"id": 9}], "budget": 2**33}
    payload = json.dumps(document, indent=2)
    (tmp_path / "whole.json").write_text(payload)
    (tmp_path / "two.json").write_text('[{"id": 2}, {"id": 2}]')
    for length in range(1, len(payload)):
        (tmp_path / f"cut-{length}.json").write_text(payload[:length])

    rows = rows_of(
        documents.read_documents(spark, str(tmp_path)), "id", "overview", "budget"
    )
    assert rows == {
        (1, "a\nb", 2**33): 1,
        (2, None, None): 2,
        (None, None, None): len(payload) - 1,
    }


def test_malformed_documents_raise_in_failfast_mode(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"id": 1,')
    with pytest.raises(JOB_FAILURE):
        documents.read_documents(spark, str(tmp_path), mode="FAILFAST").collect()


def test_sorted_table_files_have_non_overlapping_key_ranges(spark, tmp_path):
    df = spark.range(40_000).selectExpr("md5(string(id)) AS key", "1 AS value")
    ParquetTable(spark, str(tmp_path), Layout(PAIR_SCHEMA, sort_by=("key",))).replace(
        df
    )
    part_files = sorted(tmp_path.glob("*.parquet"))
    keys = [
        key for path in part_files for key in pq.read_table(path)["key"].to_pylist()
    ]
    assert len(part_files) > 1 and len(keys) == 40_000 and keys == sorted(keys)


def test_partition_values_preserve_types_and_nulls(spark, tmp_path):
    df = make_pairs_df(spark, ("NA", 1), ("007", 2), ("a/b=c", 3), (None, 4))
    table = ParquetTable(
        spark, str(tmp_path), Layout(PAIR_SCHEMA, partition_by=("key",))
    )
    assert rows_of(table.replace(df).read()) == rows_of(df)
    assert table.replace(df.limit(0)).read().collect() == []


def test_replace_ignores_session_partition_overwrite_mode(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path), Layout(PAIR_SCHEMA, partition_by=("key",))
    )
    table.replace(make_pairs_df(spark, ("a", 1), ("b", 1)))
    original_mtimes = file_mtimes(tmp_path / "key=a")

    table.replace_partitions(make_pairs_df(spark, ("b", 2)))
    assert set(rows_of(table.read())) == {("a", 1), ("b", 2)}
    assert file_mtimes(tmp_path / "key=a") == original_mtimes
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert set(rows_of(table.replace(make_pairs_df(spark, ("c", 3))).read())) == {
            ("c", 3)
        }


def test_truncating_partitions_leaves_other_partitions_unchanged(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path), Layout(PAIR_SCHEMA, partition_by=("key",))
    )
    table.replace(make_pairs_df(spark, ("a", 1), ("b/=", 1), ("c", 1), (None, 1)))
    original_mtimes = file_mtimes(tmp_path / "key=a")
    subset_df = table.read_partitions([("b/=",), (None,), ("x",)])
    assert set(rows_of(subset_df)) == {("b/=", 1), (None, 1)}

    table.replace_partitions(
        make_pairs_df(spark, ("c", 2)), emptying=[("b/=",), ("c",), (None,)]
    )
    assert set(rows_of(table.read())) == {("a", 1), ("c", 2)}
    assert file_mtimes(tmp_path / "key=a") == original_mtimes


def test_append_does_not_commit_pending_output_from_killed_job(spark, tmp_path):
    pending_dir = tmp_path / "_temporary" / "0" / "task_202205020700_0001_m_000000"
    make_pairs_df(spark, ("a", 1)).write.parquet(str(pending_dir))
    table = ParquetTable(spark, str(tmp_path), Layout(PAIR_SCHEMA))
    assert rows_of(table.append(make_pairs_df(spark, ("a", 1))).read()) == {("a", 1): 1}


def test_replace_raises_on_missing_schema_column(spark, tmp_path):
    with pytest.raises(ValueError, match="value"):
        ParquetTable(spark, str(tmp_path), Layout(PAIR_SCHEMA)).replace(
            make_pairs_df(spark).drop("value")
        )


def test_upserts_replace_all_rows_of_a_key_across_snapshots(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"], max_changes=2)
    expected = [("a", 0), ("a", 0), ("b", 0), (None, 0)]
    table.replace(make_pairs_df(spark, *expected))
    for changes in (
        [("a", 1), ("a", 2)],
        [("a", 3), ("c", 3)],
        [("b", 4)],
        [("c", None)],
    ):
        table.upsert(make_pairs_df(spark, *changes))
        expected = [row for row in expected if row[0] not in dict(changes)] + changes
        assert sorted(rows_of(table.read()).elements(), key=str) == sorted(
            expected, key=str
        )
    assert files.list_names(spark, str(tmp_path)) == [
        "000000005-snapshot",
        "000000006-changes",
    ]


def test_uncommitted_versions_are_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"])
    table.replace(make_pairs_df(spark, ("a", 1)))
    with pytest.raises(JOB_FAILURE):
        table.replace(
            make_pairs_df(spark, ("b", 2)).withColumn(
                "value", F.raise_error("executor lost")
            )
        )
    make_pairs_df(spark, ("half", 0)).write.parquet(
        str(tmp_path / "000000009-snapshot")
    )
    (tmp_path / "000000009-snapshot" / "_SUCCESS").unlink()

    assert set(rows_of(table.read())) == {("a", 1)}
    table.upsert(make_pairs_df(spark, ("b", 2)))
    assert set(rows_of(table.read())) == {("a", 1), ("b", 2)}


def test_versions_from_previous_runs_are_retained(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"]).replace(
        make_pairs_df(spark, ("a", 0))
    )
    reopened_table = VersionedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"])
    for value in range(3):
        reopened_table.replace(make_pairs_df(spark, ("a", value)))
    assert [name[8] for name in files.list_names(spark, str(tmp_path))] == [
        "1",
        "3",
        "4",
    ]


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.OwnedFolder(spark, str(tmp_path))


def test_scratch_uses_checkpoint_dir_and_is_removed_on_exit(spark):
    with scratch.Scratch(spark, "test") as scratch_space:
        path, *_ = scratch_space.materialize(spark.range(3)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in path
    assert not files.exists(spark, path)


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    session = spark.newSession()
    key = "spark.sql.shuffle.partitions"
    size_shuffles(session, 2**40)
    assert session.conf.get(key) == "8"
    session.conf.unset(key)
    size_shuffles(session, 2**40)
    assert session.conf.get(key) == "16384"


def test_concurrent_jobs_preserve_caller_session_config(spark):
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    original_value = spark.conf.get(key, None)

    def run_job(num_rows):
        with session_settings(spark, {key: "1KB"}):
            return spark.range(num_rows).count(), spark.conf.get(key)

    assert run_concurrently(spark, run_job, [1, 2, 3]) == [
        (1, "1KB"),
        (2, "1KB"),
        (3, "1KB"),
    ]
    assert spark.conf.get(key, None) == original_value


def test_small_folders_layout_writes_one_file_per_hive_style_partition(spark, tmp_path):
    keys = ["tt1", "007", "a/b", "../up", "50%", "x=y:z", " {[^*?]} ", "q\"'\\#", None]
    df = make_pairs_df(spark, *product(keys, [3, 1, None, 2, 2]))
    layout = Layout(PAIR_SCHEMA, ("key",), ("value",), small_folders=True)
    table = ParquetTable(spark, str(tmp_path / "small"), layout).replace(
        make_pairs_df(spark, ("old", 0))
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        table.replace(df)

    assert rows_of(table.read()) == rows_of(df)
    assert (tmp_path / "small" / "_SUCCESS").exists()
    for key in keys:
        (file,) = (
            tmp_path / "small" / files.partition_folder(spark, "key", key)
        ).iterdir()
        assert pq.ParquetFile(file).read().to_pydict() == {"value": [None, 1, 2, 2, 3]}
