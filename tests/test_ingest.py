"""Tests for batch merges, including replays and late arrivals. Malformed inputs are synthetic."""

from kinolake.ingest import crawl, ratings, records, title_dump
from kinolake.ingest.queries import title_dump_merge
from kinolake.sources.catalogue import RAW_PATHS
from kinolake.sources.schemas import (
    INPUT_SCHEMAS,
    RATING_UPDATES,
    TITLE_BASICS,
    TITLE_DUMP_LINES,
    TITLE_RATINGS,
    TMDB_FILES,
)
from tests.support import rows_of, utc, write_gzip, write_rows

MONDAY = utc("2022-05-02 12:00")
TUESDAY = utc("2022-05-03 12:00")


def make_dump_line(tconst, title, year="2021"):
    return "\t".join([tconst, "movie", title, "", "0", year, "\\N", "090", "\\N"])


def stored_title(tconst, title, year=2021):
    return (tconst, "movie", title, None, 0, year, None, 90, None)


def lines(spark, *raw_lines):
    return spark.createDataFrame(list(enumerate(raw_lines)), TITLE_DUMP_LINES)


def test_rejected_lines_are_quarantined_with_raw_text(spark, tmp_path):
    invalid_lines = {
        "field_count": "",
        "bad_id": make_dump_line("TT2", "B"),
        "bad_number": make_dump_line("tt3", "C", "-1"),
    }
    dump_df = lines(
        spark, "tconst\tanything", make_dump_line("tt1", '"A'), *invalid_lines.values()
    )
    title_dump.ingest(dump_df, str(tmp_path / "titles"), str(tmp_path / "bad"))

    valid_df = spark.read.parquet(str(tmp_path / "titles")).drop("line_no")
    assert valid_df.collect() == [stored_title("tt1", '"A')]
    assert set(rows_of(spark.read.parquet(str(tmp_path / "bad")))) == {
        (line_no, text, reason)
        for line_no, (reason, text) in enumerate(invalid_lines.items(), start=2)
    }


def test_dump_merge_is_idempotent(spark, tmp_path):
    table = title_dump.title_table(spark, str(tmp_path))
    existing_rows = [stored_title(f"tt{number}", "Old") for number in range(1, 5)]
    table.replace(spark.createDataFrame(existing_rows, TITLE_BASICS))
    dump_df = lines(
        spark,
        make_dump_line("tt1", "Old"),
        make_dump_line("tt2", "Overruled"),
        make_dump_line("tt2", "New", ""),
        make_dump_line("tt2", "Damaged", "soon"),
        make_dump_line("tt3", "Damaged", "soon"),
        make_dump_line("tt5", "New"),
    )

    assert set(rows_of(title_dump.merge(table, title_dump.parse_lines(dump_df)))) == {
        ("tt2", "update", ("primarytitle", "startyear")),
        ("tt4", "delete", ()),
        ("tt5", "insert", ()),
    }
    assert sorted(table.read().collect()) == [
        stored_title("tt1", "Old"),
        stored_title("tt2", "New", None),
        stored_title("tt3", "Old"),
        stored_title("tt5", "New"),
    ]
    assert title_dump.merge(table, title_dump.parse_lines(dump_df)).collect() == []


def test_stale_and_malformed_files_do_not_overwrite_documents(spark, tmp_path):
    table = crawl.document_table(spark, str(tmp_path / "films"))
    quarantine_path = str(tmp_path / "bad")
    table.replace(
        spark.createDataFrame([(1, 5), (1, 6), (None, 7)], "id bigint, revenue bigint")
    )
    newer = [
        ("a", TUESDAY, '{"id": 1, "revenue": 8}'),
        ("b", TUESDAY, '{"id": 1, "revenue": "?"}'),
    ]
    older = [
        ("c", MONDAY, '{"id": 1, "revenue": 9}'),
        ("d", MONDAY, '{"id": 2, "revenue": 3}'),
    ]
    malformed = [
        ("e", TUESDAY, '{"id": 2, "revenue": 4'),
        ("f", TUESDAY, '{"id": "2"}'),
    ]
    for files in (newer, older + malformed):
        crawl.upsert(table, spark.createDataFrame(files, TMDB_FILES), quarantine_path)

    assert rows_of(table.read(), "id", "revenue") == {
        (1, None): 1,
        (2, 3): 1,
        (None, 7): 1,
    }
    assert set(rows_of(spark.read.parquet(quarantine_path))) == {
        (*malformed[0], "unreadable"),
        (*malformed[1], "no_id"),
    }


def test_late_batch_does_not_overwrite_newer_ratings(spark, tmp_path):
    table = ratings.rating_table(spark, str(tmp_path))
    table.replace(
        spark.createDataFrame([("tt1", 5.0, 50), ("tt2", 6.0, 60)], TITLE_RATINGS)
    )
    newer = [
        (1, "tt1", 7.0, 70, TUESDAY, TUESDAY),
        (2, "tt1", None, 40, TUESDAY, TUESDAY),
    ]
    late = [(3, "tt1", 9.0, 90, MONDAY, TUESDAY), (4, "tt3", 8.0, 80, MONDAY, TUESDAY)]
    for batch in (newer, late, newer):
        ratings.upsert(table, spark.createDataFrame(batch, RATING_UPDATES))

    stored_df = table.read().select(*TITLE_RATINGS.names).orderBy("tconst")
    assert stored_df.collect() == [
        ("tt1", None, 40),
        ("tt2", 6.0, 60),
        ("tt3", 8.0, 80),
    ]


def test_later_dump_part_takes_precedence_regardless_of_file_size(spark, tmp_path):
    dump_dir = tmp_path / RAW_PATHS["title_dump_lines"]
    write_rows(
        tmp_path / "title_basics.parquet", "title_basics", [stored_title("tt1", "NEW")]
    )
    write_gzip(dump_dir / "part-0.gz", make_dump_line("tt1", "OLD"))
    write_gzip(
        dump_dir / "part-1.gz",
        make_dump_line("tt1", "NEW"),
        *(make_dump_line("tt2", str(n)) for n in range(500)),
    )
    assert rows_of(title_dump_merge(spark, str(tmp_path))) == {("tt2", "insert", ()): 1}


def test_stale_change_does_not_restore_or_modify_record(spark, tmp_path):
    person_kind = records.RECORD_KINDS[-1]
    table = person_kind.table(spark, str(tmp_path))

    def merge_changes(*changes):
        rows = [
            (n, MONDAY, name is None, nconst, name, *[None] * 4)
            for n, nconst, name in changes
        ]
        records.merge(
            table, spark.createDataFrame(rows, INPUT_SCHEMAS[person_kind.delivery_name])
        )
        return set(
            rows_of(
                table.read().where(records.is_not_deleted()), "nconst", "primaryname"
            )
        )

    assert merge_changes((1, "nm1", "Ana"), (2, "nm2", "Bo")) == {
        ("nm1", "Ana"),
        ("nm2", "Bo"),
    }
    assert merge_changes((6, "nm1", None), (7, "nm2", "Bob")) == {("nm2", "Bob")}
    assert merge_changes((3, "nm1", "Ann"), (4, "nm2", None), (5, "nm3", "Cy")) == {
        ("nm2", "Bob"),
        ("nm3", "Cy"),
    }
