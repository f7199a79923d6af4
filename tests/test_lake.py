"""Lake builds from hand-written raw files, including rejected and interrupted builds.

The catalogue is synthetic and includes a truncated document and a malformed dump line.
"""

import json
import re
from collections import Counter
from pathlib import Path
from random import Random
from shutil import copytree

import pytest
from pyspark.errors import PySparkException

from kinolake import AWARD_SCOPE, WORLDWIDE, Scope, cli
from kinolake.analytics.history import RatingHistory
from kinolake.ingest.masters import MasterTables, load_available_deliveries
from kinolake.lake import reports
from kinolake.lake.audit import InconsistentLakeError, audit, require_consistent
from kinolake.lake.build import build_lake
from kinolake.lake.layouts import TABLES
from kinolake.lake.refresh import apply_deliveries, refresh_ratings, run_daily
from kinolake.lake.store import IncompleteTableError, Lake
from kinolake.operators.checks import EmptyTableError
from kinolake.session import session_settings
from kinolake.sources.catalogue import BUILD_INPUTS, RAW_PATHS, Catalogue
from kinolake.sources.dumps import MissingColumnError
from kinolake.sources.schemas import RATING_UPDATES
from kinolake.sources.tables import ParquetTable
from tests.support import (
    file_mtimes,
    final_plan,
    operator_outputs,
    rows_of,
    stage_figures,
    utc,
    write_gzip,
    write_inputs,
    write_rows,
)

DUMPS = {
    "title_basics": r"""
        tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres
        tt1|movie|Harbour|Le Port|0|2021|\N|101|Drama
        tt2|movie|"Quiet|"Quiet|0|2021|\N|\N|\N
        tt3|movie|Older|Older|0|2020|\N|90|Comedy
        tt4|movie|Adult|Adult|1|2021|\N|90|\N
        tt5|tvSeries|Series|Series|0|2021|2022|30|Drama
        tt6|movie|French|French|0|2021|\N|95|Drama
        tt7|movie|Undated|Undated|0|\N|\N|95|Drama
    """,
    "title_akas": r"""
        titleId|ordering|title|region|language|types|attributes|isOriginalTitle
        tt1|1|Harbour|US|en|\N|\N|0
        tt1|2|Harbour|US|en|\N|\N|0
        tt1|3|Dockside|US|en|working|\N|0
        tt1|4|Harbour|GB|en|\N|\N|0
        tt2|1|\N|US|en|\N|\N|0
        tt3|1|Older|US|en|\N|\N|0
        tt4|1|Adult|US|en|\N|\N|0
        tt5|1|Series|US|en|\N|\N|0
        tt6|1|French|US|fr|\N|\N|1
        tt7|1|Undated|US|en|\N|\N|0
    """,
    "title_ratings": """
        tconst|averageRating|numVotes
        tt1|7.5|900
        tt3|9.0|5000
    """,
    "title_principals": r"""
        tconst|ordering|nconst|category|job|characters
        tt1|1|nm1|actor|\N|["Pilot"]
        tt1|2|nm9|director|\N|\N
        tt2|1|nm2|writer|story|\N
        tt3|1|nm3|actor|\N|\N
    """,
    "name_basics": r"""
        nconst|primaryName|birthYear|deathYear|primaryProfession|knownForTitles
        nm1|Ana Sol|1980|\N|actor|tt1
        nm2|Bo Rey|\N|\N|writer|tt2,tt1
        nm3|Cy Lund|1950|2020|actor|tt3
    """,
    "title_dump_lines": r"""
        tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres
        tt1|movie|Harbour|Le Port|0|2021|\N|101|Drama
        tt3|movie|Older|Older|0|2021|\N|90|Comedy
        tt6|movie|French|French|0|next year|\N|95|Drama
    """,
}


def dump_lines(text: str) -> list[str]:
    return [line.strip().replace("|", "\t") for line in text.strip().splitlines()]


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("raw")
    for name, text in DUMPS.items():
        write_gzip(folder / RAW_PATHS[name], *dump_lines(text))

    base_doc = {
        "imdb_id": "tt1",
        "revenue": 3 * 2**31,
        "vote_count": 4,
        "vote_average": 6.0,
    }
    documents_by_source = {
        "tmdb_raw": [{"id": 1, **base_doc}, {"id": 2, **base_doc, "revenue": 0}],
        "tmdb_files": [{"id": 2, "imdb_id": "tt3", "revenue": 50}],
    }
    for name, documents in documents_by_source.items():
        (folder / RAW_PATHS[name]).mkdir(parents=True)
        texts = [
            *(json.dumps(document, indent=2) for document in documents),
            '{"id": 1, "imdb_',
        ]
        for index, text in enumerate(texts):
            (folder / RAW_PATHS[name] / f"{index}.json").write_text(text)

    noon = utc("2022-05-02 12:00")
    updates = [(1, "tt1", 7.7, 950, noon, noon), (2, "tt3", 8.8, 6000, noon, noon)]
    write_rows(
        folder / RAW_PATHS["rating_updates"] / "1.parquet", "rating_updates", updates
    )
    return str(folder)


@pytest.fixture(scope="module")
def built(spark, raw_dir, tmp_path_factory) -> Lake:
    return build_lake(spark, raw_dir, str(tmp_path_factory.mktemp("lake")), AWARD_SCOPE)


@pytest.fixture(scope="module")
def worldwide(spark, raw_dir, tmp_path_factory) -> Lake:
    return build_lake(spark, raw_dir, str(tmp_path_factory.mktemp("lake")), WORLDWIDE)


def copy_lake(lake: Lake, tmp_path: Path) -> Lake:
    return Lake(lake.spark, str(copytree(lake.path, tmp_path / "lake")))


def read_lake_tables(lake: Lake) -> dict:
    return {name: rows_of(lake.read(name)) for name in TABLES}


def table_file_mtimes(lake: Lake) -> dict:
    return {name: file_mtimes(Path(lake.path, name)) for name in TABLES}


def votes(lake: Lake, region: str = "US") -> dict:
    ratings_df = lake.read("movies_ratings").where(Scope(region=region).covers_region())
    return dict(ratings_df.select("imdb_title_id", "imdb_total_votes").collect())


def reading(spark, update_id: int, ts: str, n_votes: int):
    return spark.createDataFrame(
        [(update_id, "tt1", 7.0, n_votes, *[utc(ts)] * 2)], RATING_UPDATES
    )


def inject_write_failure(patch: pytest.MonkeyPatch, table_name: str) -> None:
    """Patch writes to the given table to append incorrect rows and then raise ConnectionError."""
    original_write = ParquetTable._write

    def failing_write(table, df, *args, **kwargs):
        if not table.path.endswith(table_name):
            return original_write(table, df, *args, **kwargs)
        original_write(table, df.replace("US", "XX"), "append")
        raise ConnectionError("the cluster went away")

    patch.setattr(ParquetTable, "_write", failing_write)


def test_title_dimension_has_distinct_english_titles(built):
    assert rows_of(built.read("movies_titles")) == Counter(
        (tconst, title, 0, "en", "US", 2021)
        for tconst, title in [("tt1", "Harbour"), ("tt1", "Dockside"), ("tt2", None)]
    )


def test_details_keep_every_language_aka_and_document(built):
    details = rows_of(built.read("movies_titles_details"), "primary_title", "language")
    assert details == {("Harbour", "en"): 6, ('"Quiet', "en"): 1, ("French", "fr"): 1}


def test_joins_do_not_duplicate_credits_or_people(built):
    credit_rows = rows_of(built.read("movies_principal_crew"), "imdb_name_id")
    people = rows_of(built.read("movies_crew_names"), "imdb_name_id", "birth_year")
    assert credit_rows == {("nm1",): 1, ("nm2",): 1, ("nm9",): 1}
    assert people == {("nm1", 1980): 1, ("nm2", None): 1}


def test_status_reports_counts_for_stored_tables(built):
    assert built.journal.current().finished
    assert set(rows_of(built.status())) == {
        ("movies_titles", 3, 2, 1),
        ("tmdb_movies", 3, 2, 1),
        ("movies_titles_details", 8, 3, 1),
        ("movies_ratings", 5, 2, 1),
        ("movies_finances", 5, 2, 1),
        ("movies_principal_crew", 3, 2, 1),
        ("movies_crew_names", 2, 2, 1),
    }


def test_tables_use_expected_partition_layouts(built):
    folders = {
        str(p.parent.relative_to(built.path))
        for p in Path(built.path).rglob("*.parquet")
    }
    region_tables = (
        "movies_titles",
        "movies_titles_details",
        "movies_ratings",
        "movies_finances",
    )
    assert folders == {
        *[f"{name}/region=US/start_year=2021" for name in region_tables],
        "tmdb_movies",
        "movies_principal_crew",
        "movies_crew_names/birth_year=1980",
        "movies_crew_names/birth_year=__HIVE_DEFAULT_PARTITION__",
    }


def test_reports_are_sorted_and_preserve_stored_titles(built):
    by_votes = reports.top_voted(built).select("title", "imdb_total_votes").collect()
    by_revenue = reports.top_grossing(built).select("title", "revenue").collect()
    assert by_votes == [
        (["Dockside", "Dockside", "Harbour", "Harbour"], 900),
        ([], None),
    ]
    assert by_revenue == [
        (["Dockside", "Harbour"], 3 * 2**31),
        (["Dockside", "Harbour"], 0),
    ]


def test_report_has_one_entry_per_movie_and_region(worldwide):
    entries = (
        reports.top_voted(worldwide, k=3)
        .select("place", "imdb_title_id", "region")
        .collect()
    )
    assert entries == [(1, "tt3", "US"), (2, "tt1", "GB"), (3, "tt1", "US")]


def test_reports_avoid_global_sort(worldwide):
    plan = final_plan(reports.top_voted(worldwide, k=2))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_scoped_reports_prune_partitions(worldwide, tmp_path):
    lake = copy_lake(worldwide, tmp_path)
    for path in Path(lake.path, "movies_ratings", "region=US").rglob("*.parquet"):
        path.write_bytes(b"not readable as Parquet")

    assert rows_of(reports.top_voted(lake, Scope(region="GB")), "imdb_title_id") == {
        ("tt1",): 1
    }
    assert rows_of(reports.ratings_by_year(lake, "GB", 2012, 2021)) == {
        (2021, 2, 1, 900, 7.5): 1
    }


@pytest.mark.parametrize("scope", [Scope(1800, "US"), Scope(2021, "US' OR 'a' = 'a")])
def test_empty_scope_fails_without_modifying_files(spark, raw_dir, built, scope):
    before = file_mtimes(built.path)
    with pytest.raises(EmptyTableError):
        build_lake(spark, raw_dir, built.path, scope)
    assert file_mtimes(built.path) == before


def test_missing_column_in_last_dump_fails_without_modifying_files(
    spark, raw_dir, built, tmp_path
):
    invalid_dir = copytree(raw_dir, tmp_path / "raw")
    write_gzip(
        invalid_dir / RAW_PATHS["name_basics"], "nconst\tprimaryName", "nm1\tAna Sol"
    )
    before = file_mtimes(built.path)
    with pytest.raises(MissingColumnError):
        build_lake(spark, str(invalid_dir), built.path, AWARD_SCOPE)
    assert file_mtimes(built.path) == before


def test_rebuild_discards_data_from_previous_scope(
    spark, raw_dir, built, worldwide, tmp_path
):
    lake = copy_lake(worldwide, tmp_path)
    build_lake(
        spark, raw_dir, lake.path, AWARD_SCOPE, tables=["movies_titles"], resume=True
    )
    assert lake.readable_tables() == ["movies_titles"]
    assert ("movies_ratings", None, None, None) in rows_of(lake.status())

    build_lake(spark, raw_dir, lake.path, AWARD_SCOPE)
    assert read_lake_tables(lake) == read_lake_tables(built)


@pytest.mark.parametrize(
    "unfinished", [["movies_ratings"], ["movies_principal_crew", "movies_crew_names"]]
)
def test_resume_rebuilds_only_unfinished_tables(
    spark, raw_dir, built, tmp_path, unfinished
):
    lake = Lake(spark, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        inject_write_failure(patch, unfinished[0])
        build_lake(spark, raw_dir, lake.path, AWARD_SCOPE)
    assert not lake.journal.current().finished
    with pytest.raises(IncompleteTableError):
        lake.read(unfinished[0])

    title_mtimes = file_mtimes(tmp_path / "movies_titles")
    build_lake(spark, raw_dir, lake.path, AWARD_SCOPE, resume=True)
    rebuilt_tables = {name for name in TABLES if lake.journal.completed_in(name) == 2}
    assert rebuilt_tables == set(unfinished)
    assert file_mtimes(tmp_path / "movies_titles") == title_mtimes
    assert lake.journal.current().finished
    assert read_lake_tables(lake) == read_lake_tables(built)


def test_fact_rebuild_needs_only_stored_tables_and_its_own_dump(spark, built, tmp_path):
    lake = copy_lake(built, tmp_path)
    inputs = tmp_path / "inputs"
    write_gzip(
        inputs / RAW_PATHS["title_ratings"],
        "tconst\taverageRating\tnumVotes",
        "tt2\t5\t7",
    )
    before = table_file_mtimes(lake)
    run_command(spark, "build", str(inputs), lake.path, "--tables", "movies_ratings")

    assert lake.readable_tables() == list(TABLES) and lake.journal.current().finished
    after = table_file_mtimes(lake)
    assert [name for name in TABLES if after[name] != before[name]] == [
        "movies_ratings"
    ]
    assert votes(lake) == {"tt1": None, "tt2": 7}


def test_rebuild_requires_upstream_tables_and_invalidates_downstream_tables(
    spark, raw_dir, built, tmp_path
):
    lake = copy_lake(built, tmp_path)
    build_lake(spark, raw_dir, lake.path, AWARD_SCOPE, tables=["movies_titles"])
    assert lake.readable_tables() == list(TABLES[:3])
    before = file_mtimes(lake.path)
    with pytest.raises(IncompleteTableError, match="movies_principal_crew"):
        build_lake(spark, raw_dir, lake.path, AWARD_SCOPE, tables=["movies_crew_names"])
    assert file_mtimes(lake.path) == before


def test_build_supports_quoted_dumps_and_credit_partitioning(
    spark, raw_dir, built, tmp_path
):
    quoted_dir = copytree(raw_dir, tmp_path / "raw")
    lake = Lake(spark, str(tmp_path / "lake"))
    for name in ("title_basics", "title_principals"):
        text = (
            DUMPS[name]
            .replace('"Quiet', r'"\"Quiet"')
            .replace('["Pilot"]', r'"[\"Pilot\"]"')
        )
        write_gzip(quoted_dir / RAW_PATHS[name], *dump_lines(text))
    options = [
        "--year",
        "2021",
        "--region",
        "US",
        "--quoted-dumps",
        "--credits-per-movie",
    ]
    run_command(spark, "build", str(quoted_dir), lake.path, *options)
    assert read_lake_tables(lake) == read_lake_tables(built)
    partition_dirs = Path(lake.path, "movies_principal_crew").glob("*=*")
    assert {path.name for path in partition_dirs} == {
        "imdb_title_id=tt1",
        "imdb_title_id=tt2",
    }

    run_daily(spark, str(quoted_dir), lake.path)
    credit_rows = rows_of(lake.read("movies_principal_crew"), "imdb_title_id")
    assert credit_rows == {("tt1",): 2, ("tt3",): 1}


def test_document_mode_fails_on_or_drops_malformed_documents(
    spark, raw_dir, built, tmp_path
):
    lake = copy_lake(built, tmp_path)
    before = file_mtimes(lake.path)
    with pytest.raises(PySparkException, match="unreadable document: .*2.json"):
        run_command(spark, "build", raw_dir, lake.path, "--document-mode", "failfast")
    assert file_mtimes(lake.path) == before

    build_lake(
        spark, raw_dir, lake.path, tables=["tmdb_movies"], document_mode="DROPMALFORMED"
    )
    assert rows_of(lake.read("tmdb_movies"), "id") == {(1,): 1, (2,): 1}


def test_truncated_journal_records_are_ignored(built, tmp_path):
    lake = copy_lake(built, tmp_path)
    for filename in ("build.json", "movies_titles.json"):
        Path(lake.journal.folder, filename).write_text('{"')
    assert set(TABLES) - set(lake.readable_tables()) == {"movies_titles"}


def test_audit_detects_tables_from_different_builds(built, worldwide, tmp_path):
    lake = copy_lake(built, tmp_path)
    for name in ("movies_ratings", "movies_crew_names"):
        lake.table(name).replace(worldwide.read(name))
    assert set(rows_of(audit(lake).where("violations > 0"), "rule", "violations")) == {
        ("ratings_match_titles", 2),
        ("facts_have_the_same_rows", 2),
        ("people_are_credited_once", 1),
    }
    with pytest.raises(InconsistentLakeError, match="ratings_match_titles: 2"):
        require_consistent(lake)


def test_refresh_ratings_overwrites_only_scoped_partition(
    spark, raw_dir, worldwide, tmp_path
):
    lake = copy_lake(worldwide, tmp_path)
    before = file_mtimes(Path(lake.path, "movies_ratings"))
    refresh_ratings(
        lake, Catalogue(spark, raw_dir).table("rating_updates"), AWARD_SCOPE
    )

    replaced = dict(
        before.items() - file_mtimes(Path(lake.path, "movies_ratings")).items()
    )
    assert {path.parts[-3:-1] for path in replaced if path.suffix == ".parquet"} == {
        ("region=US", "start_year=2021")
    }
    assert rows_of(
        lake.read("movies_ratings"), "imdb_title_id", "region", "imdb_total_votes"
    ) == {
        ("tt1", "US", 950): 4,
        ("tt1", "GB", 900): 2,
        ("tt2", "US", None): 1,
        ("tt3", "US", 5000): 1,
    }


def test_stale_data_does_not_overwrite_newer_rating(
    spark, raw_dir, worldwide, tmp_path
):
    lake = copy_lake(worldwide, tmp_path)
    refresh_ratings(lake, reading(spark, 2, "2022-05-03 12:00", 200), AWARD_SCOPE)
    refresh_ratings(lake, reading(spark, 1, "2022-05-02 12:00", 100), AWARD_SCOPE)
    assert (votes(lake, "US")["tt1"], votes(lake, "GB")["tt1"]) == (200, 900)
    run_daily(spark, str(tmp_path / "no deliveries"), lake.path)
    assert (votes(lake, "US")["tt1"], votes(lake, "GB")["tt1"]) == (200, 200)
    build_lake(spark, raw_dir, lake.path, tables=["movies_ratings"])
    assert votes(lake) == {"tt1": 200, "tt2": None, "tt3": 5000}


def test_rating_update_rewrites_only_affected_partitions(spark, raw_dir, tmp_path):
    inputs = copytree(raw_dir, tmp_path / "raw")
    lake = build_lake(spark, str(inputs), str(tmp_path / "lake"))
    for name in set(DUMPS) - {"title_ratings"}:
        (inputs / RAW_PATHS[name]).write_text("no longer readable")
    before = table_file_mtimes(lake)
    changes = apply_deliveries(
        lake, {"rating_updates": reading(spark, 1, "2022-05-02 12:00", 1)}
    )

    assert set(rows_of(changes.where("rows_added > 0"))) == {
        ("movies_ratings", 8, 8, 6, 6)
    }
    after = table_file_mtimes(lake)
    new_files = {
        path for name in TABLES for path in after[name].keys() - before[name].keys()
    }
    assert {path.parts[-4:-1] for path in new_files} == {
        ("movies_ratings", f"region={region}", "start_year=2021")
        for region in ("US", "GB")
    }


def test_incremental_runs_match_full_rebuild(spark, awkward_dir, tmp_path):
    scope = Scope(year=2021)
    inputs = copytree(awkward_dir, tmp_path / "inputs")
    lake = build_lake(
        spark, str(inputs), str(tmp_path / "lake"), scope, keep_inputs=True
    )
    for table_path in inputs.iterdir():
        table_path.write_text("no longer readable")
    deliveries = load_available_deliveries(Catalogue(spark, awkward_dir))
    dump = {"title_dump_lines": deliveries.pop("title_dump_lines")}
    batches = [
        {
            name: df.where(f"pmod(hash(*), 2) = {bucket}")
            for name, df in deliveries.items()
        }
        for bucket in range(2)
    ]
    for batch in (batches[0], dump | batches[1]):
        apply_deliveries(lake, batch)

    masters = MasterTables(
        spark, str(tmp_path / "masters"), lambda _: Catalogue(spark, awkward_dir)
    )
    masters.take_in(deliveries | dump, str(tmp_path / "quarantine"))
    for name, df in masters.items():
        df.write.parquet(str(tmp_path / "merged" / f"{name}.parquet"))
    rebuilt_lake = build_lake(
        spark, str(tmp_path / "merged"), str(tmp_path / "fresh"), scope
    )
    assert read_lake_tables(lake) == read_lake_tables(rebuilt_lake)


def test_daily_run_recovers_from_failure_and_is_idempotent(
    spark, raw_dir, built, tmp_path
):
    lake = copy_lake(built, tmp_path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        inject_write_failure(patch, "movies_finances")
        run_daily(spark, raw_dir, lake.path)
    run_daily(spark, raw_dir, lake.path)

    assert lake.journal.current().finished
    assert set(rows_of(reports.award_lists(lake).drop("title"))) == {
        ("votes", 1, "tt3", 6000),
        ("votes", 2, "tt1", 950),
        ("revenue", 1, "tt1", 3 * 2**31),
        ("revenue", 2, "tt3", 50),
    }
    assert rows_of(lake.read("movies_crew_names"), "imdb_name_id") == {
        ("nm1",): 1,
        ("nm3",): 1,
    }
    assert ("tt6",) in rows_of(lake.read("movies_titles_details"), "imdb_title_id")
    for delivery, reason in {
        "title_dump_lines": "bad_number",
        "tmdb_files": "unreadable",
    }.items():
        quarantine_df = spark.read.parquet(f"{lake.path}/quarantine/*/{delivery}")
        assert set(rows_of(quarantine_df, "reject_reason")) == {(reason,)}

    before = {name: file_mtimes(Path(lake.path, name)) for name in TABLES}
    rerun_changes = run_daily(spark, raw_dir, lake.path)
    assert rows_of(rerun_changes, "rows_added", "rows_removed") == {(0, 0): 7}
    assert {name: file_mtimes(Path(lake.path, name)) for name in TABLES} == before


def test_daily_run_requires_existing_build(spark, raw_dir, tmp_path):
    with pytest.raises(IncompleteTableError):
        run_daily(spark, raw_dir, str(tmp_path))


def run_command(spark, *args: str) -> None:
    cli.execute(spark, cli.parse_arguments(args))


def test_build_report_and_sql_commands(spark, raw_dir, tmp_path, capsys):
    lake_dir = str(tmp_path / "lake")
    out_dir = str(tmp_path / "saved")
    scope_args = ["--year", "", "--region", "GB"]
    run_command(
        spark, "build", raw_dir, lake_dir, *scope_args, "--tables", "movies_finances"
    )
    run_command(spark, "report", lake_dir, "--by", "revenue", "--top", "1")
    assert "|[Harbour]|6442450944|" in capsys.readouterr().out

    run_command(
        spark,
        "sql",
        lake_dir,
        "SELECT title, region FROM movies_titles",
        "--save",
        out_dir,
    )
    assert spark.read.parquet(out_dir).collect() == [("Harbour", "GB")]


def test_sync_and_as_of_commands(spark, raw_dir, built, tmp_path, capsys):
    run_command(
        spark, "sync", copy_lake(built, tmp_path).path, str(tmp_path / "exports")
    )
    assert "|insert     |5    |" in capsys.readouterr().out

    history_dir = str(tmp_path / "history")
    RatingHistory(spark, history_dir).store(
        Catalogue(spark, raw_dir).table("rating_updates")
    )
    run_command(spark, "as-of", raw_dir, history_dir, "2022-05-02T12:00", "--rows", "1")
    assert "|tt3          |8.8            |6000 " in capsys.readouterr().out


def test_converted_inputs_match_raw_inputs(spark, raw_dir, tmp_path):
    run_command(spark, "convert", raw_dir, str(tmp_path))
    raw = Catalogue(spark, raw_dir)
    converted = Catalogue(spark, str(tmp_path))
    for name in BUILD_INPUTS:
        assert rows_of(converted.table(name)) == rows_of(raw.table(name))


def test_named_queries_run_on_raw_files(spark, raw_dir, capsys):
    run_command(spark, "query", "title_exclusion_funnel", raw_dir, "--year", "2020")
    assert "|kept          |1          |5000       |" in capsys.readouterr().out


@pytest.mark.parametrize(
    "words", [["nothing", "in"], ["genre_trends", "in", "--year", "2020"]]
)
def test_invalid_query_arguments_are_rejected_before_spark_starts(words):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["query", *words])


def test_list_command_prints_query_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert "The award report" in capsys.readouterr().out


def write_single_movie_inputs(folder):
    folder.mkdir()
    return write_inputs(
        folder,
        title_basics=[
            {"tconst": "tt1", "titletype": "movie", "isadult": 0, "startyear": 2021}
        ],
        title_akas=[
            {"titleid": "tt1", "ordering": 1, "region": "US", "language": "en"}
        ],
        title_principals=[
            {"tconst": f"tt{n}", "ordering": 1, "nconst": f"nm{n}"} for n in (1, 2)
        ],
        name_basics=[{"nconst": "nm1"}, {"nconst": "nm2"}],
    )


def test_build_does_not_reread_credit_partitions(spark, tmp_path, monkeypatch):
    tables_read, read = [], ParquetTable.read
    monkeypatch.setattr(
        ParquetTable, "read", lambda self: tables_read.append(self) or read(self)
    )
    inputs = write_single_movie_inputs(tmp_path / "inputs")
    lake = build_lake(
        spark, inputs, str(tmp_path / "lake"), AWARD_SCOPE, credits_per_movie=True
    )

    assert {Path(table.path).name for table in tables_read} == {
        "movies_titles",
        "tmdb_movies",
    }
    for name in ("movies_principal_crew", "movies_crew_names"):
        assert rows_of(lake.read(name), "imdb_name_id") == Counter([("nm1",)])


def test_daily_run_does_not_broadcast_out_of_scope_changes(spark, tmp_path):
    inputs = write_single_movie_inputs(tmp_path / "inputs")
    lake = build_lake(spark, inputs, str(tmp_path / "lake"), AWARD_SCOPE)
    updates_df = spark.range(1000).selectExpr(
        "id AS update_id",
        "concat('tt', id) AS tconst",
        "7.5D AS averagerating",
        "42 AS numvotes",
        "TIMESTAMP '2022-05-02' AS observed_at",
        "TIMESTAMP '2022-05-02' AS received_at",
    )
    with operator_outputs(spark, "BroadcastExchange") as broadcast_row_counts:
        apply_deliveries(lake, {"rating_updates": updates_df})

    assert rows_of(lake.read("movies_ratings"), "imdb_total_votes") == Counter([(42,)])
    assert sum(broadcast_row_counts) < 100


def test_build_does_not_shuffle_overviews_per_region_or_out_of_scope_credits(
    spark, tmp_path
):
    # Use random text so that compression does not mask the shuffle size.
    rng = Random(8)
    movies = [f"tt{n}" for n in range(100)]
    length = 2000
    inputs = write_inputs(
        tmp_path,
        title_basics=[
            {"tconst": m, "titletype": "movie", "isadult": 0, "startyear": 2021}
            for m in movies
        ],
        title_akas=[
            {
                "titleid": m,
                "ordering": n,
                "region": f"R{n}",
                "language": None if n else "en",
            }
            for m in movies
            for n in range(16)
        ],
        tmdb_raw=[
            {"imdb_id": m, "overview": rng.randbytes(length // 2).hex()} for m in movies
        ],
        title_principals=[
            {"tconst": f"tv{n}", "ordering": 1, "nconst": "nm1", "job": job.hex()}
            for n, job in enumerate(map(rng.randbytes, [length] * 300))
        ],
    )
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        stage_figures(spark, "shuffleWriteBytes") as shuffle_bytes,
    ):
        lake = build_lake(spark, inputs, str(tmp_path / "lake"), WORLDWIDE)

    assert lake.read("movies_titles_details").dropna(
        subset="overview"
    ).count() == 16 * len(movies)
    assert 0 < sum(shuffle_bytes) < 6 * length * len(movies)
