"""The ``kinolake`` command."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from kinolake.analytics import serving
from kinolake.analytics.history import RatingHistory
from kinolake.lake import reports
from kinolake.lake.audit import InconsistentLakeError, require_consistent
from kinolake.lake.build import build_lake
from kinolake.lake.layouts import TABLES
from kinolake.lake.refresh import refresh_ratings, run_daily
from kinolake.lake.store import IncompleteTableError, Lake
from kinolake.operators.checks import EmptyTableError
from kinolake.registry import all_queries
from kinolake.scope import Scope
from kinolake.session import size_shuffles, start_session
from kinolake.sources import compaction, files
from kinolake.sources.catalogue import Catalogue
from kinolake.sources.documents import DOCUMENT_MODES
from kinolake.sources.dumps import MissingColumnError
from kinolake.sources.scratch import release_scratch
from kinolake.sources.tables import ParquetTable

log = logging.getLogger("kinolake")

_REPORTS = {
    "votes": reports.top_voted,
    "revenue": reports.top_grossing,
    "both": reports.award_lists,
}
_VALIDATION_ERRORS = (
    EmptyTableError,
    FileNotFoundError,
    IncompleteTableError,
    InconsistentLakeError,
    MissingColumnError,
)
_SCOPE_OPTIONS = ("year", "region", "language", "include_unknown_language")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the inputs or the lake fail a check."""
    arguments = parse_arguments(argv)
    if arguments.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = start_session(dict(setting.split("=", 1) for setting in arguments.conf))
    try:
        execute(spark, arguments)
    except _VALIDATION_ERRORS as error:
        log.error("%s", error)
        return 1
    finally:
        release_scratch(spark)
    return 0


def execute(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a parsed command, and show or save its result."""
    source = arguments.input_dir if "input_dir" in arguments else arguments.lake_dir
    size_shuffles(spark, files.total_bytes(spark, source))
    result = arguments.run(spark, arguments)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=False)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--rows", type=int, default=20, help="result rows to show")
    common.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    scoped = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    scoped.add_argument("--year", type=year, help="a start year; blank for all")
    scoped.add_argument("--region", help="a region code such as US; blank for all")
    scoped.add_argument("--language", help="the language of titles (default: en)")
    scoped.add_argument("--include-unknown-language", action="store_true")

    parser = argparse.ArgumentParser(
        prog="kinolake", description="Build and query a movie lake."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        run, *positionals: str, with_scope: bool = False
    ) -> argparse.ArgumentParser:
        parents = [common, scoped] if with_scope else [common]
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, parents=parents, help=run.__doc__)
        command.set_defaults(run=run)
        for positional in positionals:
            command.add_argument(positional)
        return command

    build = add(_build, "input_dir", "lake_dir", with_scope=True)
    build.add_argument(
        "--resume", action="store_true", help="keep tables that are complete"
    )
    build.add_argument(
        "--tables", nargs="+", choices=TABLES, default=TABLES, metavar="TABLE"
    )
    build.add_argument(
        "--quoted-dumps", action="store_true", help="fields may stand in quotes"
    )
    build.add_argument(
        "--document-mode",
        type=str.upper,
        choices=DOCUMENT_MODES,
        default=DOCUMENT_MODES[0],
        help="keep an unreadable document as nulls, drop it, or fail",
    )
    build.add_argument(
        "--credits-per-movie", action="store_true", help="in a folder for each"
    )
    build.add_argument(
        "--keep-inputs", action="store_true", help="copy the inputs into the lake"
    )
    report = add(_report, "lake_dir", with_scope=True)
    report.add_argument("--by", choices=_REPORTS, default="votes")
    report.add_argument("--top", type=int, default=10)
    add(_daily, "input_dir", "lake_dir")
    add(_refresh_ratings, "input_dir", "lake_dir", with_scope=True)
    add(_status, "lake_dir")
    add(_audit, "lake_dir")
    add(_sql, "lake_dir", "statement")
    add(_convert, "input_dir", "typed_dir")
    add(_sync, "lake_dir", "export_dir")
    add(_compact, "input_dir").add_argument(
        "--target-mib",
        type=int,
        default=compaction.TARGET_BYTES >> 20,
        help="the size of a file",
    )
    add(_as_of, "input_dir", "history_dir", with_scope=True).add_argument(
        "instant", type=instant
    )
    query = add(_query, "name", "input_dir", with_scope=True)
    query.add_argument(
        "--output-dir", help="where a publishing or streaming query stores tables"
    )
    query.add_argument(
        "--every", help="keep a streaming query running, such as every '5 minutes'"
    )
    commands.add_parser("list", help="List the named queries.")

    arguments = parser.parse_args(argv)
    if arguments.command == "query":
        _validate_query_options(parser, arguments)
    return arguments


def year(setting: str) -> int | None:
    """The type of ``--year``: a number, or blank."""
    return Scope(year=setting).year


def instant(setting: str) -> datetime:
    """The type of a moment in ISO 8601 form. Without an offset it is in UTC."""
    moment = datetime.fromisoformat(setting)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _build(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Build the lake's tables from the inputs."""
    scope = _scope(arguments)
    earlier = Lake(spark, arguments.lake_dir).journal.current()
    if earlier and arguments.tables is not TABLES and not _has_scope(arguments):
        scope = Scope(**earlier.settings["scope"])
    lake = build_lake(
        spark,
        arguments.input_dir,
        arguments.lake_dir,
        scope,
        tables=arguments.tables,
        resume=arguments.resume,
        quoted_dumps=arguments.quoted_dumps,
        document_mode=arguments.document_mode,
        credits_per_movie=arguments.credits_per_movie,
        keep_inputs=arguments.keep_inputs,
    )
    return lake.status()


def _report(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Rank the movies of a built lake by votes or revenue."""
    return _REPORTS[arguments.by](
        Lake(spark, arguments.lake_dir), _scope(arguments), arguments.top
    )


def _daily(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Take in the day's deliveries and update all tables."""
    return run_daily(spark, arguments.input_dir, arguments.lake_dir)


def _refresh_ratings(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Put current ratings into one scope of the ratings fact."""
    lake = Lake(spark, arguments.lake_dir)
    scope = _scope(arguments)
    refresh_ratings(
        lake, Catalogue(spark, arguments.input_dir).table("rating_updates"), scope
    )
    return reports.top_voted(lake, scope)


def _status(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Show which tables are complete, and their sizes."""
    return Lake(spark, arguments.lake_dir).status()


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Check that the stored tables fit together."""
    return require_consistent(Lake(spark, arguments.lake_dir))


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run SQL on the lake's tables."""
    return Lake(spark, arguments.lake_dir).sql(arguments.statement)


def _convert(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Convert raw inputs to typed tables, which later jobs read much faster."""
    return (
        Catalogue(spark, arguments.input_dir).convert(arguments.typed_dir).row_counts()
    )


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Export the movie records that changed since the last export."""
    records = serving.build_serving_records(
        Lake(spark, arguments.lake_dir).masters().catalogue()
    )
    return (
        serving.export_changes(records, arguments.export_dir)
        .groupBy("change_kind")
        .count()
    )


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Merge the small files of any Parquet table."""
    compaction.recover(spark, arguments.input_dir)
    table = ParquetTable.discover(spark, arguments.input_dir)
    compaction.compact(table, arguments.target_mib << 20)
    return compaction.file_counts(table)


def _as_of(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Show the ratings and award places of a past instant, from a stored history."""
    history = RatingHistory(spark, arguments.history_dir)
    inputs = Catalogue(spark, arguments.input_dir)
    standings = history.standings(inputs, arguments.instant, _scope(arguments))
    return standings.orderBy(standings["award_place"].asc_nulls_last())


def _query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a named query on the inputs."""
    return all_queries()[arguments.name](
        spark, arguments.input_dir, **_query_options(arguments)
    )


def _validate_query_options(
    parser: argparse.ArgumentParser, arguments: argparse.Namespace
) -> None:
    query = all_queries().get(arguments.name)
    if query is None:
        parser.error(f"no query is named {arguments.name}; see 'kinolake list'")
    for option in (
        _query_options(arguments).keys() - inspect.signature(query).parameters.keys()
    ):
        parser.error(f"{arguments.name} takes no {option.replace('_', ' ')}")


def _query_options(arguments: argparse.Namespace) -> dict:
    given = {"output_dir": arguments.output_dir, "every": arguments.every}
    options = {name: value for name, value in given.items() if value}
    if _has_scope(arguments):
        options["scope"] = _scope(arguments)
    return options


def _has_scope(arguments: argparse.Namespace) -> bool:
    return any(name in arguments for name in _SCOPE_OPTIONS)


def _scope(arguments: argparse.Namespace) -> Scope:
    return Scope(
        **{name: vars(arguments)[name] for name in _SCOPE_OPTIONS if name in arguments}
    )
