"""Build the seven lake tables from the six raw inputs."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from kinolake.lake.contents import TABLE_INPUTS, UPSTREAM_TABLES, TablePlans
from kinolake.lake.layouts import TABLES
from kinolake.lake.store import IncompleteTableError, Lake
from kinolake.scope import WORLDWIDE, Scope
from kinolake.session import run_concurrently
from kinolake.sources.catalogue import Catalogue
from kinolake.sources.schemas import DOCUMENT
from kinolake.sources.scratch import Scratch

log = logging.getLogger(__name__)


def build_lake(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str,
    scope: Scope = WORLDWIDE,
    *,
    tables: Iterable[str] = TABLES,
    resume: bool = False,
    allow_empty: bool = False,
    quoted_dumps: bool = False,
    document_mode: str = "PERMISSIVE",
    credits_per_movie: bool = False,
    keep_inputs: bool = False,
) -> Lake:
    """Overwrite ``tables`` with the input data selected by ``scope``.

    If ``tables`` is a proper subset and the lake has a build with the same scope, this is a partial
    rebuild: the tables are rebuilt from their stored upstream tables, only their direct inputs are
    opened, and all other tables stay readable unless they are downstream of a rebuilt one.
    Otherwise a new build starts, which also includes the upstream tables. With ``resume``, tables
    completed by a previous attempt with the same settings are skipped.

    Nothing is written if the title dimension would be empty (unless ``allow_empty`` is set), if an
    input or a stored table is missing, or if ``document_mode`` is ``FAILFAST`` and a document is
    malformed. ``quoted_dumps`` is for dumps that enclose fields in double quotes, and
    ``credits_per_movie`` partitions the credits by movie. ``keep_inputs`` copies the inputs into
    the lake so that daily runs never need to read ``input_dir``.
    """
    lake, tables = Lake(spark, lake_dir), set(tables)
    origin = {
        "folder": input_dir,
        "quoted_dumps": quoted_dumps,
        "document_mode": document_mode,
    }
    settings = {
        "origin": origin,
        "scope": asdict(scope),
        "credits_per_movie": credits_per_movie,
    }
    previous_build = lake.journal.current()
    resuming = resume and lake.journal.has_settings(settings)
    rebuilding = (
        previous_build
        and previous_build.settings["scope"] == asdict(scope)
        and tables < set(TABLES)
    )

    if resuming:
        tables = {name for name in _with_upstream(tables) if not lake.is_complete(name)}
    elif rebuilding:
        tables |= _with_upstream(tables) & _get_downstream_tables(tables)
        _require_complete_tables(
            lake,
            {upstream for name in tables for upstream in UPSTREAM_TABLES[name]}
            - tables,
        )
    else:
        tables = _with_upstream(tables)
    pending_tables = sorted(tables, key=TABLES.index)

    with Scratch(spark, "build") as scratch:
        catalogue = Catalogue(spark, **origin)
        input_names = sorted(
            {input_name for name in pending_tables for input_name in TABLE_INPUTS[name]}
        )
        master_names = [
            n
            for n in input_names
            if (resuming or rebuilding) and lake.masters().is_loaded(n)
        ]
        raw_names = [name for name in input_names if name not in master_names]
        inputs = _open(catalogue, raw_names, scratch) | _load_inputs_with_deliveries(
            lake, catalogue, master_names
        )
        plans = TablePlans(catalogue.with_tables(**inputs), lake, scope)
        plans.share_titles(pending_tables, scratch)
        if "movies_titles" in pending_tables and not allow_empty:
            plans.require_titles()

        if resuming or rebuilding:
            rebuilds_credits = "movies_principal_crew" in tables
            layout_settings = (
                {"credits_per_movie": credits_per_movie} if rebuilds_credits else {}
            )
            lake.journal.reopen(
                settings=previous_build.settings | layout_settings,
                origins=previous_build.origins | dict.fromkeys(raw_names, origin),
            )
            for name in tables | _get_downstream_tables(tables):
                lake.journal.mark(name, complete=False)
        else:
            lake.journal.begin(settings)

        def write_table(name: str) -> None:
            # Materialize per-movie credits: rereading them for crew names would open a file per movie.
            has_small_partitions = lake.table(name).layout.small_folders
            df = plans.share(name, scratch) if has_small_partitions else plans.of(name)
            with lake.writing(name) as table:
                table.replace(df)
            log.info("stored %s", table.path)

        run_concurrently(spark, write_table, pending_tables, after=UPSTREAM_TABLES)
    if keep_inputs:
        run_concurrently(spark, lake.masters().table, raw_names)
    if all(map(lake.is_complete, TABLES)):
        lake.journal.finish()
    return lake


def _open(
    catalogue: Catalogue, names: list[str], scratch: Scratch
) -> dict[str, DataFrame]:
    """Open inputs eagerly so that errors surface before the lake is modified."""

    def open_input(name: str) -> DataFrame:
        if name != "tmdb_raw":
            return catalogue.table(name)
        documents_df = catalogue.table(name, DOCUMENT.names)
        fail_fast = catalogue.document_mode == "FAILFAST"
        return scratch.materialize(documents_df) if fail_fast else documents_df

    return dict(zip(names, run_concurrently(catalogue.spark, open_input, names)))


def _load_inputs_with_deliveries(
    lake: Lake, catalogue: Catalogue, names: list[str]
) -> dict[str, DataFrame]:
    """Load inputs with their deliveries applied, so that a rebuild never reverts a daily run."""
    for name in filter(catalogue.has, names):
        lake.journal.note_lagging(
            table for table in TABLES if name in TABLE_INPUTS[table]
        )
        lake.masters().reload(name, catalogue)
    return {name: lake.masters()[name] for name in names}


def _require_complete_tables(lake: Lake, names: Collection[str]) -> None:
    if incomplete_tables := sorted(
        name for name in names if not lake.is_complete(name)
    ):
        raise IncompleteTableError(
            f"{', '.join(incomplete_tables)} in {lake.path} must be built first"
        )


def _with_upstream(tables: Iterable[str]) -> set[str]:
    return {
        table
        for name in tables
        for table in (name, *_with_upstream(UPSTREAM_TABLES[name]))
    }


def _get_downstream_tables(tables: set[str]) -> set[str]:
    return {name for name in TABLES if tables & _with_upstream(UPSTREAM_TABLES[name])}
