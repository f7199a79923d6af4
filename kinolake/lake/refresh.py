"""Incremental updates to an existing lake: the daily run and a fast ratings-only refresh."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinolake.ingest import ratings
from kinolake.ingest.masters import MasterTables, load_available_deliveries
from kinolake.lake.contents import TABLE_INPUTS, UPSTREAM_TABLES, TablePlans
from kinolake.lake.layouts import TABLES
from kinolake.lake.store import Lake
from kinolake.operators.changes import fingerprint, compare_row_counts
from kinolake.operators.checks import EmptyTableError
from kinolake.operators.joins import anti_join, semi_join, skew_join, union_all
from kinolake.scope import Scope
from kinolake.session import run_concurrently
from kinolake.sources.catalogue import Catalogue, with_lake_names
from kinolake.sources.schemas import BIGINT, NAME_ID, STRING, TITLE_ID, schema
from kinolake.sources.scratch import Scratch
from kinolake.sources.tables import literal_table

log = logging.getLogger(__name__)


class TableChange(NamedTuple):
    """A table's row counts for one run. An updated row counts as both added and removed."""

    table_name: str
    rows_before: int
    rows_after: int
    rows_added: int
    rows_removed: int


_TABLE_CHANGES_SCHEMA = schema(
    table_name=STRING, **dict.fromkeys(TableChange._fields[1:], BIGINT)
)
# The key column used to propagate each table's changes to its downstream tables.
_PROPAGATED_KEYS = {
    "movies_titles": TITLE_ID,
    "tmdb_movies": "imdb_id",
    "movies_principal_crew": NAME_ID,
}


def run_daily(spark: SparkSession, input_dir: str, lake_dir: str) -> DataFrame:
    """Run :func:`apply_deliveries` on the deliveries available in ``input_dir``."""
    lake = Lake(spark, lake_dir)
    lake.require_build()
    return apply_deliveries(
        lake, load_available_deliveries(Catalogue(spark, input_dir))
    )


def apply_deliveries(lake: Lake, deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Merge deliveries into the master tables and incrementally update the seven lake tables.

    The result matches a full rebuild from the masters. Only titles and people changed by a merge
    are recomputed, and only partitions whose rows differ are rewritten. The journal records which
    tables may be stale, e.g. after an interrupted run; the next run diffs those in full.
    Returns a :class:`TableChange` row for each table.
    """
    build = lake.require_build()
    masters = lake.masters()
    lake.journal.reopen(lagging=TABLES)
    run_id = f"{datetime.now(timezone.utc):%Y-%m-%dT%H%M%S}-{build.attempt}"
    changed_ids = masters.take_in(deliveries, f"{lake.path}/quarantine/{run_id}")

    plans = TablePlans(masters.catalogue(), lake, Scope(**build.settings["scope"]))
    incomplete = {name for name in TABLES if not lake.is_complete(name)}
    maybe_stale = {
        *build.lagging,
        *incomplete,
        *(n for n in TABLES if incomplete & set(UPSTREAM_TABLES[n])),
    }
    with Scratch(lake.spark, "daily") as scratch:
        update_table = _IncrementalUpdate(
            lake, masters, plans, changed_ids, maybe_stale, scratch
        ).of_table
        # Update the titles first: nothing may be written if that table would end up empty.
        changes = [update_table(TABLES[0])]
        changes += run_concurrently(
            lake.spark, update_table, TABLES[1:], after=UPSTREAM_TABLES
        )
    lake.journal.finish(lagging=())
    return literal_table(lake.spark, changes, _TABLE_CHANGES_SCHEMA)


def refresh_ratings(lake: Lake, updates: DataFrame, scope: Scope) -> None:
    """Upsert ``updates`` into the ratings master and refresh the fact partitions in ``scope``.

    The master keeps the latest rating per title, so neither a late-arriving batch nor a daily run
    reverts it. Other partitions are neither read nor written; the next daily run updates them.
    If the write is interrupted, the fact table stays incomplete until that run or a rebuild.
    """
    existing = lake.read("movies_ratings").where(scope.covers_partition())
    if lake.journal.current():
        lake.journal.note_lagging(["movies_ratings"])
        master = lake.masters().table("title_ratings")
    else:
        master = ratings.rating_table(lake.spark, f"{lake.path}/masters/readings")
    ratings.upsert(master, updates)

    measures = ["imdb_total_votes", "imdb_avg_rating"]
    upserted = with_lake_names(master.read().where(F.col("update_id").isNotNull()))
    latest_ratings = upserted.select(TITLE_ID, F.struct(*measures).alias("reading"))
    current_values = F.coalesce("reading", F.struct(*measures))
    refreshed = skew_join(existing, latest_ratings, TITLE_ID, "left").withColumns(
        {measure: current_values[measure] for measure in measures}
    )
    with lake.writing("movies_ratings") as table:
        table.replace_partitions(refreshed)


class _IncrementalUpdate:
    """Updates the tables for one run, recording each table's changed IDs in ``changed_ids``."""

    def __init__(
        self,
        lake: Lake,
        masters: MasterTables,
        plans: TablePlans,
        changed_ids: dict[str, DataFrame],
        maybe_stale: set[str],
        scratch: Scratch,
    ) -> None:
        self._lake = lake
        self._masters = masters
        self._contents = plans
        self._changed_ids = changed_ids
        self._doubtful = maybe_stale
        self._scratch = scratch

    def of_table(self, name: str) -> TableChange:
        upstream_changes = [
            self._changed_ids[n]
            for n in TABLE_INPUTS[name] + UPSTREAM_TABLES[name]
            if n in self._changed_ids
        ]
        is_complete = self._lake.is_complete(name)
        rows_before = self._lake.read(name).count() if is_complete else 0
        if not is_complete:
            added, removed = self._rebuild(name), 0
        elif name in self._doubtful:
            added, removed = self._correct(name, None, rows_before)
        elif upstream_changes:
            added, removed = self._correct(
                name, self._affected(name, upstream_changes), rows_before
            )
        else:
            added = removed = 0
        change = TableChange(
            name, rows_before, rows_before + added - removed, added, removed
        )
        log.info("%s", change)
        return change

    def _affected(self, name: str, upstream_changes: list[DataFrame]) -> DataFrame:
        """Return the changed IDs that exist in the table or are eligible to be added.

        Several joins broadcast these IDs, so they are first filtered with a sort-merge join.
        """
        table = self._lake.table(name)
        key = table.layout.schema.names[0]
        ids = union_all(df.toDF(key) for df in upstream_changes).distinct()
        if (eligible := self._contents.eligible(name)) is not None:
            candidate_ids = union_all([table.read().select(key), eligible]).distinct()
            ids = ids.join(candidate_ids.hint("merge"), key, "left_semi")
        return self._scratch.materialize(ids)

    def _rebuild(self, name: str) -> int:
        if name == "movies_titles":
            self._contents.require_titles()
        with self._lake.writing(name) as table:
            return table.replace(self._contents.of(name)).read().count()

    def _correct(
        self, name: str, ids: DataFrame | None, rows_before: int
    ) -> tuple[int, int]:
        """Recompute the rows for ``ids`` (all if None); return the added and removed counts."""
        table = self._lake.table(name)
        existing = (
            table.read() if ids is None else semi_join(table.read(), ids, ids.columns)
        )
        inputs = {
            source: self._masters.rows(source, ids) for source in TABLE_INPUTS[name]
        }
        recomputed = self._scratch.materialize(self._contents.of(name, ids, **inputs))
        propagated_key = (
            F.col(_PROPAGATED_KEYS[name]) if name in _PROPAGATED_KEYS else F.lit("")
        )
        diff_keys = [
            table.layout.folder().alias("_folder"),
            propagated_key.alias("id"),
            fingerprint(existing.columns).alias("row"),
        ]
        counts = compare_row_counts(
            existing.select(*diff_keys), recomputed.select(*diff_keys)
        )
        counts = counts.select(
            "_folder", "id", (F.col("after") - F.col("before")).alias("gain")
        )
        diff = self._scratch.materialize(counts.where("gain != 0"))

        # Safe to collect: one row per changed partition is smaller than Spark's own file listing.
        change_aggs = (
            F.sum(F.greatest(sign * F.col("gain"), F.lit(0))) for sign in (1, -1)
        )
        partition_changes = diff.groupBy("_folder").agg(*change_aggs).collect()
        added, removed = (sum(row[i] for row in partition_changes) for i in (1, 2))
        if name == "movies_titles" and rows_before + added == removed:
            raise EmptyTableError(
                "the deliveries would leave movies_titles without rows"
            )
        if partition_changes:
            self._changed_ids[name] = diff.select("id")
            if table.layout.partition_by:
                recomputed = semi_join(
                    recomputed.select("*", diff_keys[0]), diff, "_folder"
                )
            self._rewrite(
                name, recomputed, ids, [tuple(row[0]) for row in partition_changes]
            )
        return added, removed

    def _rewrite(
        self, name: str, df: DataFrame, ids: DataFrame | None, partitions: list[tuple]
    ) -> None:
        """Overwrite ``partitions`` with ``df``, preserving existing rows for other IDs."""
        with self._lake.writing(name) as table:
            is_partitioned = bool(table.layout.partition_by)
            if ids is not None and name == "tmdb_movies":
                df = self._contents.of(name)
            elif ids is not None:
                existing = table.read_partitions(partitions if is_partitioned else None)
                df = union_all([anti_join(existing, ids, ids.columns), df])
            if is_partitioned:
                table.replace_partitions(df, emptying=partitions)
            else:
                table.replace(df)
