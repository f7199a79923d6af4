"""Master tables: the six build inputs with all deliveries to date merged in."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinolake.ingest import crawl, ratings, records, title_dump
from kinolake.operators.joins import anti_join, union_all
from kinolake.session import run_concurrently
from kinolake.sources.catalogue import Catalogue
from kinolake.sources.schemas import INPUT_SCHEMAS
from kinolake.sources.scratch import new_scratch_path
from kinolake.sources.versioned import VersionedTable


class _MasterSpec(NamedTuple):
    """Storage and merge configuration for one input.

    ``merge`` takes the table, the delivery and a quarantine path, and returns the changed title,
    document or person ids. ``version`` names a column that is non-null in rows from a delivery.
    """

    delivery_name: str
    open_table: Callable[[SparkSession, str], VersionedTable]
    merge: Callable[[VersionedTable, DataFrame, str], DataFrame]
    version: str | None


def _merge_title_dump(
    table: VersionedTable, lines: DataFrame, quarantine_path: str
) -> DataFrame:
    accepted_path = new_scratch_path(table.spark, "title-dump")
    parsed_df = title_dump.ingest(lines, accepted_path, quarantine_path)
    return title_dump.merge(table, parsed_df).select("tconst")


def _merge_crawl(
    table: VersionedTable, files: DataFrame, quarantine_path: str
) -> DataFrame:
    return crawl.upsert(table, files, quarantine_path).select("id")


def _merge_ratings(
    table: VersionedTable, updates: DataFrame, _quarantine_path: str
) -> DataFrame:
    return ratings.upsert(table, updates).select("tconst")


def _merge_records(
    table: VersionedTable, changes: DataFrame, _quarantine_path: str
) -> DataFrame:
    return records.merge(table, changes).select(table.key[0])


_MASTER_SPECS = {
    "title_basics": _MasterSpec(
        "title_dump_lines", title_dump.title_table, _merge_title_dump, None
    ),
    "tmdb_raw": _MasterSpec(
        "tmdb_files", crawl.document_table, _merge_crawl, "file_name"
    ),
    "title_ratings": _MasterSpec(
        "rating_updates", ratings.rating_table, _merge_ratings, "update_id"
    ),
    **{
        kind.input_name: _MasterSpec(
            kind.delivery_name, kind.table, _merge_records, "change_id"
        )
        for kind in records.RECORD_KINDS
    },
}
DELIVERY_NAMES = tuple(spec.delivery_name for spec in _MASTER_SPECS.values())


def load_available_deliveries(
    catalogue: Catalogue, names: Iterable[str] = DELIVERY_NAMES
) -> dict[str, DataFrame]:
    """Load the named deliveries, skipping any that are missing from the catalogue."""
    return {name: catalogue.table(name) for name in names if catalogue.has(name)}


class MasterTables(Mapping[str, DataFrame]):
    """Mapping from input name to its current rows, stored under ``folder``.

    Each master table is loaded lazily from the catalogue that ``origin`` returns for its name.
    """

    def __init__(
        self, spark: SparkSession, folder: str, origin: Callable[[str], Catalogue]
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._origin = origin
        self._tables = {
            name: spec.open_table(spark, f"{folder}/{name}")
            for name, spec in _MASTER_SPECS.items()
        }
        self._loading = {name: threading.Lock() for name in _MASTER_SPECS}

    def __getitem__(self, name: str) -> DataFrame:
        return self.rows(name)

    def __iter__(self) -> Iterator[str]:
        return iter(_MASTER_SPECS)

    def __len__(self) -> int:
        return len(_MASTER_SPECS)

    def rows(self, name: str, ids: DataFrame | None = None) -> DataFrame:
        """Return an input's current rows, optionally filtered by title, document or person ``ids``."""
        df = self.table(name).read(ids)
        return df.where(records.is_not_deleted()) if "deleted" in df.columns else df

    def catalogue(self) -> Catalogue:
        return Catalogue(self._spark, self._folder, self)

    def is_loaded(self, name: str) -> bool:
        return self._tables[name].exists()

    def table(self, name: str) -> VersionedTable:
        with self._loading[name]:
            if not self.is_loaded(name):
                self._tables[name].replace(self._read_input(name, self._origin(name)))
        return self._tables[name]

    def reload(self, name: str, catalogue: Catalogue) -> None:
        """Reload an input from ``catalogue``, giving precedence to rows merged from deliveries.

        This is a no-op for titles, since each title delivery is a full snapshot.
        """
        table = self._tables[name]
        version_column = _MASTER_SPECS[name].version
        if version_column:
            delivered_df = table.read().where(F.col(version_column).isNotNull())
            base_df = anti_join(
                self._read_input(name, catalogue), delivered_df, table.key
            )
            table.replace(union_all([base_df, delivered_df]))

    def take_in(
        self, deliveries: Mapping[str, DataFrame], quarantine_dir: str
    ) -> dict[str, DataFrame]:
        """Merge deliveries and return the changed ids for each input that changed.

        Empty deliveries are skipped so that an empty dump deletes nothing.
        """

        def merge_delivery(name: str) -> DataFrame | None:
            spec = _MASTER_SPECS[name]
            delivery_df = deliveries.get(spec.delivery_name)
            if delivery_df is None or delivery_df.isEmpty():
                return None
            quarantine_path = f"{quarantine_dir}/{spec.delivery_name}"
            changed_ids = spec.merge(self.table(name), delivery_df, quarantine_path)
            return None if changed_ids.isEmpty() else changed_ids

        changes = zip(
            _MASTER_SPECS, run_concurrently(self._spark, merge_delivery, _MASTER_SPECS)
        )
        return {name: ids for name, ids in changes if ids is not None}

    def _read_input(self, name: str, catalogue: Catalogue) -> DataFrame:
        stored_columns = self._tables[name].schema.names
        return catalogue.table(
            name, [col for col in INPUT_SCHEMAS[name].names if col in stored_columns]
        )
