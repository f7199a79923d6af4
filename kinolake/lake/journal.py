"""Persistent journal of build settings and per-table completion status."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from kinolake.sources import files


@dataclass(frozen=True)
class Build:
    """Metadata for one lake build. Its ``id`` is stable across attempts, rebuilds and daily runs.

    ``origins`` holds per-input overrides of the source in ``settings``, recorded by rebuilds.
    ``lagging`` lists the tables that may be stale relative to the master tables.
    """

    id: str
    settings: dict
    attempt: int = 1
    finished: bool = False
    origins: dict = field(default_factory=dict)
    lagging: Sequence[str] = ()


@dataclass(frozen=True)
class TableRecord:
    """The attempt that last wrote to a table, and whether the write completed."""

    build_id: str
    attempt: int
    complete: bool


class Journal:
    """Track state in one JSON file for the build and one per table, so tables can finish in any order.

    A table is marked incomplete before its files are modified, and complete after they are all
    written. A truncated journal record is treated as missing.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def current(self) -> Build | None:
        return self._load("build", Build) or self._load("build-copy", Build)

    def begin(self, settings: dict) -> None:
        """Start a new build, invalidating the completion status of all previously built tables."""
        self._store_build(Build(uuid.uuid4().hex, settings))

    def reopen(self, **changes: object) -> None:
        """Start a new attempt of the current build. Completed tables remain complete."""
        build = self.current()
        self._store_build(
            replace(build, attempt=build.attempt + 1, finished=False, **changes)
        )

    def finish(self, **changes: object) -> None:
        self._store_build(replace(self.current(), finished=True, **changes))

    def note_lagging(self, tables: Iterable[str]) -> None:
        build = self.current()
        self._store_build(replace(build, lagging=sorted({*build.lagging, *tables})))

    def has_settings(self, settings: dict) -> bool:
        build = self.current()
        return build is not None and build.settings == settings

    def mark(self, table: str, *, complete: bool) -> None:
        """Record a table's completion status in the current build, if there is one."""
        if build := self.current():
            self._store(table, TableRecord(build.id, build.attempt, complete))

    def completed_in(self, table: str) -> int | None:
        """Return the attempt that completed a table in the current build, or ``None``."""
        build = self.current()
        record = self._load(table, TableRecord)
        if build and record and record.complete and record.build_id == build.id:
            return record.attempt
        return None

    def vouches_for(self, table: str) -> bool:
        """Return True if the table is complete or no journal exists."""
        return self.completed_in(table) is not None or not files.exists(
            self.spark, self.folder
        )

    def _store_build(self, build: Build) -> None:
        # Write two copies sequentially so that one stays intact if a write is interrupted.
        self._store("build", build)
        self._store("build-copy", build)

    def _store(self, name: str, record: Build | TableRecord) -> None:
        files.write_text(
            self.spark, f"{self.folder}/{name}.json", json.dumps(asdict(record))
        )

    def _load(self, name: str, record_cls: type):
        text = files.read_text(self.spark, f"{self.folder}/{name}.json")
        try:
            return record_cls(**json.loads(text or ""))
        except json.JSONDecodeError:
            return None
