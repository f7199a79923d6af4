"""Storage access for a lake: its tables, journal and size statistics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinolake.ingest.masters import MasterTables
from kinolake.lake.journal import Build, Journal
from kinolake.lake.layouts import (
    CREDITS_BY_MOVIE_LAYOUT,
    LAYOUTS,
    REGION_AND_YEAR,
    TABLES,
)
from kinolake.operators.joins import union_all
from kinolake.sources.catalogue import Catalogue
from kinolake.sources.schemas import BOOLEAN, INT, STRING, schema
from kinolake.sources.tables import ParquetTable, empty_table, literal_table

_TABLE_IDS_SCHEMA = schema(table_name=STRING, id=STRING)
_TABLE_STATES_SCHEMA = schema(table_name=STRING, readable=BOOLEAN, attempt=INT)


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing, partially written, or left over from an earlier build."""


class Lake:
    """The seven tables under ``path``, each stored in a directory named after the table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.journal = Journal(spark, f"{self.path}/_journal")

    def table(self, name: str) -> ParquetTable:
        """Return a handle to a table, regardless of its status in the journal."""
        build = self.journal.current() if name == "movies_principal_crew" else None
        partition_by_movie = build and build.settings.get("credits_per_movie")
        layout = CREDITS_BY_MOVIE_LAYOUT if partition_by_movie else LAYOUTS[name]
        return ParquetTable(self.spark, f"{self.path}/{name}", layout)

    def require_build(self) -> Build:
        if build := self.journal.current():
            return build
        raise IncompleteTableError(f"{self.path} holds no build")

    def masters(self) -> MasterTables:
        """Return the current build's master tables: its inputs with deliveries merged in."""
        build = self.require_build()

        def get_source_catalogue(name: str) -> Catalogue:
            return Catalogue(
                self.spark, **build.origins.get(name, build.settings["origin"])
            )

        return MasterTables(
            self.spark, f"{self.path}/masters/{build.id}", get_source_catalogue
        )

    def is_complete(self, name: str) -> bool:
        return self.journal.completed_in(name) is not None and self.table(name).exists()

    def is_readable(self, name: str) -> bool:
        """Return True if the table is complete. Without a journal (e.g. when another tool built
        the lake), every existing table is assumed to be complete.
        """
        return self.table(name).exists() and self.journal.vouches_for(name)

    def readable_tables(self) -> list[str]:
        return [name for name in TABLES if self.is_readable(name)]

    def read(self, name: str) -> DataFrame:
        """Read a table. Raises :class:`IncompleteTableError` instead of returning partial data."""
        if not self.is_readable(name):
            raise IncompleteTableError(
                f"{name} in {self.path} is missing or incomplete"
            )
        return self.table(name).read()

    @contextmanager
    def writing(self, name: str) -> Iterator[ParquetTable]:
        """Yield a table for writing. It is marked complete again only if the block succeeds."""
        self.journal.mark(name, complete=False)
        yield self.table(name)
        self.journal.mark(name, complete=True)

    def view(self, name: str) -> DataFrame:
        """Read a table and register it as a temp view of the same name."""
        df = self.read(name)
        df.createOrReplaceTempView(name)
        return df

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run SQL on the readable tables, binding ``parameters`` to markers such as ``:region``."""
        for name in TABLES:
            if self.is_readable(name):
                self.view(name)
            else:
                # A stale view from another lake must not mask a missing table.
                self.spark.catalog.dropTempView(name)
        return self.spark.sql(statement, args=parameters)

    def status(self) -> DataFrame:
        """Return each table's ``row_count``, ``id_count`` (distinct IDs in its first column) and
        the build ``attempt`` that completed it. All are null for an unreadable table.
        """
        readable = self.readable_tables()
        id_dfs = [
            self.table(name)
            .read()
            .select(F.lit(name), F.col(LAYOUTS[name].schema.names[0]).cast("string"))
            .toDF(*_TABLE_IDS_SCHEMA.names)
            for name in readable
        ]
        table_counts = (
            union_all([empty_table(self.spark, _TABLE_IDS_SCHEMA), *id_dfs])
            .groupBy("table_name")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("id").alias("id_count"),
            )
        )
        states = [
            (name, name in readable, self.journal.completed_in(name)) for name in TABLES
        ]
        count_cols = [
            F.when(F.col("readable"), F.zeroifnull(col_name)).alias(col_name)
            for col_name in ("row_count", "id_count")
        ]
        return (
            literal_table(self.spark, states, _TABLE_STATES_SCHEMA)
            .join(table_counts, "table_name", "left")
            .select("table_name", *count_cols, "attempt")
        )

    def partition_sizes(self) -> DataFrame:
        """Count rows by table, region and year. Other layouts get one row with null region/year."""

        def count_rows(name: str) -> DataFrame:
            partition_cols = (
                REGION_AND_YEAR if LAYOUTS[name].partition_by == REGION_AND_YEAR else ()
            )
            counts = (
                self.read(name)
                .groupBy(*partition_cols)
                .agg(F.count("*").alias("row_count"))
            )
            return counts.withColumn("table_name", F.lit(name))

        return union_all(map(count_rows, TABLES)).select(
            "table_name", *REGION_AND_YEAR, "row_count"
        )
