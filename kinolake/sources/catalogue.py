"""Unified access to the input tables in a folder, regardless of file format."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinolake.operators.joins import union_all
from kinolake.session import run_concurrently
from kinolake.sources import files
from kinolake.sources.documents import read_crawl, read_documents
from kinolake.sources.dumps import read_dump, read_dump_lines
from kinolake.sources.schemas import (
    DOCUMENT,
    INPUT_SCHEMAS,
    LAKE_NAMES,
    TITLE_ID,
    schema,
)
from kinolake.sources.tables import Layout, ParquetTable

DUMPS = (
    "title_basics",
    "title_akas",
    "title_ratings",
    "title_principals",
    "name_basics",
)
BUILD_INPUTS = (*DUMPS, "tmdb_raw")

# Path of each raw input, relative to the input folder.
RAW_PATHS = {
    "title_basics": "imdb/title.basics.tsv.gz",
    "title_akas": "imdb/title.akas.tsv.gz",
    "title_ratings": "imdb/title.ratings.tsv.gz",
    "title_principals": "imdb/title.principals.tsv.gz",
    "name_basics": "imdb/name.basics.tsv.gz",
    "tmdb_raw": "tmdb/movies_list",
    "tmdb_files": "deliveries/crawl",
    "rating_updates": "deliveries/ratings",
    "title_dump_lines": "deliveries/title.basics.tsv.gz",
    "aka_changes": "deliveries/akas",
    "credit_changes": "deliveries/credits",
    "name_changes": "deliveries/names",
}


def is_movie() -> Column:
    """Return a predicate matching non-adult feature films, the titles the lake covers."""
    return (F.col("title_type") == "movie") & (F.col("is_adult") == 0)


def with_lake_names(df: DataFrame) -> DataFrame:
    """Rename source columns to their lake names, so join keys are named consistently."""
    return df.toDF(*[LAKE_NAMES.get(name, name) for name in df.columns])


@dataclass(frozen=True)
class Catalogue:
    """The input tables in ``folder``.

    Each input is read from the typed table ``<name>.parquet`` if it exists, and otherwise from
    its raw path in :data:`RAW_PATHS`. Inputs are opened lazily. ``quoted_dumps`` and
    ``document_mode`` are passed to the raw file readers.
    """

    spark: SparkSession
    folder: str
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    quoted_dumps: bool = False
    document_mode: str = "PERMISSIVE"

    def with_tables(self, **tables: DataFrame) -> Catalogue:
        """Return a copy with the given inputs overridden, for example by their merged state."""
        return replace(self, overrides=ChainMap(tables, self.overrides))

    def typed_path(self, name: str) -> str | None:
        path = f"{self.folder}/{name}.parquet"
        return path if files.exists(self.spark, path) else None

    def raw_path(self, name: str) -> str:
        return f"{self.folder}/{RAW_PATHS[name]}"

    def has(self, name: str) -> bool:
        return bool(self.typed_path(name)) or files.exists(
            self.spark, self.raw_path(name)
        )

    def table(self, name: str, columns: Sequence[str] = ()) -> DataFrame:
        """Read an input with its source column names, selecting only ``columns`` if given."""
        input_schema = INPUT_SCHEMAS[name]
        read_schema = schema(
            *[input_schema[column] for column in columns or input_schema.names]
        )
        if (override_df := self.overrides.get(name)) is not None:
            return override_df.select(*read_schema.names)
        if parquet_path := self.typed_path(name):
            return self.spark.read.schema(read_schema).parquet(parquet_path)

        path = self.raw_path(name)
        if not files.exists(self.spark, path):
            raise FileNotFoundError(
                f"found neither {path} nor {self.folder}/{name}.parquet"
            )
        match name:
            case "tmdb_raw":
                return read_documents(self.spark, path, read_schema, self.document_mode)
            case "tmdb_files":
                return read_crawl(self.spark, path).select(*read_schema.names)
            case "rating_updates" | "aka_changes" | "credit_changes" | "name_changes":
                return self.spark.read.schema(read_schema).parquet(path)
            case "title_dump_lines":
                return read_dump_lines(self.spark, path).select(*read_schema.names)
            case _:
                return read_dump(
                    self.spark, path, read_schema, quoted=self.quoted_dumps
                )

    def convert(self, folder: str, names: Sequence[str] = BUILD_INPUTS) -> Catalogue:
        """Write inputs as typed Parquet tables in ``folder`` and return a catalogue for it.

        Useful when many jobs read the same raw files: Parquet can be split and pruned, unlike
        gzipped text and small JSON files.
        """

        def write_table(name: str) -> None:
            layout = Layout(INPUT_SCHEMAS[name], compact=True)
            ParquetTable(self.spark, f"{folder}/{name}.parquet", layout).replace(
                self.table(name)
            )

        run_concurrently(self.spark, write_table, names)
        return Catalogue(self.spark, folder)

    def row_counts(self, names: Sequence[str] = BUILD_INPUTS) -> DataFrame:
        """Return the ``row_count`` of each input."""
        return union_all(
            self.table(name).agg(
                F.lit(name).alias("table_name"), F.count("*").alias("row_count")
            )
            for name in names
        )

    def titles(self) -> DataFrame:
        """Return one row per title, across all title types."""
        columns = [
            name for name in INPUT_SCHEMAS["title_basics"].names if name != "endyear"
        ]
        return with_lake_names(self.table("title_basics", columns))

    def movies(self) -> DataFrame:
        """Return one row per non-adult movie."""
        return self.titles().where(is_movie())

    def akas(self, *extra_columns: str) -> DataFrame:
        """Return alternative and localized titles ("also known as"), including duplicates."""
        columns = [
            "titleid",
            "ordering",
            "title",
            "region",
            "language",
            "isoriginaltitle",
        ]
        return with_lake_names(self.table("title_akas", [*columns, *extra_columns]))

    def ratings(self) -> DataFrame:
        """Return one row per rated title."""
        return with_lake_names(self.table("title_ratings"))

    def credits(self) -> DataFrame:
        """Return one row per cast or crew credit, including duplicates."""
        return with_lake_names(self.table("title_principals"))

    def people(self) -> DataFrame:
        """Return one row per person."""
        return with_lake_names(self.table("name_basics"))

    def documents(self, *extra_columns: str) -> DataFrame:
        """Return one row per TMDB document. A title may have zero or more documents."""
        documents_df = self.table("tmdb_raw", [*DOCUMENT.names, *extra_columns])
        return documents_df.withColumnRenamed("imdb_id", TITLE_ID)

    def rating_updates(self) -> DataFrame:
        """Return one row per rating update received, including duplicate deliveries."""
        return with_lake_names(self.table("rating_updates"))
