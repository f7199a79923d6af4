r"""Read and write IMDb dumps: gzipped UTF-8 TSV with a header, ``\N`` for null and no quoting.

A dump is a single file or a folder of part files with the same header. Gzip is not splittable, so
each file is read by one task, and very large dumps should be split into part files.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kinolake.sources.schemas import STRING

NULL_MARKER = "\\N"

# Titles may start with an unmatched quote, so quoting is disabled. Spark always uses a quote
# character (NUL if left empty), so use a line break, which cannot appear in a field.
_NO_QUOTING = "\r"
_CSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": _NO_QUOTING,
    "encoding": "UTF-8",
}
_OFFSET_BITS = 42
_BLOCK_BITS = 12


class MissingColumnError(ValueError):
    """Raised when a dump's header is missing a required column."""


def read_dump_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of a dump as strings, preserving null markers."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).fillna("")


def read_dump_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump using schema inference, which costs an extra pass over the data."""
    return spark.read.options(
        **_CSV_OPTIONS, nullValue=NULL_MARKER, inferSchema=True
    ).csv(path)


def read_dump(
    spark: SparkSession, path: str, schema: StructType, *, quoted: bool = False
) -> DataFrame:
    """Read the columns in ``schema``, matching header names regardless of order or case.

    Extra columns and blank lines are skipped, and values that fail to parse become null.
    Set ``quoted`` for re-exported files that enclose fields in double quotes and
    backslash-escape embedded quotes and backslashes.
    """
    csv_options = {**_CSV_OPTIONS, "quote": '"' if quoted else _NO_QUOTING}
    header = spark.read.options(**csv_options).csv(path).columns
    header_lookup = {name.lower(): name for name in header}
    missing_columns = [
        name for name in schema.names if name.lower() not in header_lookup
    ]
    if missing_columns:
        raise MissingColumnError(f"{path} has no column {', '.join(missing_columns)}")

    types = {field.name.lower(): field.dataType for field in schema}
    read_schema = StructType(
        [StructField(name, types.get(name.lower(), STRING)) for name in header]
    )
    reader = spark.read.options(
        **csv_options, nullValue=NULL_MARKER, enforceSchema=False
    )
    df = reader.csv(path, read_schema)
    return df.select(
        *[F.col(header_lookup[name.lower()]).alias(name) for name in schema.names]
    )


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of a dump, rebalanced in blocks so they can be parsed in parallel.

    ``line_no`` increases monotonically within and across part files, but is not consecutive.
    Files are ordered by a natural sort of their names, so ``part-9`` precedes ``part-10``.
    """
    text_df = spark.read.text(path)
    uris = pa.array(sorted(text_df.inputFiles(), key=_natural_sort_key), pa.string())
    # One row per file, built from the listing already held on the driver.
    parts_df = spark.createDataFrame(
        pa.table({"uri": uris, "part": np.arange(len(uris))})
    )
    # Each line is at least one byte, so split offset + row index never overlaps the next split.
    offset = (
        F.col("_metadata.file_block_start") + F.monotonically_increasing_id() % 2**33
    )
    lines_df = text_df.select(
        F.input_file_name().alias("uri"),
        offset.alias("offset"),
        F.col("value").alias("line_text"),
    )
    line_no = F.shiftleft("part", _OFFSET_BITS) + F.col("offset") + 1
    return (
        lines_df.join(F.broadcast(parts_df), "uri")
        .select(line_no.alias("line_no"), "line_text")
        .withColumn("block", F.shiftright("line_no", _BLOCK_BITS))
        .hint("rebalance", "block")
        .drop("block")
    )


def write_dump(
    df: DataFrame, path: str, *, quoted: bool = False, **options: str
) -> None:
    """Write a dump as part files in a new folder. Strings must not contain tabs or line breaks."""
    if quoted:
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        df = df.withColumns(
            {name: _quote_if_needed(F.col(name)) for name in string_columns}
        )
    df.write.options(
        **_CSV_OPTIONS,
        nullValue=NULL_MARKER,
        compression="gzip",
        comment=_NO_QUOTING,  # Otherwise a row that starts with "#" would be quoted.
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **options,
    ).csv(path)


def _quote_if_needed(text: Column) -> Column:
    escaped = F.regexp_replace(text, r'(["\\])', r"\\$1")
    return F.when(
        text.contains('"'), F.concat(F.lit('"'), escaped, F.lit('"'))
    ).otherwise(text)


def _natural_sort_key(name: str) -> list[str | int]:
    return [
        int(token) if i % 2 else token
        for i, token in enumerate(re.split("([0-9]+)", name))
    ]
