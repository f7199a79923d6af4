"""Validate a full title dump line by line and merge it into the stored title table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinolake.operators.changes import differing_columns
from kinolake.operators.joins import anti_join
from kinolake.sources.dumps import NULL_MARKER
from kinolake.sources.schemas import (
    BIGINT,
    INT,
    STRING,
    TITLE_BASICS,
    TITLE_DUMP_LINES,
    schema,
)
from kinolake.sources.scratch import Scratch, materialize
from kinolake.sources.tables import Layout, ParquetTable
from kinolake.sources.versioned import VersionedTable

ACCEPTED_LINES_LAYOUT = Layout(schema(*TITLE_BASICS, line_no=BIGINT))
REJECTED_LINES_LAYOUT = Layout(
    schema(*TITLE_DUMP_LINES, reject_reason=STRING), compact=True
)

_VALUE_COLUMNS = TITLE_BASICS.names[1:]
_TITLE_ID_PATTERN = r"\Att[0-9]+\z"
_NUMBER_PATTERN = r"\A[0-9]{1,9}\z"


def title_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the title table, which reflects the most recently merged dump."""
    return VersionedTable(spark, path, TITLE_BASICS, key=["tconst"])


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed columns or a ``reject_reason``, skipping headers at any position.

    Accepted lines have nine typed values; rejected lines keep their ``line_text``. Fields are not
    trimmed or unquoted. Empty fields and the null marker both become null.
    """
    fields = F.col("fields")
    raw_values = {
        name: _null_if_missing(F.get(fields, index))
        for index, name in enumerate(TITLE_BASICS.names)
    }
    numeric_values = [
        raw_values[field.name] for field in TITLE_BASICS if field.dataType == INT
    ]
    reject_reason = (
        F.when(F.size(fields) != len(TITLE_BASICS), "field_count")
        .when(~fields[0].rlike(_TITLE_ID_PATTERN), "bad_id")
        .when(
            F.greatest(*[~value.rlike(_NUMBER_PATTERN) for value in numeric_values]),
            "bad_number",
        )
    )
    is_accepted = F.col("reject_reason").isNull()
    typed_values = [
        F.when(is_accepted, raw_values[field.name].try_cast(field.dataType)).alias(
            field.name
        )
        for field in TITLE_BASICS
    ]
    return (
        lines_df.where(F.substring_index("line_text", "\t", 1) != "tconst")
        .withColumn("fields", F.split("line_text", "\t"))
        .withColumn("reject_reason", reject_reason)
        .select(
            "line_no",
            "reject_reason",
            *typed_values,
            F.when(~is_accepted, F.col("line_text")).alias("line_text"),
        )
    )


def ingest(lines_df: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Write accepted lines as typed rows, quarantine rejected lines as raw text, and return both."""
    spark = lines_df.sparkSession
    is_rejected = F.col("reject_reason").isNotNull()
    accepted_table = ParquetTable(spark, accepted_path, ACCEPTED_LINES_LAYOUT)
    quarantine_table = ParquetTable(spark, quarantine_path, REJECTED_LINES_LAYOUT)
    with Scratch(spark, "dump") as scratch:
        parsed_df = scratch.materialize(parse_lines(lines_df))
        accepted_table.replace(parsed_df.where(~is_rejected))
        quarantine_table.replace(parsed_df.where(is_rejected))
    stored_df = accepted_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    return stored_df.select(
        "line_no", "reject_reason", *TITLE_BASICS.names, "line_text"
    )


def changes(stored_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Diff a parsed dump against the stored titles.

    Returns ``change_kind``, ``changed_columns`` and the new values for each changed title, using
    the last accepted line per id. A title is deleted only if its id appears on no line, accepted
    or rejected, so rejecting a malformed line does not delete the title it identifies.
    """
    title_id = F.coalesce("tconst", F.substring_index("line_text", "\t", 1)).alias(
        "tconst"
    )
    accepted_line_no = F.when(F.col("reject_reason").isNull(), F.col("line_no"))
    incoming_df = parsed_df.groupBy(title_id).agg(
        F.max_by(F.struct(*_VALUE_COLUMNS), accepted_line_no).alias("new"),
        F.count("*").alias("mentions"),
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(F.col("mentions").isNull(), "delete")
        .when(old.isNull() & new.isNotNull(), "insert")
        .when(old != new, "update")
    )
    return (
        stored_df.select("tconst", F.struct(*_VALUE_COLUMNS).alias("old"))
        .join(incoming_df, "tconst", "full")
        .withColumn("change_kind", change_kind)
        .where(F.col("change_kind").isNotNull())
        .select(
            "tconst",
            "change_kind",
            differing_columns(old, new, _VALUE_COLUMNS).alias("changed_columns"),
            "new.*",
        )
    )


def merge(table: VersionedTable, parsed_df: DataFrame) -> DataFrame:
    """Atomically merge a parsed dump into ``table`` and return the changes."""
    stored_df = table.read()
    changes_df = materialize(changes(stored_df, parsed_df), "title-changes")
    if not changes_df.isEmpty():
        upserts_df = changes_df.where(F.col("change_kind") != "delete").select(
            *TITLE_BASICS.names
        )
        table.replace(
            anti_join(stored_df, changes_df, "tconst").unionByName(upserts_df)
        )
    return changes_df.select("tconst", "change_kind", "changed_columns")


def _null_if_missing(field: Column) -> Column:
    return F.when(~field.isin("", NULL_MARKER), field)
