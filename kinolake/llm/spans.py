"""Column expressions for arrays of ``(kind, start, end)`` spans, with offsets in code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinolake.functions.binding import let

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern as ``(value, start, end)``.

    Spark does not return match offsets, so they are computed from cumulative match and gap lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            values,
            let(lengths, _prefix_sums),
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def count_kind(spans: Column | str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array in blocks, since appending would be quadratic."""
    block_size = F.ceil(F.sqrt(F.size(numbers))).cast("int")

    def sum_slice(values: Column, offset: Column, length: Column) -> Column:
        sliced = F.slice(values, offset + 1, length)
        return F.aggregate(
            sliced, F.lit(0).cast("long"), lambda acc, value: acc + value
        )

    def prefix_sum_at(sums: Column, index: Column) -> Column:
        full_blocks = F.floor(index / block_size).cast("int")
        remainder = index % block_size
        return sum_slice(sums, F.lit(0), full_blocks) + sum_slice(
            numbers, index - remainder, remainder + 1
        )

    block_sums = F.transform(
        F.sequence(F.lit(0), block_size - 1),
        lambda i: sum_slice(numbers, i * block_size, block_size),
    )
    return let(
        block_sums,
        lambda sums: F.transform(numbers, lambda _, index: prefix_sum_at(sums, index)),
    )
