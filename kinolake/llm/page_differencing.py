"""Extract the main text of web pages by diffing each against its nearest page on the same host.

Pages with similar URLs share a template. Pages are therefore sorted by host and path, each page's
lines are aligned with those of the nearest different article by longest common subsequence, and
the shared lines are removed. Any duplicates of the page's own article in between are skipped.

Diffing alone would keep rotating adverts and delete paragraphs that two articles share. Content
marked up as boilerplate is therefore dropped first, and two kinds of shared line are preserved:
paragraphs marked up as an article, and lines between two unshared lines of the same container.

Only line hashes are sorted, with range partitioning, so a huge host is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.llm.batches import chunked_udf
from kinolake.llm.html_lines import Line, read_page
from kinolake.llm.rows import text_or_empty
from kinolake.operators.joins import semi_join, skew_join, union_all
from kinolake.operators.ranking import number_rows
from kinolake.sources.scratch import materialize

_URL_PATTERN = r"(?s)^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
_OUTLINE_SCHEMA = "struct<title: bigint, longest: bigint, lines: array<bigint>>"
# Each span of pages consists of 2 ** _SPAN_BITS spans from the level below.
_SPAN_BITS = 4


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and text length ``n_chars``.

    Blocks are joined with a space, and whitespace within them is collapsed. Null ``html`` yields
    empty text. A page keeps all its lines if it has no host, is the only page on its host, or
    shares the host only with duplicates of its article. Each input row produces one output row
    regardless of its id. Other columns are ignored.
    """
    hash_input = F.concat(F.md5(text_or_empty("url")), text_or_empty("html"))
    keyed = pages.select(
        "page_id",
        "url",
        text_or_empty("html").alias("html"),
        F.sha2(hash_input, 256).alias("key"),
    )
    shared = materialize(_find_shared_lines(keyed), "shared-lines")
    text = F.arrow_udf(_extract_text_batch, "string")("html", "shared")
    extracted = skew_join(keyed, shared, "key", "left").select(
        "page_id", "url", text.alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def longest_common_subsequence(sequence: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the indices in ``sequence`` of an LCS with ``other`` (Hirschberg, linear memory)."""
    indices = np.flatnonzero(np.isin(sequence, other))
    sequence = sequence[indices]
    other = other[np.isin(other, sequence)]
    if len(sequence) < 2 or np.array_equal(sequence, other):
        return indices
    mid = len(sequence) // 2
    prefix_lengths = _lcs_lengths(sequence[:mid], other)
    suffix_lengths = _lcs_lengths(sequence[mid:][::-1], other[::-1])
    split = np.argmax(prefix_lengths + suffix_lengths[::-1])
    left = longest_common_subsequence(sequence[:mid], other[:split])
    right = longest_common_subsequence(sequence[mid:], other[split:])
    return indices[np.concatenate([left, mid + right])]


def _lcs_lengths(sequence: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``sequence`` and each prefix of ``other``."""
    lengths = np.zeros(len(other) + 1, np.int32)
    for line in sequence:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (other == line))
        )
    return lengths


def _find_shared_lines(pages: DataFrame) -> DataFrame:
    """Return the indices of lines ``shared`` with a partner page, for each ``key`` that has any."""
    url = text_or_empty("url")
    outlines = pages.select(
        "key",
        F.lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        chunked_udf(_extract_outlines, _OUTLINE_SCHEMA)("html").alias("outline"),
    )
    outlines = materialize(outlines.where("host != ''").distinct(), "outlines")
    sorted_pages = number_rows(
        outlines.where(F.size("outline.lines") > 0), ["host", "path", "key"]
    )

    neighbours = sorted_pages.select(
        "host",
        F.explode(F.array(F.col("place") - 1, F.col("place") + 1)).alias("place"),
        F.struct("place", "path", "outline").alias("other"),
    )
    adjacent = sorted_pages.join(neighbours, ["host", "place"])
    is_duplicate = _is_same_article(F.col("outline"), F.col("other.outline"))
    pairs = union_all(
        [
            adjacent.where(~is_duplicate),
            *_skip_duplicate_pages(adjacent.where(is_duplicate), sorted_pages),
        ]
    )
    proximity = F.struct(
        _common_path_depth(F.col("path"), F.col("other.path")), -F.col("other.place")
    )
    lines = F.struct(
        F.col("outline.lines").alias("own"), F.col("other.outline.lines").alias("its")
    )
    nearest = pairs.groupBy("host", "place", "key").agg(
        F.max_by(lines, proximity).alias("lines")
    )
    aligned = F.arrow_udf(_align_lines, "array<int>")("lines.own", "lines.its")
    overlapping = nearest.where(F.arrays_overlap("lines.own", "lines.its"))
    return overlapping.select("key", aligned.alias("shared"))


def _skip_duplicate_pages(
    duplicate_pairs: DataFrame, sorted_pages: DataFrame
) -> list[DataFrame]:
    """Replace ``other`` in each pair with the first different article beyond the duplicate.

    Each search skips whole spans of duplicates and descends into the nearest span it cannot skip,
    so the rows generated per page are logarithmic in the length of the run of duplicates.
    """
    page_cols = ["host", "place", "key", "path", "outline"]
    step = F.col("other.place") - F.col("place")
    pending = duplicate_pairs.select(
        *page_cols, step.alias("step"), (F.col("other.place") + step).alias("at")
    )
    pending = materialize(pending, "seekers")
    if pending.isEmpty():
        return []
    shifts = range(0, sorted_pages.count().bit_length(), _SPAN_BITS)
    spans = materialize(
        _summarize_spans(semi_join(sorted_pages, pending, "host"), shifts), "spans"
    )
    next_spans = F.inline(F.concat(*map(_spans_ahead, shifts)))
    entry_position = F.when(F.col("step") > 0, F.col("first")).otherwise(F.col("last"))
    cursor = F.struct(
        entry_position.alias("at"), (F.col("first") == F.col("last")).alias("found")
    )

    resolved = []
    while not pending.isEmpty():
        span_lookups = pending.select("host", "place", "outline", "step", next_spans)
        next_cursors = (
            skew_join(span_lookups, spans, ["host", "shift", "span"])
            .where(~_is_same_article(F.col("outline"), F.col("common")))
            .groupBy("place", "step")
            .agg(F.min_by(cursor, entry_position * F.col("step")).alias("stop"))
        )
        advanced = pending.join(next_cursors, ["place", "step"]).select(
            *page_cols, "step", "stop.*"
        )
        advanced = materialize(advanced, "seekers")
        resolved.append(advanced.where("found"))
        pending = advanced.where("NOT found")
    other = F.struct("place", "path", "outline").alias("other")
    partners = sorted_pages.select(F.col("place").alias("at"), other)
    return [skew_join(union_all(resolved), partners, "at").select(*page_cols, "other")]


def _summarize_spans(sorted_pages: DataFrame, shifts: range) -> DataFrame:
    """Aggregate the ``common`` title and lines per host and ``span`` of 2 ** shift positions."""
    position_cols = [F.col("place").alias(name) for name in ("span", "first", "last")]
    levels = [
        sorted_pages.select(
            "host", F.lit(0).alias("shift"), *position_cols, "outline.*"
        )
    ]
    same_title = (F.count("title") == F.count("*")) & (F.min("title") == F.max("title"))
    for shift in shifts[1:]:
        grouped = levels[-1].groupBy(
            "host", F.shiftright("span", _SPAN_BITS).alias("span")
        )
        level = grouped.agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.when(same_title, F.min("title")).alias("title"),
            F.reduce(F.collect_set("lines"), F.first("lines"), F.array_intersect).alias(
                "lines"
            ),
        )
        levels.append(level.withColumn("shift", F.lit(shift)))
    common = F.struct("title", "lines").alias("common")
    return union_all(levels).select("host", "shift", "span", "first", "last", common)


def _spans_ahead(shift: int) -> Column:
    """Return one level of the spans that cover all positions from ``at`` in direction ``step``."""
    current_span = F.shiftright("at", shift)
    fanout = 2**_SPAN_BITS
    boundary = (
        current_span
        - current_span % fanout
        + F.when(F.col("step") > 0, fanout - 1).otherwise(0)
    )
    span_ids = F.sequence(current_span, boundary, F.col("step"))
    # Lower levels already cover the rest of the current span.
    span_ids = F.array_remove(span_ids, current_span) if shift else span_ids
    return F.transform(
        span_ids, lambda n: F.struct(F.lit(shift).alias("shift"), n.alias("span"))
    )


def _is_same_article(outline: Column, other: Column) -> Column:
    """Check whether ``other`` is a duplicate or revision, which cannot identify the template."""
    is_subset = F.size(F.array_except(outline["lines"], other["lines"])) == 0
    same_title = F.coalesce(outline["title"] == other["title"], F.lit(False))
    return is_subset | same_title & F.array_contains(other["lines"], outline["longest"])


def _common_path_depth(path: Column, other: Column) -> Column:
    differences = F.zip_with(
        F.split(path, "/"), F.split(other, "/"), lambda a, b: ~a.eqNullSafe(b)
    )
    return F.array_position(F.array_append(differences, True), True) - 1


def _extract_outlines(markups: pa.Array) -> pa.Array:
    def hash_text(text: str) -> int:
        return xxhash.xxh3_64_intdigest(text) >> 1

    outlines = [
        (
            hash_text(title) if title else None,
            hash_text(max((line.text for line in lines), key=len, default="")),
            [hash_text(line.text) for line in lines],
        )
        for title, lines in map(read_page, markups.to_pylist())
    ]
    columns = {
        "title": pa.int64(),
        "longest": pa.int64(),
        "lines": pa.list_(pa.int64()),
    }
    return pa.array(outlines, pa.struct(columns))


def _align_lines(pages: pa.Array, partners: pa.Array) -> pa.Array:
    shared = [
        longest_common_subsequence(
            page.values.to_numpy(), partner.values.to_numpy()
        ).astype(np.int32)
        for page, partner in zip(pages, partners)
    ]
    return pa.array(shared, pa.list_(pa.int32()))


def _extract_text_batch(markups: pa.Array, shared: pa.Array) -> pa.Array:
    texts = (
        _remove_template_lines(read_page(markup.as_py()).lines, set(indices or ()))
        for markup, indices in zip(markups, shared.to_pylist())
    )
    return pa.array(texts, pa.string(), size=len(markups))


def _remove_template_lines(lines: list[Line], shared: set[int]) -> str:
    unshared = [
        (line.container, index)
        for index, line in enumerate(lines)
        if index not in shared
    ]
    first_unshared = dict(reversed(unshared))
    last_unshared = dict(unshared)
    return " ".join(
        text
        for index, (text, container, is_prose) in enumerate(lines)
        if is_prose
        or first_unshared.get(container, len(lines))
        <= index
        <= last_unshared[container]
    )
