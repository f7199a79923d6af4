"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array for one shard at a
time. Every suffix of every benchmark item is then looked up by binary search, one word at a time,
to find its longest exact match and all occurrences of that match. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.llm.batches import (
    to_binary_array,
    chunked_udf,
    fields,
    flatten_to_bytes,
    group_values_by_row,
    offsets,
    positions_to_item_indices,
    concat_ranges,
    to_struct_array,
    find_true_runs,
)
from kinolake.llm.rows import document_key, filter_by_key, explode_copies, text_or_empty
from kinolake.llm.suffix_sort import suffix_array
from kinolake.operators.joins import union_all
from kinolake.sources.scratch import materialize


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    shard_bytes: int = 2**21,
    benchmark_bytes: int = 2**23,
) -> DataFrame:
    """Find overlaps between each document and the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    must span at least ``window`` words, or the entire item if it is shorter. The result contains
    ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match), the sorted matching ``item_ids``,
    and the maximal ``matches`` as ``(start, length, item_id, item_start)``, measured in words.

    The benchmark is broadcast in parts of about ``benchmark_bytes``, and the corpus is scanned once
    per part. Null and empty texts have no words. Returns one row per input row, regardless of its
    id. Items that share an id count as one. Items with a null id count towards ``n_hit`` but are
    omitted from ``item_ids``. Other columns are ignored.
    """
    results = _search_benchmark(
        documents, benchmark, window, shard_bytes, benchmark_bytes
    )
    aggregated = results.groupBy("key", "n_words").agg(
        F.count_if(F.col("part") == 0).alias("copies"),
        *(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
            for name in ("item_ids", "matches")
        ),
    )
    return explode_copies(aggregated).select(
        "key.doc_id",
        "n_words",
        _count_covered_words(F.col("matches")).alias("n_hit"),
        F.array_compact("item_ids").alias("item_ids"),
        "matches",
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    shard_bytes: int = 2**21,
    benchmark_bytes: int = 2**23,
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, preserving all columns."""
    results = _search_benchmark(
        documents, benchmark, window, shard_bytes, benchmark_bytes
    )
    contaminated_keys = results.where(F.size("matches") > 0).select("key").distinct()
    return filter_by_key(
        documents, materialize(contaminated_keys, "contaminated"), "left_anti"
    )


def _search_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    part_bytes: int,
) -> DataFrame:
    """Return materialized search results with one row per document and benchmark part."""
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    n_parts = (
        items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    ) // part_bytes + 1
    id_type = items.schema["item_id"].dataType.simpleString()
    match_type = (
        f"struct<start: bigint, length: bigint, item_id: {id_type}, item_start: bigint>"
    )
    return_type = f"struct<n_words: bigint, item_ids: array<{id_type}>, matches: array<{match_type}>>"

    def search_part(part: int) -> DataFrame:
        part_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part
        )
        broadcast_items = documents.sparkSession.sparkContext.broadcast(
            tuple(_encode_items(part_items.toArrow()))
        )
        search_udf = chunked_udf(
            lambda texts: _search_shard(
                texts, _EncodedItems(*broadcast_items.value), window
            ),
            return_type,
            shard_bytes,
        )
        results = documents.select(
            document_key().alias("key"), fields(search_udf(text_or_empty()))
        )
        try:
            return materialize(
                results.withColumn("part", F.lit(part)), "benchmark-matches"
            )
        finally:
            broadcast_items.destroy()

    return union_all(search_part(part) for part in range(n_parts))


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def add_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        new_words = end - F.greatest(acc["end"], match["start"])
        return F.struct(end.alias("end"), (acc["words"] + new_words).alias("words"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("end"), zero.alias("words")), add_match
    )["words"]


class _EncodedItems(NamedTuple):
    """Concatenated benchmark items, with each word encoded as its index in ``vocabulary``."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray


def _encode_items(items: pa.Table) -> _EncodedItems:
    items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
    words, bounds = _words(items["text"].combine_chunks())
    dict_encoded = words.dictionary_encode()
    symbols = dict_encoded.indices.to_numpy().astype(np.int64)
    return _EncodedItems(
        items["item_id"].combine_chunks(), dict_encoded.dictionary, symbols, bounds
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of words and the per-text offsets into that array."""
    data, bounds = flatten_to_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    is_letter = data - np.uint8(ord("a")) < 26
    is_digit = data - np.uint8(ord("0")) < 10
    in_word = is_letter | is_digit | (data >= 0x80)
    starts, ends = find_true_runs(in_word, bounds)
    return to_binary_array(data[in_word], offsets(ends - starts)), np.searchsorted(
        starts, bounds
    )


class _SuffixArrayShard:
    """Word-level suffix array for one shard of documents.

    Each document end and each word outside the benchmark vocabulary gets a unique sentinel symbol.
    Matches cannot span a sentinel, and comparisons between duplicate texts stop at one.
    """

    def __init__(self, texts: pa.Array, vocabulary: pa.Array) -> None:
        words, bounds = _words(texts)
        word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
        word_ids = np.insert(word_ids, bounds[1:], -1)
        self.n_words = np.diff(bounds)
        self.bounds = offsets(self.n_words + 1)
        self.symbols = np.where(
            word_ids < 0, len(vocabulary) + np.arange(len(word_ids)), word_ids
        )
        self.suffixes = suffix_array(self.symbols)

    def search(
        self, items: _EncodedItems
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each match length with the matching item suffixes and their suffix array ranges."""
        starts = np.arange(len(items.symbols))
        ends = np.repeat(items.bounds[1:], np.diff(items.bounds))
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.suffixes))
        depth = 0
        while len(starts):
            targets = items.symbols[starts + depth]
            low = self._lower_bound(low, high, depth, targets)
            high = self._lower_bound(low, high, depth, targets + 1)
            depth, matched = depth + 1, low < high
            yield depth, starts[matched], low[matched], high[matched]
            active = matched & (starts + depth < ends)
            starts = starts[active]
            ends = ends[active]
            low = low[active]
            high = high[active]

    def _lower_bound(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            below_target = self.symbols[self.suffixes[mid] + depth] < targets[active]
            low[active[below_target]] = mid[below_target] + 1
            high[active[~below_target]] = mid[~below_target]
        return low


def _search_shard(texts: pa.Array, items: _EncodedItems, window: int) -> pa.Array:
    shard = _SuffixArrayShard(texts, items.vocabulary)
    item_count = max(len(items.ids), 1)
    min_lengths = np.minimum(np.diff(items.bounds), window)
    # For each word in the shard, track the longest match starting there and its benchmark offset.
    lengths, source_starts = np.zeros((2, len(shard.symbols)), np.int64)
    doc_item_keys = [np.empty(0, np.int64)]
    for length, starts, low, high in shard.search(items):
        item_idx = positions_to_item_indices(starts, items.bounds)
        if not (valid := length >= min_lengths[item_idx]).any():
            continue
        starts = starts[valid]
        item_idx = item_idx[valid]
        low = low[valid]
        high = high[valid]
        # Item suffixes that match the same words share a range, so deduplicate the ranges.
        low, first_idx, range_idx = np.unique(
            low, return_index=True, return_inverse=True
        )
        sizes = high[first_idx] - low
        positions = shard.suffixes[concat_ranges(low, sizes)]
        lengths[positions], source_starts[positions] = length, np.repeat(
            starts[first_idx], sizes
        )
        if (is_new := length == min_lengths[item_idx]).any():
            position_ranges = np.repeat(np.arange(len(low)), sizes)
            range_docs = _distinct_pairs(
                position_ranges, positions_to_item_indices(positions, shard.bounds)
            )
            doc_idx, item_idx = _join_sorted_pairs(
                range_docs, _distinct_pairs(range_idx[is_new], item_idx[is_new])
            )
            doc_item_keys.append(np.unique(doc_idx * item_count + item_idx))
    matched_doc_idx, item_idx = np.divmod(
        np.unique(np.concatenate(doc_item_keys)), item_count
    )

    positions = np.flatnonzero(lengths)
    max_ends = np.maximum.accumulate(positions + lengths[positions])
    positions = positions[np.diff(max_ends, prepend=0) > 0]
    doc_idx = positions_to_item_indices(positions, shard.bounds)
    source_idx = positions_to_item_indices(source_starts[positions], items.bounds)
    matches = to_struct_array(
        start=positions - shard.bounds[doc_idx],
        length=lengths[positions],
        item_id=items.ids.take(source_idx),
        item_start=source_starts[positions] - items.bounds[source_idx],
    )
    return to_struct_array(
        n_words=shard.n_words,
        item_ids=group_values_by_row(
            items.ids.take(item_idx), matched_doc_idx, len(texts)
        ),
        matches=group_values_by_row(matches, doc_idx, len(texts)),
    )


_Pairs = tuple[np.ndarray, np.ndarray]


def _distinct_pairs(keys: np.ndarray, values: np.ndarray) -> _Pairs:
    base = values.max() + 1
    return np.divmod(np.unique(keys * base + values), base)


def _join_sorted_pairs(left: _Pairs, right: _Pairs) -> _Pairs:
    """Inner join two sorted ``(key, value)`` lists on key and return the paired values."""
    starts, ends = (
        np.searchsorted(right[0], left[0], side) for side in ("left", "right")
    )
    return (
        np.repeat(left[1], ends - starts),
        right[1][concat_ranges(starts, ends - starts)],
    )
