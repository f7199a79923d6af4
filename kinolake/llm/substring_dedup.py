"""Exact substring deduplication across documents using sharded suffix arrays.

Equal substrings are adjacent in a suffix array. A single array over the corpus would not fit in
memory, so suffixes are partitioned into shards by content and each shard is sorted independently:

1. A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* (minimizer) is the minimum
   hash of its substrings of about half that length. Equal windows have equal anchors, and so do
   most consecutive windows, which are shuffled together as one *passage*.
2. Anchors are counted across the corpus. Those found in only one document cannot mark a duplicate.
3. The remaining passages are deduplicated within each task and partitioned by anchor. Each shard
   ranks a difference-cover sample, sorts its suffixes block by block, and reports the windows that
   also occur in an earlier document.
4. Hot anchors are salted across many shards. The earliest windows in each shard advance to further
   rounds (``heat``) with fewer salt values, until all equal windows have been compared.

Hashes only determine partitioning; duplicates are confirmed by comparing bytes. Documents are
processed in buckets (``lot``) of a few megabytes, and a task holds one bucket or shard at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from kinolake.llm.batches import (
    to_binary_array,
    ranges_to_mask,
    sliding_64bit_view,
    flatten_to_bytes,
    group_values_by_row,
    map_groups,
    offsets,
    positions_to_item_indices,
    concat_ranges,
    run_start_mask,
    mix64,
    to_struct_array,
    find_true_runs,
)
from kinolake.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    pack_records,
    build_records,
    unpack_records,
)
from kinolake.llm.rows import explode_copies, select_texts
from kinolake.llm.suffix_sort import CoveredText
from kinolake.operators.joins import anti_join, semi_join, union_all
from kinolake.session import session_settings
from kinolake.sources.scratch import materialize

_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>,"
    " kept binary, copies bigint"
)
_ANCHOR_COUNT_DTYPE = np.dtype(
    [("anchor", "u8"), ("lot", "u4"), ("passages", "u4"), ("shared", "?")]
)
_SHARED_ANCHOR_DTYPE = np.dtype([("anchor", "u8"), ("crowding", "u4")])
# A run of windows in a bucket: either duplicates, or inheriting the result of the run at ``like``.
_MATCH_DTYPE = np.dtype([("start", "i4"), ("windows", "i4"), ("like", "i4")])
_DUPLICATE_MARKER = -1
_MATCH_OUTPUT_SCHEMA = f"{PACKED_RECORDS_SCHEMA}, decided boolean"

# Passages overlap, so a fully duplicated bucket expands to several times its size.
_SHARDS_PER_BUCKET = 4
_HASH_BATCH_SIZE = 2**15
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_substrings(
    documents: DataFrame,
    min_length: int = 50,
    *,
    lot_bytes: int = 2**22,
    crowd: int = 2**13,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes found in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges and the ``kept`` bytes. A
    range can split a multi-byte character, so ``kept`` is binary. Substrings are matched against
    the original input and never span documents. ``lot_bytes`` (the target bucket size) and
    ``crowd`` (the passage count at which an anchor is salted) bound task memory and do not affect
    the result.

    Null text is treated as empty. Each input row produces one output row. Rows with equal ids are
    not deduplicated against each other, a null id counts as the largest, and other columns are
    ignored.
    """
    if min_length < 8 or crowd < 2:
        raise ValueError("min_length must be at least 8, and crowd at least 2")
    spark = documents.sparkSession
    texts, total_bytes, collapsed = _collapse_duplicate_rows(
        select_texts(documents), lot_bytes // 4
    )
    num_buckets = max(
        total_bytes // lot_bytes + 1, spark.sparkContext.defaultParallelism
    )
    job = _SubstringDedupJob(min_length, num_buckets, crowd)
    bucket_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_buckets))

    def group_by_bucket() -> GroupedData:
        return texts.withColumn("lot", bucket_id).groupBy("lot")

    anchor_counts = map_groups(
        group_by_bucket(), job.tally_anchors, PACKED_RECORDS_SCHEMA
    ).groupBy("destination")
    shared_anchors = map_groups(
        anchor_counts,
        lambda _, packed: job.find_shared_anchors(packed),
        PACKED_RECORDS_SCHEMA,
    )
    buckets_with_anchors = group_by_bucket().cogroup(
        shared_anchors.groupBy("destination")
    )
    passages = buckets_with_anchors.applyInArrow(
        lambda key, rows, packed: job.deal(key[0].as_py(), rows, packed),
        _MATCH_OUTPUT_SCHEMA,
    )

    match_dfs = []
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        for round_index in count():
            round_df = materialize(_run_heat(job, passages, round_index), "repeats")
            match_dfs.append(round_df.where("decided"))
            passages = round_df.where("NOT decided")
            if passages.isEmpty():
                break
    buckets_with_matches = group_by_bucket().cogroup(
        union_all(match_dfs).groupBy("destination")
    )
    result_df = buckets_with_matches.applyInArrow(
        lambda rows, packed: job.cut(rows, packed), _RESULT_SCHEMA
    )
    return explode_copies(result_df) if collapsed else result_df.drop("copies")


def _collapse_duplicate_rows(
    texts: DataFrame, max_duplicate_bytes: int
) -> tuple[DataFrame, int, bool]:
    """Return rows with a ``copies`` count, their total bytes, and whether any were collapsed.

    Rows with the same id and text always hash to the same bucket. If their extra copies exceed
    ``max_duplicate_bytes``, they are pre-aggregated into one row to avoid skewing that bucket.
    """
    hashed_df = texts.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    row_bytes = F.octet_length("text") + 16
    sizes_df = hashed_df.groupBy("row_hash").agg(
        F.sum(row_bytes).alias("bytes"), F.max(row_bytes).alias("single")
    )
    is_hot = F.col("bytes") - F.col("single") > max_duplicate_bytes
    shuffle_bytes = F.when(is_hot, F.col("single")).otherwise(F.col("bytes"))
    total_bytes, has_hot_rows = sizes_df.agg(
        F.sum(shuffle_bytes), F.bool_or(is_hot)
    ).first()
    single_copy = F.lit(1).cast("long").alias("copies")
    if not has_hot_rows:
        return texts.select("doc_id", "text", single_copy), total_bytes or 0, False

    hot_hashes_df = materialize(
        sizes_df.where(is_hot).select("row_hash"), "repeated-row-hashes"
    )
    hot_groups = semi_join(hashed_df, hot_hashes_df, "row_hash").groupBy(
        "doc_id", "text"
    )
    collapsed_df = materialize(
        hot_groups.agg(F.count("*").alias("copies")), "repeated-rows"
    )
    remaining_df = anti_join(hashed_df, hot_hashes_df, "row_hash").select(
        "doc_id", "text", single_copy
    )
    return union_all([remaining_df, collapsed_df]), total_bytes, True


def _run_heat(job: _SubstringDedupJob, passages: DataFrame, heat: int) -> DataFrame:
    shards = passages.groupBy("destination")
    return map_groups(
        shards, lambda _, packed: job.sort_shard(packed, heat), _MATCH_OUTPUT_SCHEMA
    )


class _TextBucket:
    """The texts of one bucket, concatenated in a deterministic order."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.copies = rows["copies"]
        self.text, self.bounds = flatten_to_bytes(rows["text"].combine_chunks())

    def without(self, removed: np.ndarray) -> pa.Table:
        starts, ends = find_true_runs(removed, self.bounds)
        doc_indices = positions_to_item_indices(starts, self.bounds)
        spans = to_struct_array(
            start=starts - self.bounds[doc_indices], end=ends - self.bounds[doc_indices]
        )
        removed_before = offsets(ends - starts)[np.searchsorted(starts, self.bounds)]
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": np.diff(self.bounds),
                "removed": group_values_by_row(spans, doc_indices, len(self.doc_ids)),
                "kept": to_binary_array(
                    self.text[~removed], self.bounds - removed_before
                ),
                "copies": self.copies,
            }
        )


class _Passages(NamedTuple):
    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class _SubstringDedupJob:
    """The executor-side deduplication steps and their shared size parameters."""

    min_length: int
    lot_count: int
    crowd: int

    @property
    def anchor_length(self) -> int:
        return max(self.min_length // 16, 1) * 8

    @property
    def max_windows(self) -> int:
        return self.min_length - self.anchor_length + 1

    @property
    def passage_type(self) -> np.dtype:
        source_fields = [("doc_id", "i8"), ("lot", "u4"), ("start", "u4")]
        text_field = ("text", "u1", (self.max_windows + self.min_length - 1,))
        return np.dtype(
            [*source_fields, ("windows", "i4"), ("crowding", "u4"), text_field]
        )

    def tally_anchors(self, bucket_id: int, rows: pa.Table) -> pa.Table:
        """Count a bucket's passages by anchor, emitting one record per distinct anchor."""
        passages = self._passages(_TextBucket(rows))
        order = np.argsort(passages.anchors)
        anchors = passages.anchors[order]
        doc_indices = passages.owners[order]
        run_starts = np.flatnonzero(run_start_mask(anchors))
        counts = build_records(
            _ANCHOR_COUNT_DTYPE,
            len(run_starts),
            anchor=anchors[run_starts],
            lot=bucket_id,
            passages=np.diff(run_starts, append=len(anchors)),
            shared=np.minimum.reduceat(doc_indices, run_starts)
            < np.maximum.reduceat(doc_indices, run_starts),
        )
        return pack_records(counts, counts["anchor"] >> np.uint64(32))

    def find_shared_anchors(self, packed: pa.Table) -> pa.Table:
        """Return each bucket's anchors that occur in multiple documents, with their skew factor."""
        counts = unpack_records(packed, _ANCHOR_COUNT_DTYPE)
        counts = counts.take(np.argsort(counts["anchor"]))
        group_ids = np.cumsum(run_start_mask(counts["anchor"])) - 1
        is_shared = counts["shared"] | (np.bincount(group_ids)[group_ids] > 1)
        skew_factors = (
            np.bincount(group_ids, counts["passages"])[group_ids[is_shared]]
            // self.crowd
        )
        shared_anchors = build_records(
            _SHARED_ANCHOR_DTYPE,
            len(skew_factors),
            anchor=counts["anchor"][is_shared],
            crowding=skew_factors,
        )
        return pack_records(shared_anchors, counts["lot"][is_shared])

    def deal(self, bucket_id: int, rows: pa.Table, packed: pa.Table) -> pa.Table:
        """Partition a bucket's distinct passages into shards, skipping unshared anchors."""
        bucket = _TextBucket(rows)
        shared_anchors = unpack_records(packed, _SHARED_ANCHOR_DTYPE)
        passages = self._passages(bucket)
        anchor_indices = (
            pc.index_in(passages.anchors, pa.array(shared_anchors["anchor"]))
            .fill_null(-1)
            .to_numpy()
        )
        anchors, starts, windows, doc_indices = (
            column[anchor_indices >= 0] for column in passages
        )
        doc_ids = bucket.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            doc_indices
        ]
        records = build_records(
            self.passage_type,
            len(starts),
            doc_id=doc_ids,
            lot=bucket_id,
            start=starts,
            windows=windows,
            crowding=shared_anchors["crowding"][anchor_indices[anchor_indices >= 0]],
            text=self._excerpts(bucket.text, starts, windows),
        )
        first_indices = self._first_copies(records)
        is_first = first_indices == np.arange(len(first_indices))
        references = np.where(
            doc_ids > doc_ids[first_indices], _DUPLICATE_MARKER, starts[first_indices]
        )
        copies = build_records(
            _MATCH_DTYPE,
            len(first_indices),
            start=starts,
            windows=windows,
            like=references,
        )[~is_first]
        local_matches = pack_records(copies, np.full(len(copies), bucket_id))
        return _build_match_output(
            local_matches, self._to_shards(records[is_first], anchors[is_first], heat=0)
        )

    def sort_shard(self, packed: pa.Table, heat: int) -> pa.Table:
        """Route a shard's duplicates to their buckets and unresolved windows to the next round."""
        passthrough = packed.filter(packed["decided"])
        passages = unpack_records(
            packed.filter(pc.invert(packed["decided"])), self.passage_type
        )
        windows = passages["windows"]
        bounds = offsets(passages["windows"])
        text, passage_starts = self._lay_out(passages)
        starts = concat_ranges(passage_starts, windows)
        is_duplicate = self._repeated(
            text, starts, np.repeat(passages["doc_id"], windows)
        )

        run_starts, run_ends = find_true_runs(is_duplicate, bounds)
        passage_indices = positions_to_item_indices(run_starts, bounds)
        duplicates = build_records(
            _MATCH_DTYPE,
            len(run_starts),
            start=passages["start"][passage_indices]
            + run_starts
            - bounds[passage_indices],
            windows=run_ends - run_starts,
            like=_DUPLICATE_MARKER,
        )
        resolved = pack_records(duplicates, passages["lot"][passage_indices])

        candidate_indices = np.flatnonzero(
            ~is_duplicate & np.repeat(self._ways(passages, heat) > 1, windows)
        )
        passage_indices = positions_to_item_indices(candidate_indices, bounds)
        candidates = passages.take(passage_indices)
        candidates["start"] = (
            candidates["start"] + candidate_indices - bounds[passage_indices]
        )
        candidates["windows"] = 1
        candidates["text"] = self._excerpts(
            text, starts[candidate_indices], candidates["windows"]
        )
        unresolved = self._to_shards(
            candidates, np.zeros(len(candidates), np.uint64), heat + 1
        )
        return pa.concat_tables(
            [_build_match_output(resolved, unresolved), passthrough]
        )

    def cut(self, rows: pa.Table, packed: pa.Table) -> pa.Table:
        """Remove duplicate byte ranges from a bucket's documents, given its window matches."""
        bucket = _TextBucket(rows)
        matches = unpack_records(packed, _MATCH_DTYPE)
        duplicates = matches[matches["like"] == _DUPLICATE_MARKER]
        copies = matches[matches["like"] >= 0]
        is_duplicate = ranges_to_mask(
            duplicates["start"],
            duplicates["start"] + duplicates["windows"],
            len(bucket.text),
        )
        inherited_flags = is_duplicate[concat_ranges(copies["like"], copies["windows"])]
        is_duplicate[concat_ranges(copies["start"], copies["windows"])] = (
            inherited_flags
        )
        starts, ends = find_true_runs(is_duplicate, bucket.bounds)
        return bucket.without(
            ranges_to_mask(starts, ends + self.min_length - 1, len(bucket.text))
        )

    def _first_copies(self, passages: np.ndarray) -> np.ndarray:
        """Return, for each passage, the index of the first passage with identical bytes."""
        text = passages["text"][self._filled(passages["windows"])]
        values = to_binary_array(
            text, offsets(passages["windows"] + self.min_length - 1)
        )
        codes = values.dictionary_encode().indices.to_numpy()
        return np.unique(codes, return_index=True)[1][codes]

    def _passages(self, lot: _TextBucket) -> _Passages:
        """Split a bucket's windows into runs of at most ``max_windows`` that share an anchor."""
        size = len(lot.text)
        window_length = self.min_length
        padded = np.concatenate([lot.text, np.zeros(window_length, np.uint8)])
        is_boundary = np.zeros(size + 1, bool)
        is_boundary[lot.bounds] = is_boundary[
            np.maximum(lot.bounds[1:] - window_length + 1, lot.bounds[:-1])
        ] = True
        starts, hashes = [], []
        for offset in range(0, size + 1, _HASH_BATCH_SIZE):
            min_hashes = self._lowest_hashes(
                padded[offset : offset + _HASH_BATCH_SIZE + window_length - 1]
            )
            run_starts = np.flatnonzero(
                run_start_mask(min_hashes)
                | is_boundary[offset : offset + len(min_hashes)]
            )
            starts.append(offset + run_starts)
            hashes.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        hashes = np.concatenate(hashes)[:-1]
        starts, ends = starts[:-1], starts[1:]
        doc_indices = positions_to_item_indices(starts, lot.bounds)

        within_doc = starts + window_length <= lot.bounds[doc_indices + 1]
        num_chunks = -((starts - ends) // self.max_windows) * within_doc
        starts = (
            np.repeat(starts, num_chunks)
            + concat_ranges(0, num_chunks) * self.max_windows
        )
        windows = np.minimum(np.repeat(ends, num_chunks) - starts, self.max_windows)
        # The upper 32 bits of an anchor identify the group that aggregates its counts.
        anchors = mix64(hashes) % np.uint64(self.lot_count << 32)
        return _Passages(
            np.repeat(anchors, num_chunks),
            starts,
            windows,
            np.repeat(doc_indices, num_chunks),
        )

    def _lowest_hashes(self, text: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash over its substrings of ``anchor_length`` bytes."""
        word_hashes = mix64(sliding_64bit_view(text))
        size = len(text) - self.anchor_length + 1
        hashes = np.zeros(size, np.uint64)
        for offset in range(0, self.anchor_length, 8):
            hashes += word_hashes[offset : offset + size]
            hashes *= np.uint64(0xD6E8FEB86659FD93)
        span = 1
        while step := min(span, self.max_windows - span):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span += step
        return hashes

    def _excerpts(
        self, text: np.ndarray, starts: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Extract passage bytes as fixed-width, zero-padded rows."""
        (width,) = self.passage_type["text"].shape
        rows = sliding_window_view(
            np.concatenate([text, np.zeros(width, np.uint8)]), width
        )[starts]
        return rows * self._filled(windows)

    def _filled(self, windows: np.ndarray) -> np.ndarray:
        (width,) = self.passage_type["text"].shape
        return np.tri(self.max_windows + 1, width, self.min_length - 2, bool)[windows]

    def _ways(self, passages: np.ndarray, heat: int) -> np.ndarray:
        """Return the number of salt values for each passage in round ``heat``.

        The count only shrinks after the second round, which splits passages into single windows.
        """
        skew_factors = passages["crowding"].astype(np.uint64)
        return skew_factors // np.uint64(self.crowd ** max(heat - 1, 0)) + np.uint64(1)

    def _to_shards(
        self, passages: np.ndarray, anchors: np.ndarray, heat: int
    ) -> pa.Table:
        """Assign passages to shards by anchor, or by salted content hash if the anchor is hot."""
        hot_indices = np.flatnonzero(passages["crowding"])
        hot_passages = passages.take(hot_indices)
        weights = mix64(mix64(np.arange(1, hot_passages["text"].shape[1] + 1)))
        salts = mix64(hot_passages["doc_id"]) % self._ways(hot_passages, heat)
        keys = anchors.copy()
        keys[hot_indices] = np.einsum("ij,j->i", hot_passages["text"], weights) + salts
        return pack_records(
            passages, mix64(keys) % np.uint64(self.lot_count * _SHARDS_PER_BUCKET)
        )

    def _lay_out(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate passages, each terminated by its index; return the text and start offsets."""
        terminators = (
            np.arange(len(passages), dtype="<u4").view(np.uint8).reshape(-1, 4)
        )
        valid_mask = np.hstack(
            [self._filled(passages["windows"]), np.ones(terminators.shape, bool)]
        )
        lengths = passages["windows"] + self.min_length - 1 + terminators.shape[1]
        return (
            np.hstack([passages["text"], terminators])[valid_mask],
            offsets(lengths)[:-1],
        )

    def _repeated(
        self, text: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Flag windows whose run of equal windows, in suffix order, has a smaller document id."""
        words = sliding_64bit_view(text)
        is_duplicate = np.zeros(len(starts), bool)
        offset_to_window = np.empty(len(text), np.int32)
        offset_to_window[starts] = np.arange(len(starts))
        for suffixes in CoveredText(text).sorted_blocks(starts):
            is_run_start = np.zeros(len(suffixes), bool)
            for depth in (*range(0, self.min_length - 8, 8), self.min_length - 8):
                is_run_start |= run_start_mask(words[depth:][suffixes])
            window_indices = offset_to_window[suffixes]
            block_doc_ids = doc_ids[window_indices]
            min_doc_ids = np.minimum.reduceat(
                block_doc_ids, np.flatnonzero(is_run_start)
            )
            is_duplicate[window_indices] = (
                block_doc_ids > min_doc_ids[np.cumsum(is_run_start) - 1]
            )
        return is_duplicate


def _build_match_output(matches: pa.Table, passages: pa.Table) -> pa.Table:
    packed = pa.concat_tables([matches, passages])
    return packed.append_column(
        "decided", pa.array(np.arange(len(packed)) < len(matches))
    )
