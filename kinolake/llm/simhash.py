"""Near-duplicate document detection by Hamming distance between SimHash fingerprints.

Two fingerprints within the maximum distance share a variant within half that distance of both.
Each distinct fingerprint therefore emits the variants in that Hamming ball, and fingerprints that
collide on a variant are linked.

A ball of radius 2 has 2,081 variants, too many to shuffle individually. Variants are partitioned by
*cell*, a checksum in which one bit changes for each flipped bit. A ball overlaps few cells, so only
one row per cell is shuffled, and the reducer expands it to exactly the variants in that cell.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.llm.batches import chunked_udf, map_groups, concat_ranges, run_start_mask
from kinolake.llm.components import connected_components
from kinolake.llm.rows import document_key, text_or_empty
from kinolake.operators.joins import skew_join
from kinolake.operators.ranking import top_k_per_group
from kinolake.sources.scratch import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_ROWS_PER_MAP_TASK = 2**25


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. Null and empty texts
    have fingerprint zero and are linked normally. Only text determines links, so duplicate ids do
    not merge groups. The output has one row per input row. Other columns are ignored.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return skew_join(members, component_ids, "root").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Ties and duplicate rows are resolved by row content.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    canonical_keys = members.groupBy("root").agg(F.min("key").alias("key"))
    keyed = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    tiebreaker = F.col("row").dropFields("text").cast("string")
    deduplicated = top_k_per_group(keyed, ["key"], [tiebreaker], 1)
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_simhash(value or b"", shingle_words) for value in encoded], pa.int64()
        )

    return chunked_udf(fingerprint_chunk, "bigint")(text)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, variants_per_cell: int = 2**19
) -> DataFrame:
    """Return edges ``(a, b)`` between fingerprints within Hamming distance ``max_distance``.

    Some pairs may be omitted, but the connected components are the same as with all pairs.
    The number of cells grows with the input, so that each holds about ``variants_per_cell``.
    """
    distinct = materialize(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    )
    count = distinct.count()
    ball = _HammingBall(max_distance, count, variants_per_cell)
    steps = np.unique(ball.cell_steps)
    parallelism = distinct.sparkSession.sparkContext.defaultParallelism
    repartitioned = distinct.repartition(
        max(count * len(steps) // _ROWS_PER_MAP_TASK, parallelism)
    )
    cell_assignments = repartitioned.select(
        "fingerprint", F.explode(F.lit(steps)).alias("step")
    ).select(
        ball.cell(F.col("fingerprint")).bitwiseXOR(F.col("step")).alias("cell"),
        "fingerprint",
    )
    edges = map_groups(
        cell_assignments.groupBy("cell"), ball.meet, "a bigint, b bigint"
    )
    return edges.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, its ``fingerprint`` and its component's ``root`` fingerprint."""
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(document_key().alias("key"), fingerprint_col), "simhash"
    )
    roots = connected_components(link_fingerprints(fingerprints, max_distance))
    members = skew_join(
        fingerprints, roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return members.withColumn("root", F.coalesce("root", "fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


class _HammingBall:
    """The bit-flip masks within half of ``max_distance``, sorted by their effect on the cell."""

    def __init__(
        self, max_distance: int, fingerprint_count: int, variants_per_cell: int
    ) -> None:
        self.inner_radius = max_distance // 2
        sizes = range(max_distance - self.inner_radius + 1)
        bit_positions = [
            bits for size in sizes for bits in combinations(range(64), size)
        ]
        flips = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
        )
        cells_needed = fingerprint_count * len(flips) // variants_per_cell
        self.cell_bits = min(max(cells_needed.bit_length(), 4), 62)
        order = np.argsort(self._cells(flips))
        self.flips, self.cell_steps = flips[order], self._cells(flips)[order]
        self.inner = np.array(
            [len(bits) <= self.inner_radius for bits in bit_positions]
        )[order]

    def cell(self, value: Column) -> Column:
        """XOR-fold a value to ``cell_bits`` bits."""
        shifted = (
            F.shiftrightunsigned(value, shift) for shift in range(0, 64, self.cell_bits)
        )
        return reduce(lambda a, b: a.bitwiseXOR(b), shifted).bitwiseAND(
            2**self.cell_bits - 1
        )

    def meet(self, cell: int, table: pa.Table) -> pa.Table:
        """Generate the variants in one cell and return edges between colliding fingerprints.

        A variant's hub is the smallest fingerprint within its inner radius. All of the variant's
        source fingerprints are within ``max_distance`` of the hub, so they are paired with it
        rather than with each other. A pair collides on many variants and is emitted only at its
        midpoint. If the midpoint has a smaller hub, both endpoints are within ``max_distance`` of
        that hub, and so stay connected by induction.
        """
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        steps = self._cells(fingerprints) ^ cell
        starts, ends = (
            np.searchsorted(self.cell_steps, steps, side) for side in ("left", "right")
        )
        flip_indices = concat_ranges(starts, ends - starts)
        sources = np.repeat(fingerprints, ends - starts)
        variants = sources ^ self.flips[flip_indices]

        order = np.argsort(variants)
        is_singleton = run_start_mask(variants[order])
        is_singleton[:-1] &= is_singleton[1:]
        order = order[~is_singleton]
        variants = variants[order]
        sources = sources[order]
        is_inner = self.inner[flip_indices[order]]

        is_run_start = run_start_mask(variants)
        hub_candidates = np.where(is_inner, sources, np.iinfo(np.uint64).max)
        hubs = np.minimum.reduceat(hub_candidates, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
        is_edge = (hubs < sources) & (variants == self._midpoints(hubs, sources))
        return pa.table(
            {"a": hubs[is_edge].view(np.int64), "b": sources[is_edge].view(np.int64)}
        )

    def _midpoints(self, hubs: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Flip the lowest ``inner_radius`` bits in which each hub differs from ``others``."""
        diff_bits = hubs ^ others
        for _ in range(self.inner_radius):
            diff_bits &= diff_bits - np.uint64(1)
        return others ^ diff_bits

    def _cells(self, values: np.ndarray) -> np.ndarray:
        shifted = (values >> np.uint64(shift) for shift in range(0, 64, self.cell_bits))
        return reduce(np.bitwise_xor, shifted).view(np.int64) & (2**self.cell_bits - 1)
