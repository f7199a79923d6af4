"""Approximate nearest neighbour search using windows on shifted Hilbert curves.

Vectors and queries are sorted together along each curve by a range-partitioned sort, and numbered.
A query's candidates are the vectors within a window of positions around it, across partition
boundaries. Candidates from all curves are merged and reranked by exact distance.

The required window size depends on the data. By default it is tuned to a target recall, measured
against the exact neighbours of a bounded sample of the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.llm.batches import to_binary_array, chunked_udf, map_groups
from kinolake.llm.hilbert import ShiftedCurves
from kinolake.llm.rows import bounded_sample
from kinolake.operators.joins import skew_join, union_all
from kinolake.operators.ranking import number_rows, top_k_per_group
from kinolake.sources.scratch import materialize

_PAIRS_SCHEMA = "query bigint, point bigint, vec_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_POSITIONS_PER_BLOCK = 4096
_QUERY_BATCH_SIZE = 256


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    curves: int = 32,
    window: int | None = None,
    target_recall: float = 0.98,
    sample_size: int = 256,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank``, ``vec_id``
    and ``score``, the Euclidean distance in double precision; ties go to the smaller id.
    ``window`` is the number of positions searched on each side of a query. It defaults to the
    smallest window that achieves ``target_recall`` on a sample of ``sample_size`` vectors.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros, or has a null
    or non-finite component. Shorter vectors are zero-padded. Repeated ids are deduplicated by
    keeping the nearest vector. Other columns are ignored.
    """
    queries = _filter_valid_vectors(queries)
    # Use k + 1 throughout, since one of the nearest neighbours may be the query's own row.
    points = _build_points(_filter_valid_vectors(vectors), queries, k + 1)
    indexed = points.where(F.col("vec_id").isNotNull())
    sample = bounded_sample(indexed, sample_size, "vec_id", "vector").toArrow()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    dimensions = points.agg(F.max(F.size("vector"))).first()[0]
    shifted_curves = ShiftedCurves(_to_matrix(sample["vector"], dimensions), curves)
    positions = _compute_curve_positions(points, shifted_curves, dimensions)
    if window is None:
        ground_truth = _find_exact_neighbours(indexed, sample, k + 1, dimensions)
        window = max(
            _min_window_for_recall(ground_truth, positions, target_recall), 4 * (k + 1)
        )

    neighbours = _search_windows(points, positions, window, k + 1, dimensions)
    query_points = points.where(F.col("vec_id").isNull()).select(
        F.col("point").alias("query"), "vector"
    )
    query_mapping = skew_join(
        queries.withColumnRenamed("vec_id", "query_id"), query_points, "vector"
    )
    results = skew_join(query_mapping.drop("vector"), neighbours, "query").where(
        "query_id != vec_id"
    )
    ranked = _top_k_neighbours(results, "query_id", k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_non_zero = F.exists("vector", lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & is_finite & is_non_zero)


def _build_points(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Union vectors and queries and assign each a ``point`` id. Queries have a null ``vec_id``.

    Duplicates would fill each other's windows, so identical queries share one point and identical
    vectors are limited to their ``k`` smallest ids, the only ones that can rank in the top ``k``.
    """
    indexed = top_k_per_group(vectors.distinct(), ["vector"], ["vec_id"], k).drop(
        "place"
    )
    points = union_all([indexed, queries.select("vector").distinct()])
    return materialize(
        points.withColumn("point", F.monotonically_increasing_id()), "points"
    )


def _compute_curve_positions(
    points: DataFrame, shifted_curves: ShiftedCurves, dimensions: int
) -> DataFrame:
    """Return the position (``place``) of each ``point`` on each ``curve``."""

    def compute_keys(vectors: pa.Array) -> pa.Array:
        keys = shifted_curves.keys(_to_matrix(vectors, dimensions))
        num_rows, num_curves, key_width = keys.shape
        values = to_binary_array(
            keys.ravel(), np.arange(num_rows * num_curves + 1) * key_width
        )
        return pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_curves, values)

    keys = F.posexplode(chunked_udf(compute_keys, "array<binary>", 2**18)("vector"))
    entries = points.select("point", "vec_id", keys.alias("curve", "key"))
    numbered = number_rows(entries, ["curve", "key", "vec_id", "point"])
    return numbered.select("point", "curve", "place")


def _find_exact_neighbours(
    indexed: DataFrame, queries: pa.Table, k: int, dimensions: int
) -> DataFrame:
    """Find the exact neighbours of a bounded set of queries in one batched brute-force scan."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(queries, pa.table(batch), k, dimensions).to_batches()

    pairs = indexed.mapInArrow(scan, _PAIRS_SCHEMA)
    return top_k_per_group(pairs, ["query"], ["score", "vec_id"], k).where(
        "query != point"
    )


def _min_window_for_recall(
    ground_truth: DataFrame, positions: DataFrame, recall: float
) -> int:
    """Return the smallest window that finds a ``recall`` fraction of true pairs on any curve."""
    pairs = materialize(ground_truth.select("query", "point"), "true-neighbours")
    # Both broadcasts hold at most sample_size * (k + 1) * curves rows.
    neighbour_positions = positions.join(F.broadcast(pairs), "point")
    pair_positions = positions.toDF("query", "curve", "origin").join(
        F.broadcast(neighbour_positions), ["query", "curve"]
    )
    gaps = pair_positions.groupBy("query", "point").agg(
        F.expr("min(abs(place - origin))").alias("gap")
    )
    return gaps.agg(F.ceil(F.percentile("gap", recall))).first()[0] or 0


def _search_windows(
    points: DataFrame, positions: DataFrame, window: int, k: int, dimensions: int
) -> DataFrame:
    """Find each query's top ``k``, replicating the query to every block its windows overlap."""
    radius = F.when(F.col("vec_id").isNull(), window).otherwise(0)
    first_block, last_block = (
        F.floor((F.col("place") + offset) / _POSITIONS_PER_BLOCK)
        for offset in (-radius, radius)
    )
    # Most embeddings are single precision. Downcast when lossless to halve their shuffle size.
    float_vector = F.col("vector").cast("array<float>")
    if points.where(float_vector.cast("array<double>") != F.col("vector")).isEmpty():
        points = points.withColumn("vector", float_vector)
    entries = positions.join(points, "point").withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )

    def search_block(_: int, block: pa.Table) -> pa.Table:
        ids = block["vec_id"]
        queries = block.filter(ids.is_null())
        candidates = block.filter(ids.is_valid())
        return _rerank(queries, candidates, k, dimensions, window)

    return _top_k_neighbours(
        map_groups(entries.groupBy("curve", "block"), search_block, _PAIRS_SCHEMA),
        "query",
        k,
    )


def _top_k_neighbours(pairs: DataFrame, query_col: str, k: int) -> DataFrame:
    deduplicated = pairs.groupBy(query_col, "vec_id").agg(F.min("score").alias("score"))
    return top_k_per_group(deduplicated, [query_col], ["score", "vec_id"], k)


def _rerank(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    dimensions: int,
    window: int | None = None,
) -> pa.Table:
    """Return each query's ``k`` nearest candidates, within ``window`` positions if given.

    A matrix product selects a shortlist, with a tolerance for rounding error. Final scores are
    computed from the vector differences to avoid catastrophic cancellation.
    """
    query_matrix, candidate_matrix = (
        _to_matrix(table["vector"], dimensions) for table in (queries, candidates)
    )
    ids = candidates["vec_id"].to_numpy()
    squared_norms = np.square(candidate_matrix).sum(axis=1)
    query_indices = []
    candidate_indices = []
    scores = []
    for start in range(
        0, len(query_matrix) if len(candidate_matrix) else 0, _QUERY_BATCH_SIZE
    ):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scale = np.square(query_matrix[batch]).sum(axis=1)[:, None] + squared_norms
        approx_sq_dist = scale - 2 * query_matrix[batch] @ candidate_matrix.T
        tolerance = 1e-12 * scale
        if window is not None:
            gaps = (
                queries["place"].to_numpy()[batch, None]
                - candidates["place"].to_numpy()
            )
            approx_sq_dist[np.abs(gaps) > window] = np.inf
        kth = min(k, len(candidate_matrix)) - 1
        thresholds = np.partition(approx_sq_dist + tolerance, kth, axis=1)[:, kth, None]
        for row, mask in enumerate(
            (approx_sq_dist - tolerance <= thresholds) & np.isfinite(approx_sq_dist),
            start,
        ):
            shortlist = np.flatnonzero(mask)
            distances = np.sqrt(
                np.square(candidate_matrix[shortlist] - query_matrix[row]).sum(axis=1)
            )
            top_k = np.lexsort((ids[shortlist], distances))[:k]
            query_indices += [row] * len(top_k)
            candidate_indices += shortlist[top_k].tolist()
            scores += distances[top_k].tolist()
    neighbours = candidates.select(["point", "vec_id"]).take(
        pa.array(candidate_indices, pa.int64())
    )
    query_points = queries["point"].take(pa.array(query_indices, pa.int64()))
    return neighbours.add_column(0, "query", query_points).append_column(
        "score", pa.array(scores, "double")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    mask = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix
