"""Tests for Hilbert curve keys and nearest-neighbour recall against brute-force search."""

import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kinolake.llm.hilbert import hilbert_keys
from kinolake.llm.neighbours import find_nearest_neighbours
from tests.llm.support import make_df


def search(spark, rows, query_stride, **options):
    df = make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    result = find_nearest_neighbours(
        df, df.where(f"vec_id % {query_stride} = 0"), **options
    )
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result.collect()):
        neighbours[query_id].append((score, vec_id))
        assert rank == len(neighbours[query_id])
    return neighbours


def recall(neighbours, vectors, query_stride):
    hits = []
    for query_id in range(0, len(vectors), query_stride):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        scores, ids = zip(*neighbours[query_id])
        assert len(ids) == 10 and neighbours[query_id] == sorted(neighbours[query_id])
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        expected_ids = [
            i for i in np.argsort(distances, kind="stable") if i != query_id
        ][:10]
        hits.append(len(set(ids) & set(expected_ids)))
    return np.mean(hits) / 10


@pytest.mark.parametrize(("axes", "side"), [(2, 256), (3, 16), (5, 4)])
def test_consecutive_hilbert_cells_are_adjacent(axes, side):
    cells = np.array(list(itertools.product(range(side), repeat=axes)), np.uint8)
    sorted_cells = cells[np.lexsort(hilbert_keys(cells.T).T[::-1])].astype(int)
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_auto_tuned_window_meets_recall_target_on_random_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(5000, 48)).astype(np.float32)
    assert recall(search(spark, list(enumerate(vectors)), 50), vectors, 50) >= 0.95


def test_small_window_meets_recall_target_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(200, 32))[rng.integers(200, size=4000)]
    vectors = (centroids + rng.normal(0, 0.1, centroids.shape) + 1000).astype(
        np.float32
    )
    neighbours = search(spark, list(enumerate(vectors)), 40, curves=8, window=20)
    assert recall(neighbours, vectors, 40) >= 0.95


def test_handles_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    neighbours = search(spark, list(enumerate(vectors)), 10, curves=8)
    assert recall(neighbours, vectors, 10) >= 0.95
    assert neighbours[900] == [(0.0, vec_id) for vec_id in range(0, 30, 3)]
    assert neighbours[0] == [(0.0, vec_id) for vec_id in range(3, 33, 3)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [(0, [1, 0]), (0, [1, 0]), (1, [1, 2]), (2, [1, -2]), (2, [9, 9]), (3, [4])]
    rows += [(None, [1, 0])]
    rows += [(100 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    assert search(spark, rows, 100) == {0: [(2.0, 1), (2.0, 2), (3.0, 3)]}


def test_no_candidates(spark):
    assert not search(spark, [], 100)
    assert not search(spark, [(0, [1.0])], 100)
