"""Connected components of a graph with 64-bit node ids, using iterative randomized contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.llm.batches import mix64
from kinolake.operators.joins import skew_join
from kinolake.sources.scratch import Scratch, materialize

_EDGE_BATCH_SIZE = 2**19


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list to ``root``, the representative node of its component.

    In each iteration, tasks compute the local components of their edges, and each node is mapped
    to the node with the lowest hash (``lot``) that any task connected it to. The remaining edges
    between distinct nodes form the next, smaller graph. Rehashing on every iteration contracts
    even long chains in a logarithmic number of iterations. Each iteration is materialized, so
    losing an executor only reruns that executor's tasks.
    """
    with Scratch(edges.sparkSession, "components") as scratch:
        edges, mappings = scratch.materialize(edges.toDF("a", "b")), []
        edge_count = edges.count()
        for step in count():
            # Larger partitions let each task contract more edges, so fewer iterations are needed.
            partitioned = edges.hint("rebalance", "a").coalesce(
                edge_count // _EDGE_BATCH_SIZE + 1
            )
            local_roots = partitioned.mapInArrow(
                partial(_find_local_roots, step), "node bigint, root bigint, lot bigint"
            )
            mapping = local_roots.groupBy("node").agg(
                F.min_by("root", "lot").alias("root")
            )
            mappings.append(scratch.materialize(mapping))
            for endpoint in ("a", "b"):
                edges_with_root = skew_join(
                    edges, mappings[-1].toDF(endpoint, "root"), endpoint
                )
                edges = edges_with_root.withColumn(endpoint, F.col("root")).drop("root")
            remaining_edges = edges.where("a != b").select(
                F.least("a", "b"), F.greatest("a", "b")
            )
            edges = scratch.materialize(remaining_edges.toDF("a", "b").distinct())
            if not (edge_count := edges.count()):
                break

        roots = mappings.pop()
        for mapping in reversed(mappings):
            resolved = skew_join(mapping, roots.toDF("root", "final"), "root", "left")
            roots = resolved.select("node", F.coalesce("final", "root").alias("root"))
        return materialize(roots, "components")


def _find_local_roots(
    step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(chunk.shape[1] for chunk in edge_buffer) >= _EDGE_BATCH_SIZE:
            yield _contract_edges(np.hstack(edge_buffer), step)
            edge_buffer = []
    if edge_buffer:
        yield _contract_edges(np.hstack(edge_buffer), step)


def _contract_edges(edges: np.ndarray, step: int) -> pa.RecordBatch:
    """Map each node in a batch of edges to the lowest-hash node of its local component."""
    endpoint_hashes = mix64(mix64(mix64(edges.ravel()) + np.uint64(step))).view(
        np.int64
    )
    hashes, first_idx, inverse = np.unique(
        endpoint_hashes, return_index=True, return_inverse=True
    )
    nodes, roots, (a, b) = (
        edges.ravel()[first_idx],
        np.arange(len(hashes)),
        inverse.reshape(2, -1),
    )
    while (a != b).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        a, b = roots[a], roots[b]
    return pa.record_batch({"node": nodes, "root": nodes[roots], "lot": hashes[roots]})
