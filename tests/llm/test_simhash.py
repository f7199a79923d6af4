"""Tests for SimHash fingerprints, edges and connected components against an all-pairs reference."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from kinolake.llm.components import connected_components
from kinolake.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from kinolake.session import session_settings
from tests.llm.support import EDGE_CASE_ROWS, documents, make_df
from tests.support import rows_of


def signed(value):
    return value - (value >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in bits))


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def close_pairs(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and hamming_distance(a, b) <= radius
    ]


def test_matches_reference_on_corpus_with_edge_cases(spark, corpus):
    near_duplicates = [
        (20_000 + n, f"{text} Thanks.") for n, (_, text) in enumerate(corpus[:30])
    ]
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in corpus + near_duplicates
    ]
    fingerprints = {value for _, value in rows}
    components = reference_components(fingerprints, close_pairs(fingerprints, 4))
    assert sum(len(members) > 1 for members in components.values()) > 20

    def component_id(value):
        return min(
            i for i, other in rows if i is not None and other in components[value]
        )

    assigned_rows = [row for row in rows if row[0] is not None or row[1] == 0]
    expected = Counter(
        (*row, component_id(row[1]) if row in assigned_rows else None) for row in rows
    )
    assert (
        rows_of(near_duplicate_groups(documents(spark, corpus + near_duplicates)))
        == expected
    )


@pytest.mark.parametrize(
    ("radius", "cell_size"), [(0, 99), (1, 99), (3, 9999), (4, 999), (4, 2**19)]
)
def test_edges_yield_same_components_as_all_pairs(spark, radius, cell_size):
    rng, fingerprints = random.Random(radius), [0, 2**64 - 1, 2**63]
    fingerprints += [rng.getrandbits(64) for _ in range(20)]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(1, radius + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [fingerprints[5] ^ rng.getrandbits(12) << 52 for _ in range(150)]
    fingerprints = set(map(signed, fingerprints))
    df = make_df(spark, [(value,) for value in fingerprints], fingerprint=pa.int64())
    edges = [tuple(edge) for edge in link_fingerprints(df, radius, cell_size).collect()]
    assert len(set(edges)) == len(edges)
    assert all(hamming_distance(a, b) <= radius for a, b in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, close_pairs(fingerprints, radius)
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    fingerprints = range(1024)
    edges = link_fingerprints(
        spark.range(len(fingerprints)).toDF("fingerprint")
    ).collect()
    assert len(edges) < len(close_pairs(fingerprints, 4)) / 3
    assert len(reference_components(fingerprints, edges)[0]) == len(fingerprints)


def test_connected_components_merges_long_chains_across_partitions(spark):
    edges_df = spark.range(3000).where("id % 1000 != 999").selectExpr("id", "id + 1")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots = dict(connected_components(edges_df).collect())
    assert len(roots) == 3000
    assert (
        len(set(roots.values()))
        == len({(node // 1000, roots[node]) for node in roots})
        == 3
    )


def test_deduplication_keeps_one_row_per_group(spark):
    source_df = documents(spark, [*EDGE_CASE_ROWS, (5, "ONE"), (6, " one\n")])
    deduplicated_df = drop_near_duplicates(source_df)
    assert deduplicated_df.dtypes == source_df.dtypes
    ids = Counter(doc_id for (doc_id,) in deduplicated_df.select("doc_id").collect())
    assert ids == Counter([10_000, 5, 10_004, 10_004, None, -7, 2**62])


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
