"""Tests for suffix sorting and substring deduplication against brute-force references."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinolake.llm import substring_dedup
from kinolake.llm.parcels import unpack_records
from kinolake.llm.substring_dedup import remove_repeated_substrings
from kinolake.llm.suffix_sort import COVER, PERIOD, CoveredText, suffix_array
from tests.llm.support import documents
from tests.support import operator_outputs

repetitive_texts = st.lists(
    st.tuples(
        st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abcab"]), st.integers(1, 70)
    ),
    max_size=8,
).map(lambda parts: b"".join(pattern * repeats for pattern, repeats in parts))


def brute_force(rows, length):
    texts = [
        (float("inf") if i is None else i, (text or "").encode()) for i, text in rows
    ]
    first_seen = {}
    for sort_key, data in sorted(texts):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], sort_key)
    expected = Counter()
    for (doc_id, _), (sort_key, data) in zip(rows, texts):
        mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < sort_key:
                mask[start : start + length] = [True] * length
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(data)), mask.__getitem__)
            if is_dup
        ]
        deduplicated = bytes(byte for byte, is_dup in zip(data, mask) if not is_dup)
        expected[
            doc_id,
            len(data),
            tuple((run[0], run[-1] + 1) for run in runs),
            deduplicated,
        ] += 1
    return expected


def found(spark, rows, length, **options):
    result = remove_repeated_substrings(
        documents(spark, rows), length, **options
    ).collect()
    return Counter(
        (i, n, tuple(map(tuple, spans)), bytes(data)) for i, n, spans, data in result
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@given(repetitive_texts | st.binary(max_size=200), st.sampled_from([7, 64, 1000]))
@settings(deadline=None, derandomize=True)
def test_blockwise_sort_builds_suffix_array(text, block_size):
    covered_text = CoveredText(np.frombuffer(text, np.uint8))
    blocks = list(covered_text.sorted_blocks(np.arange(len(text)), block_size))
    assert np.concatenate(blocks).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@given(repetitive_texts)
@settings(deadline=None, derandomize=True)
def test_prefix_doubling_builds_suffix_array(text):
    suffix_offsets = suffix_array(np.array(list(text), np.int64))
    assert suffix_offsets.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_matches_brute_force_on_corpus_with_edge_cases(spark, corpus):
    expected = brute_force(corpus, 50)
    assert sum(bool(spans) for _, _, spans, _ in expected) > 20
    assert found(spark, corpus, 50, lot_bytes=50_000) == expected


def test_min_length_boundary_and_within_document_repeats(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=200))
    rows = [(1, text * 2), (2, "x" + text[:49]), (3, text[49:99] + "y"), (4, text[:25])]
    rows += [(5, "é" * 40), (6, text[25:50]), (7, "©" + "é" * 30)]
    assert found(spark, rows, 50) == brute_force(rows, 50)


@pytest.mark.parametrize("length", [8, 21, 50])
def test_resolves_skewed_anchors_over_multiple_rounds(spark, length):
    rng = random.Random(length)
    shared_text = "".join(rng.choices("abc", k=90))
    parts = ["a", "b", shared_text, shared_text[:40], "z" * 70]
    rows = [(rng.randrange(500), "".join(rng.choices(parts, k=6))) for _ in range(150)]
    assert found(spark, rows, length, crowd=16) == brute_force(rows, length)


@pytest.fixture
def shard_loads(monkeypatch):
    """Record the number of passages sent to each shard in each deduplication round."""
    counts, run_round = [], substring_dedup._run_heat

    def run_round_spy(job, passages_df, round_index):
        batches = passages_df.where("NOT decided").toArrow()
        destinations = batches["destination"].to_numpy()
        for shard in set(destinations):
            counts.append(
                len(
                    unpack_records(
                        batches.filter(destinations == shard), job.passage_type
                    )
                )
            )
        return run_round(job, passages_df, round_index)

    monkeypatch.setattr(substring_dedup, "_run_heat", run_round_spy)
    return counts


def test_duplicate_passages_are_distributed_across_shards(spark, shard_loads):
    rows = [
        (n, "exactly one window of fifty bytes, in every copy!!") for n in range(3000)
    ]
    assert found(spark, rows, 50, crowd=64, lot_bytes=500) == brute_force(rows, 50)
    assert max(shard_loads) <= 64


def test_heavily_duplicated_rows_are_processed_once(spark):
    text = "".join(random.Random(2).choices("abcdefgh", k=120))
    rows = (
        [(5, text)] * 9000
        + [(None, None)] * 4096
        + [(1, text[:60]), (9, text), (9, text)]
    )
    with operator_outputs(spark, "InArrow") as output_row_counts:
        assert found(spark, rows, 50, lot_bytes=20_000) == brute_force(rows, 50)
    assert 0 < max(output_row_counts) < 100


def test_long_periodic_texts_shuffle_each_passage_once(spark, shard_loads):
    text = "and so on " * 300_000
    assert found(spark, [(2, text), (1, text)], 50) == {
        (1, len(text), (), text.encode()): 1,
        (2, len(text), ((0, len(text)),), b""): 1,
    }
    assert sum(shard_loads) < 10_000


def test_empty_table(spark):
    assert not found(spark, [], 50)
