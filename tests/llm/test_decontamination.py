"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from kinolake.llm.decontamination import find_contamination, remove_contaminated
from tests.llm.support import EDGE_CASE_ROWS, documents, make_df
from tests.support import rows_of


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def benchmark(spark, items):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


def brute_force(rows, items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        size = min(window, len(item_words := words(text)))
        for start in range(len(item_words) - size + 1 if item_words else 0):
            ngram_index[tuple(item_words[start : start + size])].add(item_id)
    expected = Counter()
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        doc_words = words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(doc_words) - size + 1):
                if item_ids := ngram_index.get(tuple(doc_words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        expected[
            doc_id, len(doc_words), len(hit_positions), tuple(sorted(matched_ids))
        ] += 1
    return expected


def found(spark, rows, items, window=10, **options):
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), window, **options
    )
    return rows_of(result, "doc_id", "n_words", "n_hit", "item_ids")


def test_matches_brute_force_on_corpus_with_edge_cases(spark, corpus):
    items = [(n, text[200:500].upper()) for n, (_, text) in enumerate(corpus[:40])]
    items += [
        (50, "ONE"),
        (50, "one"),
        (51, None),
        (52, "?!"),
        (None, "another text"),
        items[0],
    ]
    assert found(spark, corpus, items, shard_bytes=100_000) == brute_force(
        corpus, items, 10
    )


@pytest.mark.parametrize("benchmark_bytes", [2**20, 500])
def test_finds_dense_overlaps_in_single_or_multiple_passes(spark, benchmark_bytes):
    rng = random.Random(2)

    def make_rows(count, max_words):
        sizes = (rng.randrange(max_words) for _ in range(count))
        return [
            (n, " ".join(rng.choices("aaabc", k=size))) for n, size in enumerate(sizes)
        ]

    rows = make_rows(80, 40)
    items = [item for item in make_rows(40, 16) if len(item[1]) > 5]
    expected = brute_force(rows, items, 6)
    assert found(spark, rows, items, 6, benchmark_bytes=benchmark_bytes) == expected


def test_reports_longest_matches_with_offsets(spark):
    item = [f"w{n}" for n in range(30)]
    rows = [
        (1, " ".join(["x", "y", *item[5:22], "z", *item[:10]])),
        (2, " ".join(item[:9])),
        (3, " ".join(item[9:18])),
    ]
    source_df = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    result = find_contamination(
        source_df, benchmark(spark, [(7, ", ".join(item))])
    ).collect()
    matches = {row.doc_id: [tuple(match) for match in row.matches] for row in result}
    assert matches == {1: [(2, 17, 7, 5), (20, 10, 7, 0)], 2: [], 3: []}


def test_remove_contaminated_preserves_clean_rows_and_schema(spark):
    source_df = documents(spark, EDGE_CASE_ROWS)
    clean_df = remove_contaminated(source_df, benchmark(spark, [(1, "id and all")]))
    assert clean_df.dtypes == source_df.dtypes
    expected = Counter(
        row for row in EDGE_CASE_ROWS if "id and all" not in (row[1] or "")
    )
    assert rows_of(clean_df, "doc_id", "text") == expected


def test_empty_tables(spark):
    assert not found(spark, [], [(1, "a b")])
    assert found(spark, EDGE_CASE_ROWS, []) == brute_force(EDGE_CASE_ROWS, [], 10)
