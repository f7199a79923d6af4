"""Tests for named query digests and the end-to-end pipeline on the sample tables."""

import hashlib
import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kinolake.llm import bpe, queries
from kinolake.llm.inputs import read_table, load_standard_vocabulary
from kinolake.sources.scratch import materialize
from tests.llm import test_decontamination, test_pii, test_secret_scan, test_simhash
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import rows_of


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def read_input_rows(input_dir, table_name, *columns):
    table = pq.read_table(f"{input_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_input_rows(sample_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def overlaps(sample_dir, texts):
    items = read_input_rows(sample_dir, "benchmark", "item_id", "text")
    return test_decontamination.brute_force(texts, items, 10)


def test_page_texts_match_article_content(spark, sample_dir):
    expected = Counter()
    for page_id, url, markup in read_input_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id, url, text, len(text)] += 1
    assert rows_of(queries.page_texts(spark, sample_dir)) == expected


def test_benchmark_overlap(spark, sample_dir, overlaps):
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(items),
            digest(",".join(sorted(map(str, items)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, items in overlaps
    )
    assert (
        rows_of(queries.benchmark_overlap(spark, sample_dir).drop("longest_match"))
        == expected
    )


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (
            queries.secret_findings,
            test_secret_scan.base_spans,
            ["assign", "access", "hex"],
        ),
        (queries.personal_data, test_pii.plain_spans, ["email", "ip", "card", "phone"]),
    ],
)
def test_span_counts_and_digests_match_reference(
    spark, sample_dir, texts, query, find, kinds
):
    expected = Counter()
    for doc_id, text in texts:
        spans = find(text)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        expected[
            (doc_id, *counts, digest(",".join("{}:{}:{}".format(*s) for s in spans)))
        ] += 1
    result = query(spark, sample_dir)
    assert result.columns == [
        "doc_id",
        *(f"n_{kind}" for kind in kinds),
        "base_sha256",
        "spans",
    ]
    assert rows_of(result.drop("spans")) == expected


def test_fingerprints_are_formatted_as_unsigned_hex(spark, sample_dir, texts):
    fingerprints = dict(
        queries.simhash_groups(spark, sample_dir).drop("component_id").collect()
    )
    assert len(fingerprints) == len(texts)
    for doc_id, text in texts[:50]:
        assert (
            fingerprints[doc_id]
            == f"{test_simhash.reference_fingerprint(text) % 2**64:016x}"
        )


def test_unmodified_texts_keep_their_digest(spark, sample_dir, texts):
    digests = {doc_id: digest(text) for doc_id, text in texts}
    tokens_df = queries.token_digests(spark, sample_dir)
    assert dict(tokens_df.select("doc_id", "decoded_sha256").collect()) == digests
    for row in queries.repeated_substrings(spark, sample_dir).collect():
        assert (row.kept_sha256 == digests[row.doc_id]) == (row.n_removed == 0)
        assert 50 * row.n_spans <= row.n_removed <= row.n_bytes


def test_pipeline_end_to_end(spark, sample_dir, texts, overlaps):
    decoded_df = bpe.decode(
        corpus_pipeline.run(spark, sample_dir), load_standard_vocabulary()
    )
    output = {
        i: bytes(data).decode()
        for i, data in decoded_df.select("doc_id", "decoded").collect()
    }
    labels = dict(read_input_rows(sample_dir, "labels", "doc_id", "quality"))
    inputs = dict(texts)
    contaminated_ids = {doc_id for doc_id, _, n_hit, _ in overlaps if n_hit}

    assert sum(labels.get(doc_id) == 0 for doc_id in output) <= 2
    assert len({inputs[doc_id] for doc_id in output}) == len(output)
    assert not contaminated_ids & output.keys()
    assert not any(test_pii.plain_spans(text) for text in output.values())
    assert all(
        text == inputs[i]
        for i, text in output.items()
        if not re.search(r"\d", inputs[i])
    )
    suffix_counts = Counter(text[-200:] for text in inputs.values())
    unique_ids = {doc_id for doc_id, text in texts if suffix_counts[text[-200:]] == 1}
    clean_ids = {
        doc_id for doc_id in unique_ids - contaminated_ids if labels.get(doc_id)
    }
    assert len(clean_ids & output.keys()) >= 0.98 * len(clean_ids)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_stages_handle_empty_and_edge_case_tables(spark, sample_dir, rows):
    sample_df = read_table(spark, sample_dir, "documents").where(
        f"doc_id < {20 * len(rows)}"
    )
    source_df = materialize(
        sample_df.unionByName(documents(spark, rows), allowMissingColumns=True), "odd"
    )
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filters:
        result = materialize(stage(spark, source_df, sample_dir), "stage")
        assert result.dtypes == source_df.dtypes
        assert 0.7 * source_df.count() <= result.count() <= source_df.count()
    assert len(tokenize(spark, source_df, sample_dir).collect()) == source_df.count()
