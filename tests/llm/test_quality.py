"""Tests for the co-trained quality classifier, including evaluation on held-out labels."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kinolake.llm.inputs import read_table
from kinolake.llm.quality import co_train
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    make_numbered_documents,
)
from tests.support import rows_of


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return read_table(spark, sample_dir, "documents"), read_table(
        spark, sample_dir, "labels"
    )


@pytest.fixture(scope="module")
def model(tables):
    docs_df, labels_df = tables
    return co_train(docs_df, labels_df.where("doc_id % 3 != 0"))


def test_held_out_accuracy_and_calibration(tables, model):
    docs_df, labels_df = tables
    held_out_df = model.score(docs_df).join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    accuracy, brier_score = held_out_df.agg(
        F.avg((F.col("keep").cast("int") == F.col("quality")).cast("int")),
        F.avg((F.col("score") - F.col("quality")) ** 2),
    ).first()
    assert accuracy >= 0.97 and brier_score <= 0.03
    assert all(count > 0 for count in model.pseudo_labels.values())


def test_content_view_learns_new_spam_pattern_from_metadata_pseudo_labels(
    spark, corpus
):
    prefixes = (text[:400] for _, text in corpus[:300] if "|" not in text)
    prose = [text for text in prefixes if text.count(".") > 2]
    known_spam = [text.upper().replace(" ", "!! ") for text in prose[:30]]
    new_spam = [text.replace(" ", " ~^ ") for text in prose[30:70]]
    rows = [(text, "farm") for text in known_spam] + [
        (text, "press") for text in prose[:30]
    ]
    rows += [(text, "farm") for text in new_spam[:30]] + [
        (text, "press") for text in prose[30:60]
    ]
    docs_df = make_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        doc_id=pa.int64(),
        text=pa.string(),
        source=pa.string(),
    )
    labels_df = make_labels_df(spark, [(n, int(n >= 30)) for n in range(60)])

    def mean_content_score(rounds):
        scores_df = co_train(docs_df, labels_df, exchanges=rounds).score(
            make_numbered_documents(spark, new_spam[30:])
        )
        return scores_df.agg(F.avg("content_score")).first()[0]

    assert mean_content_score(2) < 0.3 < 0.5 < mean_content_score(0)


def test_keeps_high_quality_text_without_line_breaks(spark, tables, model):
    docs_df, labels_df = tables
    high_quality_df = docs_df.join(labels_df.where("quality = 1"), "doc_id").where(
        "n_chars > 300"
    )
    single_line_df = high_quality_df.select(
        "doc_id", F.translate("text", "\n", " ").alias("text")
    )
    assert model.score(single_line_df).where("NOT keep").isEmpty()


def test_handles_edge_case_rows(spark, model):
    source_df = documents(spark, EDGE_CASE_ROWS)
    scores = model.score(source_df).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {row.score for row in scores if row.doc_id in (10_000, 10_001, 10_002)} == {
        0.0
    }
    filtered_df = model.keep_good(source_df)
    assert filtered_df.dtypes == source_df.dtypes
    assert rows_of(filtered_df, "doc_id") == Counter(
        (row.doc_id,) for row in scores if row.keep
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_keeps_non_blank_rows_when_labels_are_insufficient(spark, rows):
    unusable_labels = [(-7, 0), (-7, 1), (10_000, 0), (None, None)]
    labels_df = make_labels_df(spark, [(10_003, 1), (10_003, 1), *unusable_labels])
    source_df = documents(spark, rows)
    filtered_df = co_train(source_df, labels_df).keep_good(source_df)
    assert rows_of(filtered_df, "doc_id", "text") == Counter(
        row for row in rows if (row[1] or "").strip()
    )


def test_trains_with_two_labels_and_no_unlabelled_rows(spark):
    source_df = make_numbered_documents(spark, ["plain words", "$$$ ###"])
    model = co_train(source_df, make_labels_df(spark, [(0, 1), (1, 0)]), exchanges=1)
    assert all(0 < row.score < 1 for row in model.score(source_df).collect())
