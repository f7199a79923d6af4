"""Tests for PII patterns, the neural tagger and masking. All personal data is synthetic."""

import dataclasses
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinolake.llm import pii
from kinolake.llm.pii_patterns import find_pattern_spans
from kinolake.llm.spans import SPANS_TYPE
from kinolake.llm.tagger import Tagger
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import rows_of

FRAGMENTS = [*"@. -+(é_a", "b.c", "0.", "25", "256.", "4111", "1111"]


def plain_spans(text):
    def digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        weighted = "".join(
            str(d * (1 + i % 2)) for i, d in enumerate(reversed(digits(value)))
        )
        return 13 <= len(digits(value)) <= 19 and sum(digits(weighted)) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return pii.train_model(
        pii.label_by_patterns(documents(spark, corpus[:150] + EDGE_CASE_ROWS))
    )


@pytest.fixture
def tiny():
    tagger = Tagger.untrained(np.arange(5), tags=3, width=2, hidden=3, seed=1)
    rng = np.random.default_rng(2)
    tagger = Tagger(
        *(weights + rng.normal(0, 0.7, weights.shape) for weights in tagger)
    )
    return tagger, rng.integers(5, size=(5, 40)), rng.integers(3, size=(5, 40))


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
@settings(max_examples=1000, deadline=None, derandomize=True)
def test_pattern_spans_match_reference(parts):
    assert find_pattern_spans("".join(parts)) == plain_spans("".join(parts))


def test_patterns_run_in_linear_time_on_repeated_characters():
    assert find_pattern_spans("a" * 300_000 + " @ " + "7" * 300_000 + ".1.1.1") == []


def test_gradients_match_finite_differences(tiny):
    tagger, symbols, tags = tiny
    loss, gradients = tagger.loss_and_gradients(symbols, tags)
    for weights, gradient in zip(tagger, gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            numerical_gradient = (
                tagger.loss_and_gradients(symbols, tags)[0] - loss
            ) / 1e-6
            weights[index] -= 1e-6
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-4)


def test_viterbi_finds_highest_scoring_path(tiny):
    tagger, symbols, _ = tiny
    scores = tagger.emissions(symbols)
    scores[:, 0] += np.linspace(-6, 6, scores.shape[2])
    for sequence_index, tags in enumerate(tagger.best_tags(scores).T):
        path_scores = {
            path: scores[range(5), path, sequence_index].sum()
            + tagger.transitions[path[:-1], path[1:]].sum()
            for path in itertools.product(range(3), repeat=5)
        }
        assert tuple(tags) == max(path_scores, key=path_scores.get)


@pytest.mark.parametrize("seed", range(20))
def test_sequence_pruning_does_not_change_viterbi_paths(tiny, monkeypatch, seed):
    rng = np.random.default_rng(seed)
    tagger = tiny[0]._replace(transitions=rng.normal(0, 2, (5, 5)))
    scores = rng.normal(0, 2, (6, 5, 2000))
    scores[:, 0] += np.linspace(0, 20, 2000)
    assert not tagger._may_hold_spans(scores).all()
    tags_with_pruning = tagger.best_tags(scores)
    monkeypatch.setattr(Tagger, "_may_hold_spans", lambda *_: np.ones(2000, bool))
    assert (tags_with_pruning == tagger.best_tags(scores)).all()


def test_tagger_held_out_accuracy_without_patterns(model, corpus):
    rng, texts, labels = random.Random(9), [], []
    for _, text in corpus[150:300]:
        if not re.search("[0-9@]", text):
            a = rng.randint(100, 255)
            b = rng.randint(100, 255)
            c = rng.randint(1000, 9999)
            values = {
                "email": f"ann.{a}@post{b % 10}.example.org",
                "ip": f"{a}.{b}.{c % 99}.{c % 255}",
                "card": f"{c} {c + 1:04} {a}7 {b}3",
                "phone": rng.choice([f"+1 ({a}) 555-{c}", f"({a}) 555-{c}"]),
            }
            kind = rng.choice(list(values))
            offset = text.rfind(" ", 0, rng.randrange(len(text))) + 1
            texts.append(f"{text[:offset]}{values[kind]} {text[offset:]}")
            labels.append([(kind, offset, offset + len(values[kind]))])
    assert len(texts) > 100
    assert (
        np.mean([pred == label for pred, label in zip(model.tag(texts), labels)]) >= 0.9
    )


def test_detects_spans_across_window_boundaries(model):
    small_window_model = dataclasses.replace(model, core=16)
    phone = "+1 (202) 555-0143"
    texts = [f"{'to and of ' * 3}{'a' * shift} {phone} in the" for shift in range(17)]
    expected = [
        [("phone", text.index("+"), text.index("+") + len(phone))] for text in texts
    ]
    assert small_window_model.tag(texts) == expected


def test_finds_pii_in_corpus_with_edge_cases(spark, corpus, model):
    result = pii.find_pii(documents(spark, corpus), model).collect()
    expected = Counter((doc_id, tuple(plain_spans(text))) for doc_id, text in corpus)
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.base_spans))) for row in result)
        == expected
    )
    assert all(set(row.base_spans) <= set(row.spans) for row in result)
    assert any(len(row.spans) > len(row.base_spans) for row in result)
    clean_ids = {
        doc_id for doc_id, text in corpus if not re.search("[0-9@]", text or "")
    }
    assert not any(row.spans for row in result if row.doc_id in clean_ids)


def test_masks_pii_and_updates_char_count(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "é write to kim@example.com or ring +1 (202) 555-0143 at noon"),
    ]
    source_df = documents(spark, rows).withColumn("n_chars", F.lit(-1).cast("long"))
    masked_df = pii.mask_pii(source_df, model)
    assert masked_df.dtypes == source_df.dtypes
    text = "é write to [EMAIL] or ring [PHONE] at noon"
    expected = [*((*row, -1) for row in EDGE_CASE_ROWS), (1, text, len(text))]
    assert rows_of(masked_df, "doc_id", "text", "n_chars") == Counter(expected)
    assert pii.find_pii(documents(spark, []), model).collect() == []


def test_learns_custom_entity_types_from_labels(spark):
    rng = random.Random(1)
    texts = [
        f"{'the form of ' * rng.randint(1, 9)}ID~{n}~{n} was sent"
        for n in range(100, 400)
    ]
    rows = [(text, [("badge", text.index("ID"), text.index(" was"))]) for text in texts]
    rows += [
        (None, None),
        ("short", [None, (None, 0, 2), ("badge", 3, None), ("badge", 70, 99)]),
    ]
    labelled_df = spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}")
    model = pii.train_model(labelled_df, made_up_snippets=300, steps=80)
    assert model.find(["of the ID~555~123 was"]) == ([[]], [[("badge", 7, 17)]])
