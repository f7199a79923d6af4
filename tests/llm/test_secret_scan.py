"""Tests for secret scanning against a pure-Python reference. All credentials are fake."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kinolake.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    peak_entropy,
    scan_secrets,
)
from tests.llm.support import documents, make_numbered_documents, runs_python

ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
RANDOM_KEY = "q7Zp3Kx9Vb2Lw8Rt5Ym1Nc6Hd4Gs0Jf"


def base_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


def find_non_base_spans(spark, texts, **options):
    rows = (
        scan_secrets(make_numbered_documents(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in row.spans if s not in row.base_spans]
        for text, row in zip(texts, rows)
    ]


def test_base_spans_match_reference(spark, corpus):
    rng = random.Random(3)
    parts = [
        "Token",
        "api_KEY",
        "secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
    ]
    parts += ["0123abcd", "A1B2C3D", "x.y/z"]
    rows = corpus + [(-n, "".join(rng.choices(parts, k=80))) for n in range(10, 400)]
    rows.append((-1, "é 0123456789abcdef" * 3000))
    result = scan_secrets(documents(spark, rows)).collect()
    expected = Counter((doc_id, base_spans(text)) for doc_id, text in rows)
    assert {span[0] for _, spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.base_spans))) for row in result)
        == expected
    )
    assert all(set(row.base_spans) <= set(row.spans) for row in result)


@pytest.mark.parametrize(
    "of_class", CHARACTER_CLASSES, ids=lambda char_class: char_class.name
)
def test_incremental_entropy_matches_full_recomputation(spark, of_class):
    rng, width = random.Random(4), of_class.window
    texts = [
        "".join(rng.choices(of_class.alphabet[-alphabet_size:], k=width + extra_chars))
        for alphabet_size in (1, 2, 9, 99)
        for extra_chars in (0, 1, 70)
    ]

    def entropy(window):
        return -sum(n / width * math.log2(n / width) for n in Counter(window).values())

    peaks_df = make_numbered_documents(spark, texts).select(
        "text", peak_entropy(F.col("text"), of_class)
    )
    for text, peak in peaks_df.collect():
        windows = (
            text[start : start + width] for start in range(len(text) - width + 1)
        )
        assert peak == pytest.approx(max(map(entropy, windows)), abs=1e-9)


def test_detects_high_entropy_strings(spark):
    upper_hex = "9F3A07C5D1E8B264A0F7"
    padded = "a" * 200 + RANDOM_KEY
    texts = [
        f"é {RANDOM_KEY}.",
        upper_hex,
        padded,
        "JBSWY3DPEHPK3PXQ7ZMN",
        f"token={RANDOM_KEY}",
    ]
    assert find_non_base_spans(spark, texts) == [
        [("entropy_base64", RANDOM_KEY)],
        [("entropy_hex", upper_hex)],
        [("entropy_base64", padded)],
        [("entropy_base32", texts[3])],
        [],
    ]


def test_allow_list_suppresses_false_positives(spark):
    non_secrets = [
        "Thequickbrownfoxjumpsoverlazydogs",
        "QuickBrownFoxJumpsOverLazyDog",
        "usr/local/lib/python3/dist-packages/jinx",
        "3F2504E0-4F89-41D3-9A0C-7B05E82C6301",
        f"sha384-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert find_non_base_spans(spark, non_secrets) == [[]] * len(non_secrets)
    assert all(find_non_base_spans(spark, non_secrets[:3], allow_list=[]))
    assert find_non_base_spans(
        spark, [RANDOM_KEY], allow_list=[*ALLOW_LIST, "^q7Zp"]
    ) == [[]]


def test_prose_has_no_entropy_findings(spark, corpus):
    prose = [text for _, text in corpus if not re.search("[0-9]", text or "")]
    assert not any(find_non_base_spans(spark, prose))


def test_handles_empty_table_and_avoids_python_udfs(spark):
    result = scan_secrets(documents(spark, []))
    assert result.collect() == []
    assert not runs_python(scan_secrets(make_numbered_documents(spark, ["text"])))
