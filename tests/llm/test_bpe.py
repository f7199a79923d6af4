"""Test matrix BPE for parity with tiktoken and for encode/decode round trips."""

import base64
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kinolake.llm import bpe
from kinolake.llm.inputs import load_standard_vocabulary
from tests.llm.support import EDGE_CASE_ROWS, documents, make_df
from tests.support import rows_of

BYTES = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_corpus_matches_tiktoken_and_round_trips(
    spark, corpus, vocabulary, expected_ids
):
    result = bpe.encode(documents(spark, corpus), vocabulary, round_trip=True)
    expected = Counter(
        (
            doc_id,
            ids := tuple(expected_ids(text or "")),
            len(ids),
            (text or "").encode(),
        )
        for doc_id, text in corpus
    )
    assert rows_of(result, "doc_id", "token_ids", "n_tokens", "decoded") == expected


@given(
    texts=st.lists(st.text() | st.text(" \n\t\x1c\x85'sdl0²a."), min_size=1, max_size=5)
)
@settings(deadline=None, derandomize=True)
def test_arbitrary_text_matches_tiktoken(vocabulary, expected_ids, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


@pytest.mark.parametrize("length", [2, 3, 511, 1024, 1025, 20_000])
def test_long_pieces_merge_leftmost_first(vocabulary, expected_ids, length):
    random_text = "".join(random.Random(length).choices("etaoin", k=length))
    texts = [
        "a" * length,
        "=" * length,
        " " * length,
        "9" * length,
        random_text,
        "<|endoftext|>",
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_vocabulary_with_unreachable_and_out_of_order_tokens():
    ranks = {**BYTES, b"abc": 256, b"bc": 257, b"ab": 258, b"xyz": 259}
    texts = ["abcabc", "xyz", "xyzx", "abab bcbc"]
    encoded = bpe.Vocabulary(ranks).encode(pa.array(texts)).to_pylist()
    assert encoded == [make_tiktoken_encoder(ranks)(text) for text in texts]


def test_rejects_incomplete_vocabularies():
    with pytest.raises(ValueError, match="gaps"):
        bpe.Vocabulary({**BYTES, b"ab": 300})
    with pytest.raises(ValueError, match="single byte"):
        bpe.Vocabulary({b"a": 0})


def test_standalone_decode_round_trips_and_handles_nulls(spark, vocabulary):
    decoded = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
    )
    expected = Counter(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )
    assert rows_of(decoded, "doc_id", "decoded") == expected
    nulls_df = make_df(
        spark, [(None,), ([64, None, 65],)], token_ids=pa.list_(pa.int32())
    )
    assert rows_of(bpe.decode(nulls_df, vocabulary), "decoded") == Counter(
        [(b"",), (b"ab",)]
    )


def test_empty_table(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
