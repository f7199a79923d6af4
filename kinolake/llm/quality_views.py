"""Feature extraction for the two co-training views: text content and page metadata."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kinolake.functions.binding import let
from kinolake.llm.batches import (
    chunked_udf,
    sliding_64bit_view,
    flatten_to_bytes,
    run_start_mask,
    mix64,
    to_struct_array,
    find_true_runs,
)
from kinolake.llm.rows import text_or_empty

VIEWS = ("content", "metadata")

_BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
_WORD_HASH_BUCKETS = 64
_SHORT_LINE_LENGTH = 30
_CATEGORY_HASH_BUCKETS = {"source": 64, "lang": 16}


def build_feature_views(columns: list[str]) -> Column:
    """Build a struct with one feature array per view, given the available input columns.

    ``content`` holds character, word and repetition features of the whole text, and is null if it
    has no words. ``metadata`` holds the page's size and line layout, and its hashed ``source`` and
    ``lang``. A null or missing ``source`` or ``lang`` is treated as its own category.
    """
    features_udf = chunked_udf(
        _extract_features, "struct<content: array<float>, layout: array<float>>"
    )
    categories = [
        _one_hot(text_or_empty(name) if name in columns else F.lit(""), num_buckets)
        for name, num_buckets in _CATEGORY_HASH_BUCKETS.items()
    ]
    return let(
        features_udf(text_or_empty()),
        lambda features: F.struct(
            features["content"].alias("content"),
            F.concat(features["layout"], *categories).alias("metadata"),
        ),
    )


def _one_hot(value: Column, num_buckets: int) -> Column:
    bucket = F.pmod(F.xxhash64(value), F.lit(num_buckets)).cast("int")
    return F.array_insert(
        F.array_repeat(F.lit(0), num_buckets - 1), bucket + 1, 1
    ).cast("array<float>")


def _extract_features(texts: pa.Array) -> pa.Array:
    """Extract features scaled to roughly [0, 1], so that they can share one L2 penalty."""
    text, offsets = flatten_to_bytes(texts)
    word_hashes, word_counts = _hash_words(text, offsets)
    content = np.hstack(
        [_character_features(text, offsets), _word_features(word_hashes, word_counts)]
    )
    return to_struct_array(
        content=_to_list_array(content, pa.array(word_counts == 0)),
        layout=_to_list_array(_layout_features(text, offsets)),
    )


def _character_features(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute byte class frequencies, square-rooted so that letters do not dominate rare symbols."""
    classes = np.zeros((256, len(_BYTE_CLASSES) + 2))
    for class_index, chars in enumerate(_BYTE_CLASSES):
        classes[list(chars.encode()), class_index] = 1
    classes[: ord(" ") + 1, -2] = classes[0x7F:, -1] = 1
    counts = np.array(
        [np.bincount(text[a:b], minlength=256) for a, b in pairwise(offsets)]
    )
    return np.sqrt(counts @ classes / np.maximum(np.diff(offsets), 1)[:, None])


def _hash_words(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each word's length, prefix and suffix, and the word count of each text."""
    starts, ends = find_true_runs(text > ord(" "), offsets)
    view = sliding_64bit_view(
        np.frombuffer(text.tobytes().lower() + bytes(8), np.uint8), ">u8"
    )
    widths = np.minimum(ends - starts, 8)
    prefix, suffix = (
        view[pos] >> (64 - 8 * widths).view(np.uint64)
        for pos in (starts, ends - widths)
    )
    hashes = mix64(mix64(mix64(ends - starts) + prefix) + suffix)
    return hashes, np.diff(np.searchsorted(starts, offsets))


def _word_features(word_hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Compute four repetition ratios and the hashed term frequencies of each text."""
    num_rows = len(word_counts)
    row_ids = np.repeat(np.arange(num_rows), word_counts)
    has_previous = ~run_start_mask(row_ids)

    def count_repeats(
        hashes: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        run_starts = np.flatnonzero(
            run_start_mask(np.sort(group_ids << 40 | (hashes >> 24).view(np.int64)))
        )
        return group_ids[run_starts], np.diff(run_starts, append=len(hashes)) - 1

    word_repeats = count_repeats(word_hashes, row_ids)
    previous = np.roll(word_hashes, 1)
    bigram_repeats = count_repeats(
        mix64(mix64(previous) + word_hashes)[has_previous], row_ids[has_previous]
    )
    max_word_repeats = np.zeros(num_rows, np.int64)
    np.maximum.at(max_word_repeats, *word_repeats)
    buckets = row_ids * _WORD_HASH_BUCKETS + (word_hashes % _WORD_HASH_BUCKETS).view(
        np.int64
    )
    feature_counts = [
        np.bincount(*word_repeats, num_rows),
        np.bincount(*bigram_repeats, num_rows),
        np.bincount(
            row_ids[has_previous & (word_hashes == previous)], minlength=num_rows
        ),
        max_word_repeats,
        np.bincount(buckets, minlength=num_rows * _WORD_HASH_BUCKETS).reshape(
            num_rows, -1
        ),
    ]
    return np.column_stack(feature_counts) / np.maximum(word_counts, 1)[:, None]


def _layout_features(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute features from each page's size and the count and lengths of its non-empty lines."""
    starts, ends = find_true_runs(text != ord("\n"), offsets)
    sizes = np.diff(offsets)
    line_counts = np.diff(np.searchsorted(starts, offsets))
    row_ids = np.repeat(np.arange(len(line_counts)), line_counts)
    max_lengths = np.zeros_like(sizes)
    np.maximum.at(max_lengths, row_ids, ends - starts)
    short_counts = np.bincount(
        row_ids[ends - starts < _SHORT_LINE_LENGTH], minlength=len(line_counts)
    )
    per_line = 1 / np.maximum(line_counts, 1)
    log_features = np.log1p([sizes, line_counts, sizes * per_line, max_lengths]) / 10
    return np.column_stack(
        [*log_features, max_lengths / (sizes + 1), short_counts * per_line]
    )


def _to_list_array(matrix: np.ndarray, null_mask: pa.Array | None = None) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float32).ravel(), mask=null_mask
    )
