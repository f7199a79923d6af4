"""Byte-level BPE encoding and decoding of a corpus, vectorized with NumPy inside Spark tasks.

Each task pre-tokenizes its texts into pieces and encodes each distinct piece once. Pieces are
bucketed by length into padded matrices, one piece per row. On each iteration, every row merges its
leftmost lowest-rank pair, shifts the remaining tokens left, and looks up the two new pairs in a
hash table. Finished rows are dropped from the matrix. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.llm.batches import (
    to_binary_array,
    chunked_udf,
    fields,
    flatten_to_bytes,
    offsets,
    concat_ranges,
    mix64,
    to_struct_array,
)
from kinolake.llm.rows import select_texts

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = np.iinfo(np.int32).max
_CHUNK_BYTES = 2**22
# Each merge scans the full matrix width, so longer pieces use an equivalent heap-based algorithm.
_MAX_MATRIX_WIDTH = 1024


def encode(
    documents: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``token_ids`` and ``n_tokens``, without special tokens.

    If ``round_trip`` is set, the ids are also decoded into a binary ``decoded`` column. Null and
    empty texts produce no tokens. Returns one row per input row, regardless of its id. Other
    columns are ignored.
    """

    def encode_chunk(texts: pa.Array) -> pa.Array:
        token_ids = vocabulary.encode(texts)
        extra_fields = {"decoded": vocabulary.decode(token_ids)} if round_trip else {}
        return to_struct_array(token_ids=token_ids, **extra_fields)

    return_type = (
        f"struct<token_ids: array<int>{', decoded: binary' if round_trip else ''}>"
    )
    encoded = chunked_udf(encode_chunk, return_type, _CHUNK_BYTES)("text")
    tokens_df = select_texts(documents).select("doc_id", fields(encoded))
    return tokens_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode(tokens_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing it if it already exists.

    Null lists and null ids decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    return tokens_df.withColumn(
        "decoded", chunked_udf(vocabulary.decode, "binary")("token_ids")
    )


class Vocabulary:
    """BPE vocabulary. Adjacent tokens whose concatenation is a token merge, lowest rank first."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        tokens = sorted(ranks, key=ranks.__getitem__)
        if any(ranks[token] != rank for rank, token in enumerate(tokens)):
            raise ValueError("ranks must count up from 0 without gaps")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")
        self._splitter = regex.compile(pattern)
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = _PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file of ``<base64 token> <rank>`` lines. Executors do not need access to it."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        split = self._splitter.findall
        pieces = [
            pa.array(split(text or ""), pa.binary()) for text in texts.to_pylist()
        ]
        dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
        ids_by_piece = self._encode_pieces(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        bounds = ids_by_piece.offsets.take(
            offsets(np.array([len(row) for row in pieces]))
        )
        return pa.ListArray.from_arrays(bounds, ids_by_piece.values)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, token_bounds = flatten_to_bytes(self._tokens.take(token_ids.flatten()))
        counts = token_ids.value_lengths().fill_null(0).to_numpy()
        return to_binary_array(data, token_bounds[offsets(counts)])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece. Merged ids overwrite its byte ids in place, from its start offset."""
        data, bounds = flatten_to_bytes(pieces)
        ids = self._byte_ids[data]
        starts = bounds[:-1]
        counts = np.diff(bounds)
        widths = 2 ** np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64)
        for width in np.unique(widths[(widths > 1) & (widths <= _MAX_MATRIX_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            matrix = np.full((len(bucket), width), _NO_TOKEN, np.int32)
            token_mask = np.arange(width) < counts[bucket, None]
            matrix[token_mask] = ids[concat_ranges(starts[bucket], counts[bucket])]
            for finished, merged in self._merge_rows(bucket, matrix):
                token_mask = merged != _NO_TOKEN
                counts[finished] = token_mask.sum(axis=1)
                ids[concat_ranges(starts[finished], counts[finished])] = merged[
                    token_mask
                ]

        if len(oversized := np.flatnonzero(widths > _MAX_MATRIX_WIDTH)):
            merges = self._pairs.as_dict()
            for piece_idx, start in zip(oversized, starts[oversized]):
                merged = _merge_by_heap(
                    ids[start : start + counts[piece_idx]].tolist(), merges
                )
                ids[start : start + len(merged)], counts[piece_idx] = merged, len(
                    merged
                )

        # A piece found in the vocabulary is emitted as one token, even if merging cannot reach it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        in_vocab = vocab_ids >= 0
        ids[starts[in_vocab]], counts[in_vocab] = vocab_ids[in_vocab], 1
        return pa.ListArray.from_arrays(
            offsets(counts), ids[concat_ranges(starts, counts)]
        )

    def _merge_rows(
        self, pieces: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge one pair per row per iteration, yielding piece indices and ids as rows finish."""
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=_NO_TOKEN)
        ranks = self._pairs.look_up(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(
            len(ids), -1
        )
        while len(pieces):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(pos)), pos]
            if not (active := min_rank != _NO_TOKEN).all():
                yield pieces[~active], ids[~active]
                pieces, ids, ranks, pos, min_rank = (
                    x[active] for x in (pieces, ids, ranks, pos, min_rank)
                )
            row = np.arange(len(pos))
            shift_mask = np.arange(ranks.shape[1]) > pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ids[row, pos] = min_rank
            ranks[row, pos - 1] = self._pairs.look_up(ids[row, pos - 1], min_rank)
            ranks[row, pos] = self._pairs.look_up(min_rank, ids[row, pos + 1])


class _PairTable:
    """Open-addressing hash table that maps a pair of token ids to the merged token id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self._mask = 2 ** (2 * len(merged) + 1).bit_length() - 1
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._merged = np.full(self._mask + 1, _NO_TOKEN, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merged = np.full(len(left), _NO_TOKEN, np.int32)
        pending = np.flatnonzero((left != _NO_TOKEN) & (right != _NO_TOKEN))
        keys, slots = self._locate(left[pending], right[pending])
        while len(pending):
            stored_keys = self._keys[slots]
            merged[pending] = self._merged[slots]
            collided = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
            pending = pending[collided]
            keys = keys[collided]
            slots = (slots[collided] + 1) & self._mask
        return merged

    def as_dict(self) -> dict[tuple[int, int], int]:
        occupied = self._keys >= 0
        left, right = np.divmod(self._keys[occupied], 2**32)
        return dict(
            zip(zip(left.tolist(), right.tolist()), self._merged[occupied].tolist())
        )

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, mix64(keys).view(np.int64) & self._mask


def _merge_by_heap(ids: list[int], merges: Mapping[tuple[int, int], int]) -> list[int]:
    """Merge one piece's tokens, leftmost lowest-rank pair first, using a heap and a linked list."""
    ids = [_NO_TOKEN, *ids, _NO_TOKEN]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))
    heap = [
        (merges[pair], pos)
        for pos, pair in enumerate(zip(ids, ids[1:]))
        if pair in merges
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        if merges.get((ids[pos], ids[next_pos[pos]])) != rank:
            continue
        right = next_pos[pos]
        ids[pos], ids[right] = rank, _NO_TOKEN
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for left in (prev_pos[pos], pos):
            if (pair := (ids[left], ids[next_pos[left]])) in merges:
                heapq.heappush(heap, (merges[pair], left))
    return [token for token in ids if token != _NO_TOKEN]
