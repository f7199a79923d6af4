"""Pack small records into compressed shuffle payloads, one Spark row per source and destination."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from kinolake.llm.batches import run_start_mask

PACKED_RECORDS_SCHEMA = "destination bigint, payload binary"


def pack_records(records: np.ndarray, destinations: np.ndarray) -> pa.Table:
    """Compress NumPy records into one ``PACKED_RECORDS_SCHEMA`` row per destination."""
    order = np.argsort(destinations, kind="stable")
    records, destinations = records.take(order), destinations[order].astype(np.int64)
    group_starts = np.flatnonzero(run_start_mask(destinations))
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(records[start:end].tobytes())
        for start, end in pairwise([*group_starts, len(records)])
    ]
    return pa.table(
        {
            "destination": destinations[group_starts],
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress one destination's payloads into a single record array."""
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(
        b"".join(map(decompress, packed["payload"].to_pylist())), dtype
    )


def build_records(
    dtype: np.dtype, size: int, **columns: np.ndarray | int
) -> np.ndarray:
    records = np.zeros(size, dtype)
    for name, values in columns.items():
        records[name] = values
    return records
