"""Helpers for converting columns between Spark, Arrow and NumPy in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# Fixed per-row overhead, so that a chunk of empty values is bounded too.
_ROW_SIZE = 64


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_size: int = 2**20
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of about ``chunk_size`` bytes or elements.

    Values are never split, so task memory depends on the chunk size and the largest single value.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_list(batch.type)
                else pc.binary_length
            )
            sizes = length_func(batch).fill_null(0).to_numpy() + _ROW_SIZE
            chunk_starts = np.flatnonzero(
                run_start_mask(offsets(sizes)[:-1] // chunk_size)
            )
            for start, end in pairwise([*chunk_starts, len(batch)]):
                yield func(batch[start:end])

    return F.arrow_udf(apply, return_type)


def map_groups(
    groups: GroupedData, func: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call ``func`` with each group's integer key and Arrow table. Group size must be bounded."""
    return groups.applyInArrow(lambda key, table: func(key[0].as_py(), table), schema)


def fields(struct_col: Column) -> Column:
    """Expand a struct into columns, evaluating it only once regardless of downstream use."""
    return F.inline(F.array(struct_col))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; inverse of :func:`flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def sliding_64bit_view(text: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return a view of each sliding 8-byte window of ``text`` as one integer."""
    return np.ndarray(max(len(text) - 7, 0), dtype, text, strides=(1,))


def group_values_by_row(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be ascending."""
    bounds = np.searchsorted(row_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_struct_array(**columns: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def positions_to_item_indices(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is True inside any range ``[start, end)``."""
    max_ends = np.zeros(size, np.int32)
    np.maximum.at(max_ends, starts, ends.astype(np.int32))
    return np.maximum.accumulate(max_ends) > np.arange(size, dtype=np.int32)


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of True values, split at ``bounds``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers."""
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed
