"""In-memory suffix sorting of a single shard within a task.

Word sequences are sorted by prefix doubling. Bytes are sorted blockwise with a difference cover
(Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", 2007).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from kinolake.llm.batches import sliding_64bit_view, run_start_mask

# A perfect difference cover: every residue modulo PERIOD is the difference of two COVER members.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of non-negative integers."""
    order = _PartialOrder(np.arange(len(symbols)))
    order.refine(symbols[order.tied_items()])
    _finish_by_prefix_doubling(order, 1)
    return order.items


class CoveredText:
    """A text with precomputed ranks for the suffixes in its difference-cover sample.

    For any two positions, some shift smaller than ``PERIOD`` puts both in the sample. Suffixes that
    share their first ``PERIOD`` bytes can therefore be ordered with a single rank comparison,
    regardless of the length of their common prefix.
    """

    def __init__(self, text: np.ndarray) -> None:
        padded = np.concatenate([text, np.zeros(4 * PERIOD, np.uint8)])
        self._words = sliding_64bit_view(padded, ">u8")
        self._meeting_sample = _build_cover_lookup()
        sample = (np.arange(len(text) // PERIOD + 2)[:, None] * PERIOD + COVER).ravel()
        order = self._order_by_prefix(sample)
        periods, residues = np.divmod(order.items, PERIOD)
        order.items = (
            periods * len(COVER) + np.searchsorted(COVER, np.arange(PERIOD))[residues]
        )
        self._ranks = _finish_by_prefix_doubling(order, len(COVER))

    def sorted_blocks(
        self, starts: np.ndarray, block_size: int = 2**16
    ) -> Iterator[np.ndarray]:
        """Yield the suffixes at ``starts`` in sorted order, in buckets of about ``block_size``.

        Buckets are range-partitioned on the first eight bytes, so suffixes that share those bytes
        are always in the same bucket.
        """
        prefixes = self._words[starts].astype(np.uint64)
        step = max(block_size // 64, 1)
        splitters = np.unique(
            np.sort(prefixes[::step])[block_size // step :: block_size // step]
        )
        buckets = np.searchsorted(splitters, prefixes).astype(
            np.min_scalar_type(len(splitters))
        )
        del prefixes
        for bucket in range(len(splitters) + 1):
            order = self._order_by_prefix(starts[buckets == bucket])
            while len(order.tied):
                order.refine(self._compare(order.tied_items(), order.pivots()) + 1)
            yield order.items

    def _order_by_prefix(self, starts: np.ndarray) -> _PartialOrder:
        order, depth = _PartialOrder(starts), 0
        while depth < PERIOD and len(order.tied):
            key_bytes = order.spare_bits() // 8
            words = self._words[depth:][order.tied_items()]
            order.refine((words >> np.uint64(64 - 8 * key_bytes)).view(np.int64))
            depth += key_bytes
        return order

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs that share their first ``PERIOD`` bytes, returning -1, 0 or 1."""
        left_period = left // PERIOD
        right_period = right // PERIOD
        left = left - left_period * PERIOD
        right = right - right_period * PERIOD
        left_sample = (
            left_period * len(COVER) + self._meeting_sample[left * PERIOD + right]
        )
        right_sample = (
            right_period * len(COVER) + self._meeting_sample[right * PERIOD + left]
        )
        return np.sign(self._ranks[left_sample] - self._ranks[right_sample])


class _PartialOrder:
    """Items sorted by the keys applied so far. ``tied`` holds the positions of unresolved ties."""

    def __init__(self, items: np.ndarray) -> None:
        self.items = items
        self.heads = np.arange(len(items)) == 0
        self.tied = np.arange(len(items))

    def tied_items(self) -> np.ndarray:
        return self.items[self.tied]

    def spare_bits(self) -> int:
        """Return the bits available for a sort key packed into an int64 with its tie group id."""
        return 63 - int(np.count_nonzero(self.heads[self.tied])).bit_length()

    def pivots(self) -> np.ndarray:
        """Return, for each tied item, the middle item of its tie group."""
        group_starts = np.flatnonzero(self.heads[self.tied])
        group_sizes = np.diff(group_starts, append=len(self.tied))
        return np.repeat(
            self.items[self.tied[group_starts + group_sizes // 2]], group_sizes
        )

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by ``keys``, which holds one key per tied item."""
        tied = self.tied
        keys = (
            np.cumsum(self.heads[tied]) << int(keys.max(initial=0)).bit_length() | keys
        )
        # The stable sort benefits from long sorted runs; the default sort is faster otherwise.
        nearly_sorted = 16 * np.count_nonzero(keys[1:] < keys[:-1]) < len(keys)
        order = np.argsort(keys, kind="stable" if nearly_sorted else None)
        self.items[tied] = self.items[tied[order]]
        self.heads[tied] = boundary_mask = run_start_mask(keys[order])
        boundary_mask[:-1] &= boundary_mask[1:]
        self.tied = tied[~boundary_mask]


def _finish_by_prefix_doubling(order: _PartialOrder, stride: int) -> np.ndarray:
    """Finish sorting suffixes ``0..n-1``, where ``i`` continues at ``i + stride``; return ranks."""
    size = len(order.items)
    ranks = np.empty(size, np.int64)
    changed = np.arange(size)
    while True:
        ranks[order.items[changed]] = np.maximum.accumulate(
            changed * order.heads[changed]
        )
        if not len(changed := order.tied):
            return ranks
        items = order.tied_items()
        shifted = items + stride
        # Suffixes that end before the shifted position sort shortest first.
        order.refine(
            np.where(shifted < size, ranks.take(shifted, mode="clip"), -1 - items)
            + size
        )
        stride *= 2


def _build_cover_lookup() -> np.ndarray:
    """Map each residue pair to the first one's sample index after shifting both onto the cover."""
    in_cover = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    positions = np.arange(PERIOD)[:, None] + np.arange(PERIOD)
    shifts = (in_cover[positions][:, None] & in_cover[positions]).argmax(axis=2)
    return (np.cumsum(in_cover) - 1)[np.arange(PERIOD)[:, None] + shifts].ravel()
