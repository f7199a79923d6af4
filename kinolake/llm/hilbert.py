"""Randomly rotated and shifted Hilbert curves over a vector space."""

from __future__ import annotations

import numpy as np

_NUM_AXES = 16
_BITS_PER_AXIS = 8


class ShiftedCurves:
    """A set of Hilbert curves that order vectors while approximately preserving locality.

    Each curve projects vectors onto its own random axes, maps them into a cube of side 0.5 and
    shifts it randomly within the unit cube. Neighbours split by a cell boundary on one curve tend
    to stay close on another (Liao et al., "High dimensional similarity search with space filling
    curves", 2001). ``sample`` is only used for centring and scaling; vectors outside its range
    still get valid keys.
    """

    def __init__(self, sample: np.ndarray, n_curves: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        n_dims = sample.shape[1]
        n_axes = min(_NUM_AXES, n_dims)
        self._centre = np.median(sample, axis=0)
        scale = np.median(np.linalg.norm(sample - self._centre, axis=1)) / np.sqrt(
            n_dims
        )
        rotations = np.linalg.qr(rng.normal(size=(n_curves, n_dims, n_axes))).Q
        self._projections = rotations / (scale or 1.0)
        self._shifts = rng.uniform(0.125, 0.375, (n_curves, 1, n_axes))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's key on each curve, as an array of shape (vector, curve, byte)."""
        projected = (vectors - self._centre) @ self._projections
        unit_coords = self._shifts + 0.25 + np.arctan(projected) / (2 * np.pi)
        cells = (unit_coords * 2**_BITS_PER_AXIS).astype(np.uint8).transpose(2, 1, 0)
        return hilbert_keys(cells.reshape(len(cells), -1)).reshape(*cells.shape[1:], -1)


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Convert uint8 cells of shape (axis, point) to Hilbert indices, as rows of big-endian bytes.

    Implements Skilling, "Programming the Hilbert curve" (2004), vectorized over all points.
    """
    cells, levels = cells.copy(), range(_BITS_PER_AXIS - 1, 0, -1)
    for level in levels:
        low_bits_mask = np.uint8(2**level - 1)
        for axis in cells:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (cells[0] ^ axis) & (low_bits_mask ^ invert_mask)
            cells[0] ^= invert_mask ^ swap_mask
            axis ^= swap_mask
    cells = np.bitwise_xor.accumulate(cells)
    cells ^= np.bitwise_xor.reduce(
        [(cells[-1] >> n & 1) * np.uint8(2**n - 1) for n in levels]
    )
    bits = np.unpackbits(cells.T[:, None, :], axis=1)
    return np.packbits(bits.reshape(len(bits), -1), axis=1)
