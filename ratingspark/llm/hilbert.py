"""Shifted Hilbert curves over random projections, for use inside tasks."""

from dataclasses import dataclass

import numpy as np

# Seven axes of nine bits fill a signed 64-bit key.
N_AXES = 7
AXIS_BITS = 9


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below ``2 ** bits``.

    Consecutive keys map to adjacent grid cells. This is a vectorised implementation of Skilling,
    2004, "Programming the Hilbert curve".
    """
    axes = np.array(coords.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level) & 1 == 1
            swap_bits = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_bits)
            axis ^= swap_bits
    gray = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray = (gray << 1) | ((axis >> level) & 1)
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


@dataclass(frozen=True)
class Curve:
    """An ordering of unit vectors by Hilbert index after a random projection and shift.

    Nearby points can be separated by a cell boundary of one curve. Other curves have different
    boundaries.
    """

    projection: np.ndarray
    shift: np.ndarray

    @classmethod
    def draw(cls, dimension: int, seed: int, curve_idx: int) -> "Curve":
        rng = np.random.default_rng([seed, curve_idx])
        projection = np.linalg.qr(rng.normal(size=(dimension, N_AXES))).Q
        return cls(projection, rng.uniform(0, 0.5, projection.shape[1]))

    def keys(self, points: np.ndarray) -> np.ndarray:
        unit_coords = (points @ self.projection + 1) / 4 + self.shift
        grid_coords = np.nan_to_num(unit_coords * 2**AXIS_BITS).clip(
            0, 2**AXIS_BITS - 1
        )
        return hilbert_keys(grid_coords.astype(np.int64), AXIS_BITS)
