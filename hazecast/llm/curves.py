"""Hilbert orderings of randomly projected and shifted vectors."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from hazecast.llm.arrays import mix64

AXES = 12
AXIS_BITS = 4

# Half-width of the grid around its shifted centre. Projected coordinates have standard deviation 1.
_EXTENT = 4.0
_MAX_SHIFT = 0.5


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid point, given one axis per row (Skilling 2004)."""
    axes = points.astype(np.uint16)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (invert_mask ^ low_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    index = np.zeros(axes.shape[1:], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves, each with its own random projection and grid shift.

    Neighbours that end up far apart on one curve are likely to stay close on another (Liao,
    Lopez and Leutenegger 2001).
    """

    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def draw(cls, num_curves: int, dimensions: int, seed: int) -> Self:
        rng = np.random.default_rng(seed)
        num_axes = min(AXES, dimensions)
        bases = np.linalg.qr(rng.standard_normal((num_curves, dimensions, num_axes))).Q
        shifts = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, (num_curves, 1, num_axes))
        return cls(bases * np.sqrt(dimensions), shifts)

    def __len__(self) -> int:
        return len(self.shifts)

    def keys(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return a sort key for each non-zero vector's direction, with one row per curve.

        The low bits hold a hash of the id, so that even identical vectors can be range-partitioned.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        grid_size = 1 << AXIS_BITS
        coords = (unit_vectors @ self.projections + self.shifts + _EXTENT) * (
            grid_size / 2 / _EXTENT
        )
        points = np.ascontiguousarray(
            np.moveaxis(np.clip(coords, 0, grid_size - 1), 2, 0)
        )
        salt_bits = 63 - AXES * AXIS_BITS
        salts = (mix64(ids.view(np.uint64)) >> 64 - salt_bits).view(np.int64)
        return hilbert_index(points, AXIS_BITS) << salt_bits | salts
