"""Locality-preserving sort keys for vectors, based on shifted Hilbert curves."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BITS_PER_AXIS = 16


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve defined by a random projection and a random grid shift.

    Any single curve separates some nearby vectors at the boundaries of large cells. Different
    shifts move those boundaries (Liao, Lopez and Leutenegger, "High dimensional similarity search
    with space filling curves", 2001).
    """

    projection: np.ndarray
    shift: np.ndarray

    @staticmethod
    def random(dimensions: int, axes: int, seed: int) -> HilbertCurve:
        rng = np.random.default_rng(seed)
        projection, _ = np.linalg.qr(
            rng.normal(size=(dimensions, min(axes, dimensions)))
        )
        return HilbertCurve(
            projection * np.sqrt(dimensions), rng.random(projection.shape[1])
        )

    def keys(self, unit_vectors: np.ndarray) -> list[bytes]:
        """Return each vector's position on the curve as bytes that sort in curve order."""
        # Projected coordinates are roughly standard normal; map them to roughly uniform on [0, 1].
        uniform_coords = 0.5 + 0.5 * np.tanh(0.85 * unit_vectors @ self.projection)
        cells = (uniform_coords + self.shift) / 2 * (2**_BITS_PER_AXIS - 1)
        return [
            key.tobytes()
            for key in hilbert_keys(cells.astype(np.uint32), _BITS_PER_AXIS)
        ]


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates as right-padded big-endian bytes.

    Uses the algorithm from Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = cells.T.astype(np.uint32)
    bit_masks = [np.uint32(1 << bit) for bit in range(bits - 1, 0, -1)]
    for bit_mask in bit_masks:
        lower_mask = bit_mask - 1
        for axis in axes:
            is_bit_set = axis & bit_mask != 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & lower_mask)
            axes[0] ^= np.where(is_bit_set, lower_mask, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros_like(axes[-1])
    for bit_mask in bit_masks:
        flip_mask ^= np.where(axes[-1] & bit_mask != 0, bit_mask - 1, 0)
    bit_planes = [
        ((axes ^ flip_mask) >> bit & 1).astype(np.uint8)
        for bit in reversed(range(bits))
    ]
    return np.packbits(np.concatenate(bit_planes).T, axis=1)
