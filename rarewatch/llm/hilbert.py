"""Positions along a Hilbert curve: points that are close on it are close in space."""

from __future__ import annotations

import numpy as np


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of ``cells``, integers below 2**bits, on the curve
    through the grid. Columns times ``bits`` may be 63 at most."""
    x = cells.astype(np.int64).T.copy()
    width = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns and mirrors of each sub-cube
        low = (1 << level) - 1
        for i in range(width):
            high = x[i] >> level & 1
            swap = (x[0] ^ x[i]) & low & (high - 1)
            x[0] ^= swap | low & -high
            if i:
                x[i] ^= swap
    for i in range(1, width):  # Gray code of the corners
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= ((1 << level) - 1) & -(x[-1] >> level & 1)
    x ^= turn
    place = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for row in x:
            place = place << 1 | row >> level & 1
    return place
