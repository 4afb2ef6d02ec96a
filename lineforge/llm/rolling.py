"""Rolling hashes and content-chosen anchors over arrays, for finding equal stretches.

The hash of a stretch is a polynomial in 64-bit arithmetic over random symbol values, read
from running sums, so any stretch costs the same whatever its length.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class StretchHashes:
    """Hashes stretches of one sequence of 64-bit symbol values at a time."""

    def __init__(self):
        self.up = self.down = np.empty(0, np.uint64)

    def load(self, symbols: np.ndarray) -> None:
        if len(self.up) < len(symbols) + 1:
            count = max(1 << 16, 2 * len(symbols))
            self.up, self.down = _powers(BASE, count), _powers(pow(BASE, -1, 1 << 64), count)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self.up[:len(symbols)], out=self.sums[1:])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every stretch of ``length`` symbols."""
        count = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:count]) * self.down[:count])

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, the place of its smallest one, the first of equals."""
    best, span = np.arange(len(values), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        span += step
    return best


def runs_of_equals(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers ordered by ``columns``, the last one first, and for each its run of rows equal in the last two."""
    order = np.lexsort(columns)
    a, b = columns[-1][order], columns[-2][order]
    return order, np.cumsum(np.r_[0, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][:len(order)])
