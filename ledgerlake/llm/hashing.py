"""Vectorised hashes of runs of bytes or words in a long sequence.

A run's hash is a polynomial in an odd number modulo 2^64 over random values of its
units. With prefix sums, the hash of any run takes constant time.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x2545F4914F6CDD1D
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: A random value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    values = np.full(size, base, dtype=np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(20, int(n).bit_length()))[:n]


class RunHashes:
    """Hashes of runs ``[start, end)`` of ``values``, one 64-bit value per unit."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * powers(BASE, n), out=self._sums[1:])
        self._inverse = powers(INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def of_length(self, length: int) -> np.ndarray:
        """Of every run of ``length`` units, by start."""
        count = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:count]) * self._inverse[:count])


def find_words(text: bytes, bounds: np.ndarray, values: np.ndarray = BYTE_VALUES,
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text and hash of every word: a run without ASCII white space.

    ``text`` joins several texts, which start at ``bounds``; its last bound is its
    end. ``values`` has a number for each byte.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    opens[first] = inside[first]  # adjacent texts do not share a word
    start = np.flatnonzero(opens)
    closes = ~inside
    closes[first] = True
    gaps = np.append(np.flatnonzero(closes), len(data))
    end = gaps[np.searchsorted(gaps, start, side="right")]
    document = np.searchsorted(bounds, start, side="right") - 1
    return start, end, document, RunHashes(values[data]).of(start, end)
