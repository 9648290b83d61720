"""64-bit fingerprints of any span of a byte string, in constant time each after one pass."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``length`` of each."""
    if len(_tables[0]) < length:
        size = 1 << (length - 1).bit_length()
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            out = np.full(size, base, np.uint64)
            out[0] = 1
            _tables[i] = np.multiply.accumulate(out)
    return _tables


class Spans:
    """Polynomial prefix sums of a byte string; ``keys`` fingerprints spans wherever they stand."""

    def __init__(self, data: bytes):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        # bytes pass through a table of odd numbers, so that neighbouring letters differ in all bits
        np.cumsum(LETTERS[np.frombuffer(data, np.uint8)] * up[:len(data)], out=self.sums[1:])

    def keys(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LETTERS = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
