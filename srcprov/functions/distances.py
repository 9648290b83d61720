"""Distances between two blocks of similarity digests, as matrices.

The distance of two body codes is a sum of products of threshold bits, so that
of whole digests is one matrix product; the header terms come from tables.  All
numbers are small integers, which single precision holds exactly.  This is the
per-task kernel: Spark decides which blocks meet (same file name).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Digests of the left block that are compared with the whole right block at once.
SLICE = 512


def _circular(size: int, cost) -> np.ndarray:
    """Cost of every two values on a circle of ``size``."""
    d = np.abs(np.subtract.outer(np.arange(size), np.arange(size)))
    d = np.minimum(d, size - d)
    return np.where(d <= 1, d, cost(d)).astype(np.float32)


LENGTHS = _circular(256, lambda d: d * 12)
QUARTILES = _circular(16, lambda d: (d - 1) * 12)
# both quartile ratios, which share a byte
RATIOS = (QUARTILES[:, None, :, None] + QUARTILES[None, :, None, :]).reshape(256, 256)


def _parsed(digests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Header bytes, and whether each code is at least 1, 2 and 3."""
    raw = np.frombuffer(bytes.fromhex("".join(digests)), dtype=np.uint8).reshape(len(digests), 35)
    codes = ((raw[:, 3:, None] >> np.array([0, 2, 4, 6], dtype=np.uint8)) & 3).reshape(len(digests), 128)
    return raw[:, :3], np.stack([codes >= k for k in (1, 2, 3)], axis=1).astype(np.float32)


def distance_slices(left: list[str], right: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Distances of printed digests: for each slice of ``left``, its start and its rows against all of ``right``."""
    (head_l, bits_l), (head_r, bits_r) = _parsed(left), _parsed(right)
    # |a - b| is a sum over thresholds of x + y - 2xy; a difference of 3 counts 3 more
    own_l, own_r = ((b.sum(axis=1) + 3 * b[:, 2]).sum(axis=1) for b in (bits_l, bits_r))
    weights = 2 * bits_l
    weights[:, 0] += 3 * bits_l[:, 2]
    weights[:, 2] += 3 * bits_l[:, 0]
    weights, bits_r = weights.reshape(len(left), -1), bits_r.reshape(len(right), -1).T
    length_l, length_r = (h[:, 1] >> 4 | h[:, 1] << 4 for h in (head_l, head_r))
    for i in range(0, len(left), SLICE):
        s = slice(i, i + SLICE)
        d = own_l[s, None] + own_r - weights[s] @ bits_r
        d += LENGTHS[length_l[s]][:, length_r]
        d += RATIOS[head_l[s, 2]][:, head_r[:, 2]]
        d += head_l[s, :1] != head_r[:, 0]
        yield i, d

