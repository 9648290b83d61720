"""Hashed character n-grams of a text, as NumPy arrays."""

from __future__ import annotations

import numpy as np

MIX = np.uint32(0x9E3779B1)


def gram_buckets(text: str, sizes: tuple[int, ...], bits: int, code: str = "utf-8") -> np.ndarray:
    """The bucket of every n-gram, sizes one after the other; repeats stay.

    N-grams are of UTF-8 bytes, or of characters where ``code`` is "utf-32-le".
    """
    data = np.frombuffer(text.encode(code), np.uint8 if code == "utf-8" else np.uint32).astype(np.uint32) + np.uint32(1)
    out = []
    for n in sizes:
        if len(data) < n:
            continue
        h = np.full(len(data) - n + 1, n, np.uint32)
        for i in range(n):
            h = (h ^ data[i:len(data) - n + 1 + i]) * MIX
            h ^= h >> np.uint32(15)
        out.append(h >> np.uint32(32 - bits))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
