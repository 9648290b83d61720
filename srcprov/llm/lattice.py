"""Lattice hashing of unit vectors: random projections rounded to points of the E8 lattice.

E8 packs eight-dimensional space most densely, so its cells are close to balls
and two near vectors share a cell more often than with a grid.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, product

import numpy as np

DIM = 8
#: Tables, lattice cells a vector is filed in for each table (its own and the nearest others), and
#: how many cells a unit vector spans.  Chosen for a recall over 0.999 at a cosine of 0.93.
TABLES, CELLS, SCALE = 6, 4, 2.0


@lru_cache(maxsize=8)
def projections(width: int, tables: int = TABLES) -> tuple[np.ndarray, np.ndarray]:
    """For each table an orthogonal projection to eight dimensions that keeps the expected length, and a shift."""
    rng = np.random.default_rng(8)
    wide = max(width, DIM)
    maps = np.stack([np.linalg.qr(rng.normal(size=(wide, DIM)))[0][:width] for _ in range(tables)])
    return maps * np.sqrt(wide / DIM) * SCALE, rng.random((tables, DIM))


@lru_cache(maxsize=1)
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of the lattice."""
    whole = [np.eye(DIM)[i] * a + np.eye(DIM)[j] * b for i, j in combinations(range(DIM), 2) for a, b in product((1, -1), repeat=2)]
    half = [np.array(s) / 2 for s in product((1, -1), repeat=DIM) if np.prod(s) > 0]
    return np.array([*whole, *half])


def nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest point with whole coordinates of even sum: round all, and if the sum is odd the worst one the other way."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(1) % 2)
    off = x[odd] - near[odd]
    worst = np.abs(off).argmax(1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest lattice point: the better of the even whole points and those shifted by a half."""
    a, b = nearest_even(x), nearest_even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(1) <= ((x - b) ** 2).sum(1))[:, None], a, b)


def cells(unit: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Keys of the cells that each unit vector is filed in: one row a vector, ``TABLES * CELLS`` columns."""
    maps, shifts = projections(unit.shape[1])
    mix = np.random.default_rng(80).integers(1, 1 << 62, DIM + 2, dtype=np.int64) | 1
    out = []
    for t in range(TABLES):
        x = unit @ maps[t] + shifts[t]
        home = nearest_point(x)
        near = np.argpartition(-((x - home) @ neighbours().T), CELLS - 1, axis=1)[:, :CELLS - 1]
        points = np.concatenate([home[:, None], home[:, None] + neighbours()[near]], axis=1)
        with np.errstate(over="ignore"):
            key = ((points * 2).astype(np.int64) * mix[:DIM]).sum(2) + label[:, None].astype(np.int64) * mix[-2] + (t + 1) * mix[-1]
            key ^= key >> 31
            out.append(key * mix[0])
    return np.concatenate(out, axis=1)
