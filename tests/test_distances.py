"""Distances of whole blocks of digests against those of single pairs."""

import random

import numpy as np
from srcprov.operators import history as ops
from srcprov.operators import verify

from helpers import rows_of


def _digests(n: int, seed: int = 3) -> list[str]:
    """Made-up digests, near to each other and far apart."""
    rng = random.Random(seed)
    base = rng.randbytes(35)
    out = []
    for _ in range(n):
        d = bytearray(base)
        for _ in range(rng.choice((0, 1, 2, 5, 30))):
            d[rng.randrange(35)] = rng.randrange(256)
        out.append(bytes(d).hex().upper())
    return out


def test_near_pairs_are_those_of_all_pairs_within_the_limit(spark):
    df = spark.createDataFrame([("p", f"n{k % 3}", f"{k:03}", d) for k, d in enumerate(_digests(120))] + [
        ("p", "single", "x", _digests(1)[0])], "project string, filename string, sha256 string, digest string")
    near = rows_of(ops.same_name_distances(df).where("distance <= 30"))
    for block in (7, 2000):
        assert near and rows_of(ops.same_name_distances(df, block=block, limit=30)) == near
