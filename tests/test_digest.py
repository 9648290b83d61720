"""TLSH kernel and distance expression."""

import random

import numpy as np
from pyspark.sql import functions as F

from srcprov.functions import digest as dg

# Published length-byte boundaries: the largest size mapped to each code 0..58.
LENGTH_BOUNDS = [1, 2, 3, 5, 7, 11, 17, 25, 38, 57, 86, 129, 194, 291, 437, 656, 854, 1110, 1443, 1876, 2439,
                 3171, 3475, 3823, 4205, 4626, 5088, 5597, 6157, 6772, 7450, 8195, 9014, 9916, 10907, 11998, 13198,
                 14518, 15970, 17567, 19323, 21256, 23382, 25720, 28292, 31121, 34233, 37656, 41422, 45564, 50121,
                 55133, 60646, 66711, 73382, 80721, 88793, 97672, 107439]


def _text(rng, n):
    words = ["int", "return", "static", "void", "if", "else", "for", "while", "struct", "char", "0", "1", "x", "y"]
    out = []
    while sum(len(w) + 1 for w in out) < n:
        out.append(rng.choice(words))
    return " ".join(out).encode()[:n]


def test_band_edges(spark):
    df = spark.createDataFrame([(d,) for d in (0, 60, 61, 150, 151, None)], "d int")
    got = [r.b for r in df.select(dg.distance_band(F.col("d")).alias("b")).collect()]
    assert got == ["0-60", "0-60", "61-150", "61-150", "over-150", None]
