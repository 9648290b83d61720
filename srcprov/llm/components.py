"""Connected components of a link table, by alternating star operations (Kiveris and others, 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from srcprov.llm.rows import stored


def star(links: DataFrame, large: bool) -> DataFrame:
    """Join the larger (or else the smaller and equal) neighbours of every node to its least neighbour."""
    both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else links
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    if large:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is linked with over any number of steps.

    ``links`` has two columns of ids ``u`` and ``v``; nodes without a link, and
    roots themselves, have no row.  Every node gets at most one link to each
    least neighbour, so a hub's links are joined, never collected.
    """
    now = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    mark = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = found
        now = stored(star(star(now, large=True), large=False))


def least_linked(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``ids`` the least one that links between positions ``i`` and ``j`` lead to."""
    root = ids.copy()
    while True:
        low, new = np.minimum(root[i], root[j]), root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        if (new == root).all():
            return root
        root = new
