"""Joins of a large table with one row per key, where a few keys may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key counts as hot when it holds more than this part of all rows; so there are at most as many hot keys.
HOT = 1_000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Add to ``rows`` the columns of ``groups``, which has one row per key and in ``size`` how many rows share it.

    Rows of hot keys stay where they are and meet a broadcast of at most
    ``HOT`` groups; only the others are shuffled.  Both tables are read
    more than once, so they should be stored.  Null keys find nothing.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.broadcast(groups.where(F.col(size) * HOT > total))
    out = groups.drop(size)
    return rows.join(F.broadcast(hot.drop(size)), keys).unionByName(
        rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(out, keys))
