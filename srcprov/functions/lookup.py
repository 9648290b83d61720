"""Rows of a wide table by a list of wanted keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from srcprov.session import materialize

#: Keys that every task gets a copy of; more are joined by a shuffle.
LOOKED_UP = 500_000


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose values in the columns of ``keys`` are among its rows.

    Wide rows are picked where they are read, so contents that nobody asked
    for are neither shuffled nor hashed.
    """
    keys = materialize(keys.distinct())
    return rows.join(F.broadcast(keys) if keys.count() <= LOOKED_UP else keys, keys.columns, "left_semi")
