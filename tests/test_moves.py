"""Directory changes of many processes against a fold in Python."""

import posixpath
import random
import time

import pytest

from srcprov.functions import digest


def moved(where, arg):
    """The clean path after one more move; the root is its own parent."""
    return "/" + posixpath.normpath(posixpath.join(where, arg)).lstrip("/")


def test_contents_are_deduplicated_without_a_sort(spark):
    rows = spark.range(2000).selectExpr("sha2(cast(id % 50 as string), 256) sha256", "cast(repeat(id % 50, 300) as binary) content")
    found = digest.distinct_contents(rows)
    assert found.count() == 50
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
