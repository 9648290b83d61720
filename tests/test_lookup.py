"""Wanted rows of a wide table."""

from srcprov.functions.lookup import with_keys


def test_wanted_rows_stay_where_they_are(spark):
    rows = spark.createDataFrame([("a", 1, b"x"), ("a", 1, b"x"), ("a", 2, b"y"), ("b", 1, b"z")], "name string, no int, content binary")
    keys = spark.createDataFrame([("a", 1), ("a", 1), ("c", 1)], "name string, no int")
    found = with_keys(rows, keys)
    assert [bytes(r.content) for r in found.collect()] == [b"x", b"x"]
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
