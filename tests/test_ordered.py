"""Chunked ordered scans equal plain whole-group windows, whatever the chunk width."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from srcprov.functions.ordered import last_before, neighbours, running_sums

from helpers import rows_of


def _frame(spark):
    rng = random.Random(13)
    rows = []
    for g in range(4):
        pos = sorted(rng.sample(range(0, 400), 60 if g else 150))  # group 0 is the hot one
        for p in pos:
            rows.append((g, p, rng.choice([0, 1, 1, 2]), rng.choice([None, None, "a", "b", "c"])))
    return spark.createDataFrame(rows, "g int, pos long, v int, s string")


def test_chunked_scans_equal_plain_windows(spark):
    df = _frame(spark)
    w = Window.partitionBy("g").orderBy("pos")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = {(r.g, r.pos): tuple(r)[2:] for r in df.select(
        "g", "pos", F.sum("v").over(upto).alias("run"), F.last("s", ignorenulls=True).over(before).alias("prev_s"),
        F.lead("v").over(w).alias("nv"), F.lag("s").over(w).alias("ps"), F.lead("pos").over(w).alias("np"),
    ).collect()}
    for chunk in (1, 7, 50, 1 << 16):
        out = running_sums(df, ["g"], "pos", {"run": F.col("v")}, chunk=chunk)
        out = last_before(out, ["g"], "pos", "s", "prev_s", chunk=chunk)
        out = neighbours(out, ["g"], "pos", ["v", "s", "pos"], chunk=chunk)
        got = {(r.g, r.pos): tuple(r)[2:] for r in out.select(
            "g", "pos", "run", "prev_s", F.col("__next.v"), F.col("__prev.s"), F.col("__next.pos")).collect()}
        assert got == want, chunk


def test_large_inputs_take_more_tasks(spark, monkeypatch):
    df = _frame(spark)
    want = rows_of(running_sums(df, ["g"], "pos", {"run": F.col("v")}, chunk=7))
    monkeypatch.setattr("srcprov.functions.ordered.TASK_ROWS", 10)
    out = running_sums(df, ["g"], "pos", {"run": F.col("v")}, chunk=7, rows=df.count())
    assert len({r.task for r in out.withColumn("task", F.spark_partition_id()).collect()}) > 8
    assert rows_of(out) == want


def test_tasks_stay_small_below_the_number_of_shuffle_partitions(spark, monkeypatch):
    df = _frame(spark)
    monkeypatch.setattr("srcprov.functions.ordered.TASK_ROWS", -(-df.count() // 3))
    out = running_sums(df, ["g"], "pos", {"run": F.col("v")}, chunk=7, rows=df.count())
    assert len({r.task for r in out.withColumn("task", F.spark_partition_id()).collect()}) == 3
