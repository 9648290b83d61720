"""Ordered scans that stay distributed when one group is huge.

A running sum or a forward fill over ``PARTITION BY keys ORDER BY pos`` sends
each whole group to one task.  A diff log of one revision or the top process
of one build trace can hold a large share of all rows, so both helpers split
every group into fixed-width ``pos`` ranges ("chunks"): the window runs per
(group, chunk), and a small per-chunk summary, scanned per group, supplies
what the earlier chunks carry in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 1 << 16
# Rows that a task sorts for a running sum, as far as whole chunks allow: its memory follows from them.
TASK_ROWS = 200_000


def running_sums(df: DataFrame, keys: list[str], pos: str, values: dict[str, Column], chunk: int = CHUNK,
                 rows: int = 0) -> DataFrame:
    """Add, for each name -> expression, the inclusive running sum by ``pos``.

    Given the number of ``rows``, inputs too large for one task are dealt over a number of
    tasks that grows with them, so that a task's memory does not, whatever the session's
    shuffle partitions are and however small adaptive execution takes the rows to be.
    """
    tmp = {n: f"__v_{n}" for n in values}
    base = df.withColumn("__chunk", F.floor(F.col(pos) / chunk)).withColumns(
        {tmp[n]: e.cast("bigint") for n, e in values.items()})
    summary = base.groupBy(*keys, "__chunk").agg(*[F.sum(tmp[n]).alias(f"__s_{n}") for n in values])
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(*keys, "__chunk", *[
        F.coalesce(F.sum(f"__s_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in values])
    inside = Window.partitionBy(*keys, "__chunk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    tasks = -(-rows // TASK_ROWS)
    if tasks > 1:
        base = base.repartition(tasks, *keys, "__chunk")
    # the window comes first, so that its order also serves the join
    counted = base.withColumns({n: F.sum(tmp[n]).over(inside) for n in values})
    if tasks > 1:
        counted = counted.hint("merge")  # another join could bring all rows into one task
    out = counted.join(offsets, [*keys, "__chunk"]).withColumns(
        {n: F.col(f"__o_{n}") + F.col(n) for n in values})
    return out.drop("__chunk", *tmp.values(), *[f"__o_{n}" for n in values])


def last_before(df: DataFrame, keys: list[str], pos: str, value: str, out: str, chunk: int = CHUNK) -> DataFrame:
    """Add ``out`` = last non-null ``value`` of an earlier row of the group (strictly before)."""
    base = df.withColumn("__chunk", F.floor(F.col(pos) / chunk))
    summary = base.groupBy(*keys, "__chunk").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(pos))).alias("__last"))
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "__chunk", F.last("__last", ignorenulls=True).over(before).alias("__carry"))
    inside = Window.partitionBy(*keys, "__chunk").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    return (
        base.join(carry, [*keys, "__chunk"])
        .withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(inside), F.col("__carry")))
        .drop("__chunk", "__carry")
    )


def neighbours(df: DataFrame, keys: list[str], pos: str, fields: list[str], chunk: int = CHUNK) -> DataFrame:
    """Add ``__next`` / ``__prev``: struct of ``fields`` of the following / preceding row of the group by ``pos``.

    Inside a chunk these are ``lead``/``lag``; at a chunk's edge the first row
    of the next non-empty chunk (or the last row of the previous one) comes
    from the per-chunk summary, so no window spans a whole group.
    """
    row = F.struct(*[F.col(f) for f in fields])
    base = df.withColumn("__chunk", F.floor(F.col(pos) / chunk))
    summary = base.groupBy(*keys, "__chunk").agg(
        F.min_by(row, F.col(pos)).alias("__first"), F.max_by(row, F.col(pos)).alias("__last"))
    order = Window.partitionBy(*keys).orderBy("__chunk")
    edges = summary.select(*keys, "__chunk", F.lead("__first").over(order).alias("__after"),
                           F.lag("__last").over(order).alias("__before"))
    inside = Window.partitionBy(*keys, "__chunk").orderBy(pos)
    return (
        base.join(edges, [*keys, "__chunk"])
        .withColumn("__next", F.coalesce(F.lead(row).over(inside), F.col("__after")))
        .withColumn("__prev", F.coalesce(F.lag(row).over(inside), F.col("__before")))
        .drop("__chunk", "__after", "__before")
    )


def running_max(df: DataFrame, keys: list[str], pos: str, value: str, out: str, chunk: Column) -> DataFrame:
    """Add ``out`` = greatest ``value`` up to this row's ``pos``, rows at the same ``pos`` included.

    ``chunk`` numbers the ranges of ``pos`` and must rise with it, so ``pos`` may have any type that sorts.
    """
    base = df.withColumn("__chunk", chunk)
    summary = base.groupBy(*keys, "__chunk").agg(F.max(value).alias("__top"))
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "__chunk", F.max("__top").over(before).alias("__carry"))
    inside = Window.partitionBy(*keys, "__chunk").orderBy(pos).rangeBetween(Window.unboundedPreceding, 0)
    return base.join(carry, [*keys, "__chunk"]).withColumn(
        out, F.greatest("__carry", F.max(value).over(inside))).drop("__chunk", "__carry")
