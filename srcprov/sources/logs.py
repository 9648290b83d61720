"""Raw text logs from disk, as numbered lines: build traces, patch logs and change lists.

A log is cut into byte ranges that are read by different tasks.  A first pass over
every range counts its lines and notes the last head line; summed up in order,
that tells each range how its first line is numbered and which revision it
belongs to, so the second pass returns finished rows without a shuffle.  Only a line
feed ends a line.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from srcprov.session import materialize
from srcprov.sources.files import BLOCK, local_path

#: Bytes of a range.
SPLIT = 1 << 27
#: Head lines name the revision that the lines after them belong to.
PATCH_HEAD = r"commit (?P<revision>[0-9a-f]{40})"
CHANGES_HEAD = r"(?P<revision>[0-9a-f]{40})( .*)?"


#: Columns that say which part of a log to read.
OWN = ["file", "position", "before", "start", "end"]


def head_lines(head: str | None) -> re.Pattern | None:
    return re.compile(b"(?m)^" + head.encode() + b"$") if head else None


def whole_lines(path: bytes, start: int, end: int, closed: bool) -> Iterator[bytes]:
    """The lines that begin in a byte range, in blocks that end with a line feed.

    The last of them may end beyond the range.  What follows the log's final line feed
    is an unfinished line: it only counts, and gets its line feed, if the log is ``closed``.
    """
    with open(path, "rb") as f:
        at, held = start, bytearray()
        if start:
            # the range begins inside a line unless a line feed lies just before it
            at = start - 1
            f.seek(at)
            while True:
                block = f.read(min(BLOCK, end - at))
                if not block:
                    return
                found = block.find(b"\n")
                if found >= 0:
                    at += found + 1
                    f.seek(at)
                    break
                at += len(block)
        while at < end:
            block = f.read(BLOCK)
            if not block:
                if held and closed:
                    yield bytes(held) + b"\n"
                return
            seen = len(held)
            held += block
            # the last line of the range is the one that holds its last byte
            last = held.find(b"\n", max(seen, end - 1 - at)) if at + len(held) >= end else -1
            cut = last if last >= 0 else held.rfind(b"\n", seen)
            if cut >= 0:
                yield bytes(held[:cut + 1])
                del held[:cut + 1]
                at += cut + 1


def split_logs(logs: DataFrame, split: int) -> DataFrame:
    """Byte ranges of each log from ``position`` to its present end, as ``start`` and ``end``."""
    schema = StructType([*logs.schema, *StructType.fromDDL("size bigint")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [os.stat(local_path(p)).st_size for p in batch.column("file").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], schema.names)

    # sizes are stored, so that a log that grows meanwhile is cut the same way in both passes
    sized = materialize(logs.mapInArrow(run, schema)).where("size > position")
    return sized.select("*", F.explode(F.sequence("position", F.col("size") - 1, F.lit(split))).alias("start")).withColumn(
        "end", F.least("size", F.col("start") + split)).drop("size")


def dealt(splits: DataFrame) -> DataFrame:
    return splits.repartition(max(1, min(splits.count(), 20_000)))


def summarise(splits: DataFrame, head: str | None, closed: bool) -> DataFrame:
    """Add to every range its number of ``lines``, the ``bytes`` they take, its last ``revision`` and the lines after that head."""
    added = "lines bigint, bytes bigint, revision string, tail bigint"
    schema = StructType([*splits.schema, *StructType.fromDDL(added)])
    heads = head_lines(head)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for file, start, end in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "end"))):
                lines = size = tail = 0
                revision = None
                for block in whole_lines(local_path(file), start, end, closed):
                    n = block.count(b"\n")
                    last = None
                    for last in heads.finditer(block) if heads else ():
                        pass
                    if last:
                        revision, tail = last["revision"].decode(), block.count(b"\n", last.end()) - 1
                    else:
                        tail += n
                    lines, size = lines + n, size + len(block)
                rows.append((lines, size, revision, tail))
            added = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.names)

    return materialize(dealt(splits).mapInArrow(run, schema))


def number_lines(ranges: DataFrame, head: str | None, heads_count: bool, closed: bool) -> DataFrame:
    """Every line of summarised ranges with its ``revision`` and ``line_no``.

    With a ``head`` pattern, lines are numbered from 0 after each head line, or from the head line
    if ``heads_count``; without one, from ``before``, the number of lines already read of the log.
    """
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # a head line starts a new count: remember how far that count is from the running sum of lines
    shift = F.col("tail") + int(heads_count) - F.col("sum") - F.col("lines")
    carried = ranges.withColumn("sum", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).withColumn(
        "mark", F.last(F.when(F.col("revision").isNotNull(), F.struct("revision", shift.alias("shift"))), ignorenulls=True).over(earlier))
    beside = [c for c in ranges.columns if c not in (*OWN, "lines", "bytes", "revision", "tail")]
    carried = carried.select(*beside, "file", "start", "end", F.col("mark.revision").alias("of"),
                             (F.col("sum") + F.coalesce("mark.shift", "before")).alias("next"))
    schema = StructType([*(carried.schema[c] for c in beside), *StructType.fromDDL("revision string, line_no bigint, line string")])
    heads = head_lines(head)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (file, start, end, revision, number) in enumerate(zip(
                    *(batch.column(c).to_pylist() for c in ("file", "start", "end", "of", "next")))):
                same = batch.slice(i, 1).select(beside)
                for block in whole_lines(local_path(file), start, end, closed):
                    lines = block[:-1].split(b"\n")
                    # runs of lines with one revision: the first goes on from the block before
                    firsts, named, counts_from = [0], [revision], [-number]
                    at = seen = 0
                    for found in heads.finditer(block) if heads else ():
                        at, seen = at + block.count(b"\n", seen, found.start()), found.start()
                        firsts.append(at)
                        named.append(found["revision"].decode())
                        counts_from.append(at if heads_count else at + 1)
                    sizes = np.diff([*firsts, len(lines)])
                    numbers = np.arange(len(lines)) - np.repeat(counts_from, sizes)
                    revision, number = named[-1], int(numbers[-1]) + 1
                    rows = pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(np.array(named, object), sizes), pa.string()), pa.array(numbers, pa.int64()),
                         pa.array([line.decode("utf-8", "replace") for line in lines], pa.string())],
                        ["revision", "line_no", "line"])
                    if heads:  # head lines that only name, and lines before the log's first head line
                        rows = rows.filter(pa.array((numbers >= 0) & np.repeat([n is not None for n in named], sizes)))
                    again = same.take(pa.array(np.zeros(rows.num_rows, np.int64)))
                    yield pa.RecordBatch.from_arrays([*again.columns, *rows.columns], schema.names)

    return dealt(carried).mapInArrow(run, schema)


def read_revision_lines(logs: DataFrame, head: str, heads_count: bool, split: int = SPLIT) -> DataFrame:
    """Lines of logs that hold revision after revision, each opened by a head line.

    ``logs`` has a path in ``file`` and any columns beside it, which each line repeats.
    Adds ``revision``, ``line_no`` (from 0 within the revision) and ``line``.  The
    head line is line 0 if ``heads_count``, else it is no line.  Lines before the first
    head line are left out; bytes that are not UTF-8 are replaced.
    """
    new = logs.withColumn("position", F.lit(0).cast("bigint")).withColumn("before", F.lit(0).cast("bigint"))
    return number_lines(summarise(split_logs(new, split), head, closed=True), head, heads_count, closed=True)


def read_patch_logs(logs: DataFrame, split: int = SPLIT) -> DataFrame:
    """Lines of ``git log -p`` style logs by revision, each revision's ``commit`` line first."""
    return read_revision_lines(logs, PATCH_HEAD, True, split)


def read_change_logs(logs: DataFrame, split: int = SPLIT) -> DataFrame:
    """Lines of change lists by revision, from logs that open each one with its revision and subject."""
    return read_revision_lines(logs, CHANGES_HEAD, False, split)


def stored_rows(spark: SparkSession, store: str, kind: str) -> DataFrame | None:
    try:
        return spark.read.option("basePath", f"{store}/{kind}").parquet(f"{store}/{kind}/run=*")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_trace_logs(logs: DataFrame, store: str, closed: bool = False, split: int = SPLIT) -> None:
    """Add to ``store`` the lines that build trace logs gained since the last call.

    ``logs`` has ``trace_id`` and its log's path in ``file``.  Only new bytes are read,
    and numbering goes on where it ended.  A last line without a line feed waits for the next call,
    unless the logs are ``closed``.  A run counts once its positions are written, after its
    lines; what a failed run left behind is never read, and the next call reads those bytes again.
    """
    spark = logs.sparkSession
    known = stored_rows(spark, store, "positions")
    if known is None:
        logs = logs.select("trace_id", "file", *[F.lit(0).cast("bigint").alias(c) for c in ("position", "before")])
    else:
        known = known.groupBy("trace_id").agg(F.max("position").alias("position"), F.max("before").alias("before"))
        logs = logs.select("trace_id", "file").join(known, "trace_id", "left").fillna(0, ["position", "before"])
    ranges = summarise(split_logs(logs, split), None, closed)
    run = f"run={uuid.uuid4()}"
    number_lines(ranges, None, False, closed).select("trace_id", (F.col("line_no") + 1).alias("line_no"), "line").write.parquet(
        f"{store}/lines/{run}")
    ranges.groupBy("trace_id").agg((F.max("position") + F.sum("bytes")).alias("position"),
                                   (F.max("before") + F.sum("lines")).alias("before")).write.parquet(f"{store}/positions/{run}")


def read_trace_store(spark: SparkSession, store: str) -> DataFrame:
    """All lines that ``append_trace_logs`` has added: ``trace_id``, ``line_no`` from 1, ``line``."""
    finished = stored_rows(spark, store, "positions").select("run").distinct()
    return stored_rows(spark, store, "lines").join(F.broadcast(finished), "run", "left_semi").select("trace_id", "line_no", "line")
