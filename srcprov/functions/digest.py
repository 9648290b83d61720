"""Similarity digest job and digest distance as Spark expressions.

The digest is computed once per distinct content: callers reduce their rows
to one per SHA-256 first (:func:`distinct_contents`), so a content held by
many repositories, revisions or snapshots is hashed once.  The kernel runs
inside ``mapInPandas`` on the executors (Arrow batches, NumPy).  The distance
of one pair is a pure Catalyst expression over four 64-bit words and the header
fields.  Where only the nearest or the near ones of many pairs are wanted,
blocks of digests meet as matrices, so that no row is made for the other pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from srcprov.functions import distances, tlsh

# Ship the kernel to the executors inside the task, so workers need only
# NumPy and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(tlsh)
cloudpickle.register_pickle_by_value(distances)

MIN_SIZE = tlsh.MIN_SIZE
# 0x5555555555555555: the low bit of every 2-bit body code
LOW_BITS = 0x5555555555555555


def distinct_contents(df: DataFrame, sha: str = "sha256", content: str = "content") -> DataFrame:
    """One (sha256, content) row per distinct SHA-256.

    Equal hashes have equal contents, so this is a plain distinct: a hash
    aggregate that drops copies before the shuffle and never sorts contents.
    """
    return df.select(sha, content).distinct()


def _digest_job():
    kernel = tlsh.digest_batch

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            contents = list(pdf["content"])
            yield pd.DataFrame({
                "sha256": pdf["sha256"].values,
                "size": [len(c) if c is not None else 0 for c in contents],
                "digest": kernel(contents),
            })

    return run


def digests_with_size(contents: DataFrame) -> DataFrame:
    """(sha256, content) with unique sha256 -> (sha256, size, digest), in one pass.

    ``digest`` is the 70-hex-digit TLSH digest, null under 256 bytes or when
    the content has too little variation for a digest.  Every content goes
    through the kernel once (small ones cost almost nothing), so the
    de-duplicated contents are shuffled and read a single time.
    """
    return contents.select("sha256", "content").mapInPandas(_digest_job(), "sha256 string, size bigint, digest string")


def content_digests(contents: DataFrame) -> DataFrame:
    """(sha256, content) with unique sha256 -> (sha256, digest); see :func:`digests_with_size`."""
    return digests_with_size(contents).select("sha256", "digest")


def _nib(hex_col: Column, pos: int) -> Column:
    return F.conv(F.substring(hex_col, pos, 1), 16, 10).cast("int")


def digest_struct(hex_col: Column) -> Column:
    """Parse a printed digest into the fields the distance needs.

    Printed layout: checksum byte, length byte (nibbles swapped), quartile
    ratios (q1 nibble, q2 nibble), then 32 body bytes = four 64-bit words.
    """
    return F.when(hex_col.isNotNull(), F.struct(
        F.substring(hex_col, 1, 2).alias("chk"),
        (_nib(hex_col, 4) * 16 + _nib(hex_col, 3)).alias("len"),
        _nib(hex_col, 5).alias("q1"),
        _nib(hex_col, 6).alias("q2"),
        *[F.conv(F.substring(hex_col, 7 + 16 * k, 16), 16, -10).cast("bigint").alias(f"w{k}") for k in range(4)],
    ))


def digest_text(d: Column) -> Column:
    """The printed digest that :func:`digest_struct` parsed."""
    def digit(c: Column) -> Column:
        return F.hex(c.cast("bigint"))

    return F.concat(d["chk"], digit(d["len"] % 16), digit(F.shiftright(d["len"], 4)), digit(d["q1"]), digit(d["q2"]),
                    *[F.lpad(F.hex(d[f"w{k}"]), 16, "0") for k in range(4)])


def nearest_in_blocks(queries: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """The nearest candidate of each query among those with equal ``keys``: least (distance, rank, sha256).

    ``queries`` = (keys, q_sha, digest), ``candidates`` = (keys, sha256, rank,
    digest).  A task holds the rows of one key from both sides.
    """
    slices = distances.distance_slices

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        at, least = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if left.num_rows and right.num_rows:
            right = right.sort_by([("rank", "ascending"), ("sha256", "ascending")])
            for _, d in slices(left["digest"].to_pylist(), right["digest"].to_pylist()):
                at.append(d.argmin(axis=1))  # the first of equals
                least.append(d.min(axis=1).astype(np.int64))
        found = right.take(pa.array(np.concatenate(at)))
        own = left.slice(0, found.num_rows)
        return pa.table({"filename": own["filename"], "q_sha": own["q_sha"], "distance": np.concatenate(least),
                         "rank": found["rank"], "sha256": found["sha256"]})

    return queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        run, "filename string, q_sha string, distance bigint, rank bigint, sha256 string")


def near_in_blocks(lower: DataFrame, upper: DataFrame, limit: int) -> DataFrame:
    """Pairs of contents at most ``limit`` apart in blocks with equal project, filename, k1 and k2.

    ``lower`` holds ``s1`` and ``digest``, ``upper`` ``s2`` and ``digest``; a
    block that meets itself (k1 = k2) gives each pair once.
    """
    slices = distances.distance_slices
    keys = ["project", "filename", "k1", "k2"]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, cols, far = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        if left.num_rows and right.num_rows:
            for start, d in slices(left["digest"].to_pylist(), right["digest"].to_pylist()):
                i, j = np.nonzero(d <= limit)
                rows.append(i + start)
                cols.append(j)
                far.append(d[i, j].astype(np.int32))
        a, b = left.take(pa.array(np.concatenate(rows))), right.take(pa.array(np.concatenate(cols)))
        return pa.table({"project": a["project"], "filename": a["filename"], "k1": a["k1"], "k2": a["k2"],
                         "s1": a["s1"], "s2": b["s2"], "distance": np.concatenate(far)})

    other = upper.withColumnsRenamed({k: f"u_{k}" for k in keys})  # both sides stem from one table
    return lower.groupBy(*keys).cogroup(other.groupBy(*[f"u_{k}" for k in keys])).applyInArrow(
        run, "project string, filename string, k1 int, k2 int, s1 string, s2 string, distance int")


def _circular(a: Column, b: Column, r: int) -> Column:
    d = F.abs(a - b)
    return F.least(d, F.lit(r) - d)


def _body_word(a: Column, b: Column) -> Column:
    m = F.lit(LOW_BITS)
    x = a.bitwiseXOR(b)
    hi = F.shiftrightunsigned(x, 1).bitwiseAND(m)
    lo = x.bitwiseAND(m)
    alt = F.shiftrightunsigned(a, 1).bitwiseXOR(a).bitwiseAND(m)
    both = hi.bitwiseAND(lo)
    return (
        F.bit_count(F.bitwise_not(hi).bitwiseAND(lo))
        + 2 * F.bit_count(hi.bitwiseAND(F.bitwise_not(lo)))
        + 6 * F.bit_count(both.bitwiseAND(F.bitwise_not(alt)))
        + F.bit_count(both.bitwiseAND(alt))
    )


def struct_distance(a: Column, b: Column) -> Column:
    """TLSH distance with the length term between two :func:`digest_struct` values.

    Length: circular difference mod 256, taken as is up to 1, else x12.
    Quartile ratios: circular difference mod 16, as is up to 1, else (d-1) x12.
    Checksum: +1 when different.  Body: per 2-bit code |a-b|, with 3 counted as 6.
    Null when either side has no digest.
    """
    ld = _circular(a["len"], b["len"], 256)
    q1 = _circular(a["q1"], b["q1"], 16)
    q2 = _circular(a["q2"], b["q2"], 16)
    head = (
        F.when(ld <= 1, ld).otherwise(ld * 12)
        + F.when(q1 <= 1, q1).otherwise((q1 - 1) * 12)
        + F.when(q2 <= 1, q2).otherwise((q2 - 1) * 12)
        + F.when(a["chk"] != b["chk"], 1).otherwise(0)
    )
    body = sum((_body_word(a[f"w{k}"], b[f"w{k}"]) for k in range(4)), F.lit(0))
    return F.when(a.isNotNull() & b.isNotNull(), (head + body).cast("int"))


def distance(a_hex: Column, b_hex: Column) -> Column:
    """TLSH distance of two printed digests (see :func:`struct_distance`)."""
    return struct_distance(digest_struct(a_hex), digest_struct(b_hex))


def distance_band(d: Column) -> Column:
    """Drift band of a distance: '0-60', '61-150' or 'over-150'."""
    return F.when(d.isNull(), None).when(d <= 60, "0-60").when(d <= 150, "61-150").otherwise("over-150")
