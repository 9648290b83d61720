"""Short codes for embeddings: every part of a vector is named by the nearest entry of a codebook.

Codebooks are learnt by k-means over all vectors.  After the first round each
part lies in the ball of the entry it was given to, which bounds its search: an
entry can only be nearer if it is at most twice as far from the ball's own entry
as the part is.  Entries beyond twice the ball's radius are no neighbours at all;
parts in the ball's core keep their entry unseen; parts in the rings around it
are compared with the neighbours that reach their ring only (Xia and others, Ball
k-means, 2020).  All arithmetic is on whole numbers, so codes are exact and the
same on every cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from srcprov.llm.hot_keys import join_groups
from srcprov.llm.rows import stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Steps per unit of a component, and the largest number of steps that is told apart.
SCALE, LARGEST = 256, 1 << 24
#: Numbers in one table of distances.
BLOCK = 1 << 21
FINITE = "embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.floor(np.clip(vectors.astype(np.float64) * SCALE, -LARGEST, LARGEST)).astype(np.int64)


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every entry."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    # products of floats are faster, and exact as long as all sums stay below 2^53
    kind = np.float64 if 4 * int(largest) ** 2 * points.shape[1] < 1 << 53 else np.int64
    p, e = points.astype(kind), entries.astype(kind)
    return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)).astype(np.int64)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of all entries (the first of equals) and its squared distance."""
    code, error = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    step = max(1, BLOCK // len(entries))
    for i in range(0, len(points), step):
        found = distances(points[i:i + step], entries)
        code[i:i + step] = found.argmin(1)
        error[i:i + step] = found.min(1)
    return code, error


def nearest_from(points: np.ndarray, entries: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``nearest``, for points whose entry of the last round is known."""
    code, error = before.copy(), ((points - entries[before]) ** 2).sum(1)
    apart = distances(entries, entries)
    order = np.argsort(before, kind="stable")
    bounds = np.searchsorted(before[order], np.arange(len(entries) + 1))
    for own in np.flatnonzero(np.diff(bounds)):
        ball = order[bounds[own]:bounds[own + 1]]
        others = np.argsort(apart[own], kind="stable")
        others = others[(others != own) & (apart[own][others] <= 4 * error[ball].max())]
        # how many neighbours reach the ring of each point; none in the core
        reach = np.searchsorted(apart[own][others], 4 * error[ball], side="right")
        low = 0
        for high in (4, 16, len(entries)):
            ring = ball[(reach > low) & (reach <= high)]
            if len(ring):
                near = np.sort(np.append(others[:high], own))
                found, error[ring] = nearest(points[ring], entries[near])
                code[ring] = near[found]
            low = high
    return code, error


def encode(vectors: np.ndarray, books: np.ndarray, before: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all parts of whole-number vectors, and the summed squared distances."""
    parts = vectors.reshape(len(vectors), len(books), -1)
    found = [nearest(parts[:, k], book) if before is None else nearest_from(parts[:, k], book, before[:, k].astype(np.int64))
             for k, book in enumerate(books)]
    return np.stack([c for c, _ in found], 1).astype(np.uint8), sum(e for _, e in found)


def as_matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Equally long binary values as the rows of a matrix."""
    raw = column.to_pylist()
    return np.frombuffer(b"".join(raw), kind).reshape(len(raw), -1)


def as_binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def coded(rows: DataFrame, books: np.ndarray, last: bool) -> DataFrame:
    """Give every row of ``steps`` the ``code`` for these codebooks, from its code of the round before if it has one.

    The last round returns ``error`` in place of the vector.
    """
    known = "code" in rows.columns
    kept = ["vec_id", "label"] + ([] if last else ["steps"])
    schema = StructType([*(rows.schema[c] for c in kept), *StructType.fromDDL("code binary" + (", error bigint" if last else ""))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                code, error = encode(as_matrix(batch.column("steps"), np.int32).astype(np.int64), books,
                                     as_matrix(batch.column("code"), np.uint8) if known else None)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), as_binary(code), *([pa.array(error)] if last else [])], schema.names)

    return rows.mapInArrow(run, schema)


def updated(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of their parts; unused entries stay.

    Each task adds up its own rows, so one row per entry and component is shuffled.
    """
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = as_matrix(batch.column("steps"), np.int32).reshape(batch.num_rows, parts, width)
            code = as_matrix(batch.column("code"), np.uint8)
            for k in range(parts):
                order = np.argsort(code[:, k], kind="stable")
                used, starts, size = np.unique(code[order, k], return_index=True, return_counts=True)
                sums[k, used] += np.add.reduceat(vectors[order, k].astype(np.int64), starts, axis=0)
                counts[k, used] += size
        place = np.flatnonzero(np.repeat(counts, width) > 0)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place]),
                                          pa.array(np.repeat(counts, width)[place])], ["place", "total", "n"])

    # as many rows as a codebook has numbers
    found = rows.mapInArrow(run, "place bigint, total bigint, n bigint").groupBy("place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
    new = books.ravel().copy()
    for r in found:
        new[r.place] = r.total // r.n
    return new.reshape(books.shape)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that they refer to.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are not
    read.  The result has ``vec_id``, ``label``, ``code`` (binary, one byte per
    part) and ``error`` (squared distance to what the code stands for, in steps of
    1/256).  The codebooks are an array by part, entry and component; they start
    from the vectors of the smallest ids.

    Vectors that are null or empty, or hold null or non-finite components, are
    left out, and so are those of another length than the first vector kept.
    Components beyond 65,536 count as 65,536.  Repeated rows count each; null ids
    come last.  Without vectors the result is empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry's number must fit in one byte")
    kept = vectors.where(FINITE).select("vec_id", "embedding", "label")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    width = len(first[0].embedding) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("embedding") == width)
    if any(len(r.embedding) != width for r in first):
        first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    start = whole_numbers(np.array([r.embedding for r in first]))
    books = np.ascontiguousarray(start.reshape(len(first), parts, width // parts).swapaxes(0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), as_binary(whole_numbers(values).astype(np.int32))],
                ["vec_id", "label", "steps"])

    rows = kept.mapInArrow(run, StructType([kept.schema["vec_id"], kept.schema["label"], *StructType.fromDDL("steps binary")]))
    for _ in range(rounds if first else 0):
        rows = stored(coded(rows, books, last=False))
        books = updated(rows, books)
    return coded(rows, books, last=True), books


def code_report(vectors: DataFrame) -> DataFrame:
    """Codes in hexadecimal with their errors, the summed error of each label, and a digest of the codebooks."""
    found, books = compress_vectors(vectors)
    found = stored(found.withColumn("known", F.struct("label")))  # a struct is never null, so null labels meet too
    labels = found.groupBy("known").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    return join_groups(found, stored(labels), ["known"], "n").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"))


def corpus_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the ``embeddings`` table."""
    return code_report(spark.read.parquet(f"{folder}/embeddings.parquet"))
