"""Removal of long passages that occur more than once in a corpus.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
anywhere else.  Comparing all suffixes of a corpus is avoided by sampling:

1. In every window of ``LENGTH`` bytes the string of ``CORE`` bytes with the least
   hash is its anchor.  Equal windows have equal anchors at equal offsets, and
   neighbouring windows mostly share theirs, so there is one anchor for about
   170 windows.
2. Anchors get two names: the core, and the core with everything around it that
   any of its windows covers.  Where the longer name repeats, all windows of
   the anchor repeat.  Where even the core is unique, none does.
3. At the edges of repeated passages neither holds.  There the windows of an
   anchor are cut into pieces by their offset from it, which get two names in the
   same way, and what is still open after that is cut into single windows.

Names are 64-bit fingerprints; only narrow rows are shuffled, and repeated names
are combined before the shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from srcprov.llm.rows import documents, id_and_text, map_text, stored
from srcprov.llm.spans import Spans, mixed

LENGTH, CORE = 400, 64
#: Windows in a piece, from one look at the edges to the next.
PIECES = (16, 1)
#: Texts, or ranges in texts, that are looked up by a broadcast; more are joined by a shuffle.
LOOKED_UP = 500_000
ANCHOR = ("name", "around", "place", "first", "last")


def anchors(text: str, length: int, core: int) -> dict[str, np.ndarray]:
    """Anchors of a text: both names, the ``place``, and the ``first`` and ``last`` window start of each."""
    data = text.encode()
    windows = len(data) - length + 1
    if windows < 1:
        return {k: np.zeros(0, np.int64) for k in ANCHOR}
    spans, start = Spans(data), np.arange(len(data) - core + 1)
    names = spans.keys(start, start + core)
    # hash above place: the least value is the least hash, and of equal ones the leftmost
    value = (names >> np.uint64(32) << np.uint64(32)) | start.astype(np.uint64)
    reach = length - core + 1
    grid = np.full(-(-len(value) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    grid[:len(value)] = value
    grid = grid.reshape(-1, reach)
    before = np.minimum.accumulate(grid, 1).ravel()
    after = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    place = (np.minimum(after[:windows], before[reach - 1:reach - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    last = np.concatenate([first[1:] - 1, [windows - 1]])
    place = place[first]
    return named(spans, len(data), place, place - reach + 1, place, first, last, length) | {"name": names[place].view(np.int64)}


def named(spans: Spans, size: int, place: np.ndarray, low: np.ndarray, high: np.ndarray, first: np.ndarray, last: np.ndarray,
          length: int) -> dict[str, np.ndarray]:
    """Names of the windows that start from ``low`` to ``high``: ``name`` of what all of them cover,
    ``around`` of what any of them covers.

    The text may end before them; then ``around`` says by how much, and only
    equal places at the end or start of a text have equal names.
    """
    start, end = np.maximum(low, 0), np.minimum(high + length, size)
    cut = (start - low).astype(np.uint64) * np.uint64(3) + (high + length - end).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    inner = spans.keys(np.minimum(high, low + length), np.minimum(low + length, size)) if (high - low).max() < length else np.zeros_like(cut)
    # windows are told apart by their offset from the anchor, so a place that two anchors reach counts once for each
    offset = (place - high).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    inner, cut = mixed(inner + offset), cut + offset
    return {"name": inner.view(np.int64), "around": mixed(spans.keys(start, end) + cut).view(np.int64), "place": place,
            "first": first, "last": last}


def pieces(text: str, ranges: list[int], length: int, step: int) -> dict[str, np.ndarray]:
    """Windows in ``ranges`` (place of the anchor, first, last), cut where their offset from the anchor is a multiple of ``step``."""
    data = text.encode()
    place, first, last = np.array(ranges, np.int64).reshape(-1, 3).T
    near, far = (place - last) // step, (place - first) // step
    times = far - near + 1
    own = np.repeat(np.arange(len(place)), times)
    offset = (np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + near[own]) * step
    high, low = place[own] - offset, place[own] - offset - step + 1
    return named(Spans(data), len(data), place[own], low, high, np.maximum(low, first[own]), np.minimum(high, last[own]), length)


def unpacked(found: DataFrame) -> DataFrame:
    return found.select("doc_id.*", F.explode(F.arrays_zip(*ANCHOR)).alias("a")).select("text_key", "doc_id", "a.*")


def settled(every: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges whose windows all repeat, and those that are still open.

    With the open ones comes one range of every repeated context that has the
    same core, since its windows may be the ones that an open range repeats.
    """
    names = every.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    around = every.groupBy("around").agg(F.count("*").alias("same")).where("same > 1")
    repeated = stored(every.join(names, "name").join(around, "around", "left"))
    sure, still = repeated.where("same is not null"), repeated.where("same is null").drop("same")
    partners = sure.drop("same").join(still.select("name").distinct(), "name", "left_semi").dropDuplicates(["around"])
    return sure.select("text_key", "first", "last").distinct(), still.unionByName(partners)


def some_texts(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows with the given ``text_key`` and ``doc_id``."""
    keys = stored(keys.distinct())
    few = keys.count() <= LOOKED_UP
    return rows.join(F.broadcast(keys) if few else keys, (rows["text_key"] == keys["text_key"]) & rows["doc_id"].eqNullSafe(
        keys["doc_id"]), "left_semi")


def repeated_ranges(rows: DataFrame, length: int = LENGTH, core: int = CORE) -> DataFrame:
    """``text_key`` and ranges ``first`` to ``last`` of window starts whose windows occur elsewhere too.

    ``rows`` has ``doc_id``, ``text`` and ``text_key``.
    """
    schema = ", ".join(f"{c} array<bigint>" for c in ANCHOR)
    key = F.struct("text_key", "doc_id").alias("doc_id")

    def sample(texts: list[str]) -> dict:
        found = [anchors(t, length, core) for t in texts]
        return {c: [f[c] for f in found] for c in ANCHOR}

    sure, still = settled(stored(unpacked(map_text(rows.select(key, "text"), sample, schema))))
    texts = stored(some_texts(rows, still.select("text_key", "doc_id")))
    for step in PIECES:
        def cut(texts: list[str], ranges: list[list[int]], step: int = step) -> dict:
            found = [pieces(t, r, length, step) for t, r in zip(texts, ranges)]
            return {c: [f[c] for f in found] for c in ANCHOR}

        lists = still.groupBy("text_key", "doc_id").agg(F.flatten(F.collect_set(F.array("place", "first", "last"))).alias("ranges"))
        both = texts.alias("t").join(lists.alias("l"), F.expr("t.text_key = l.text_key and t.doc_id <=> l.doc_id")).select(
            F.struct("t.text_key", "t.doc_id").alias("doc_id"), "text", "ranges")
        more, still = settled(stored(unpacked(map_text(both, cut, schema, "ranges"))))
        sure = sure.unionAll(more)
    return sure


def kept_bytes(text: str, ranges: list[int] | None, length: int) -> tuple[int, int, int, bytes]:
    """Size, bytes removed, runs removed, and what is left of a text."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not ranges:
        return len(data), 0, 0, data.tobytes()
    first, last = np.array(ranges, np.int64).reshape(-1, 2).T
    edge = np.bincount(first, minlength=len(data) + 1) - np.bincount(last + length, minlength=len(data) + 1)
    gone = np.cumsum(edge)[:-1] > 0
    return len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), data[~gone].tobytes()


def remove_repeats(docs: DataFrame, length: int = LENGTH, core: int = CORE) -> DataFrame:
    """Texts without the passages of ``length`` bytes or more that occur anywhere else, in the same text or another.

    Every occurrence goes, also overlapping ones; what repeats is judged on the
    input.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    removed) and ``kept`` (the other bytes in UTF-8; a cut may fall inside a
    character).  Null and empty texts have no bytes; a repeated row repeats all
    its passages; an empty table gives an empty result.
    """
    rows = id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    ranges = stored(repeated_ranges(rows, length, core).distinct())
    lists = ranges.groupBy("text_key").agg(F.flatten(F.collect_list(F.array("first", "last"))).alias("ranges"))
    both = rows.join(F.broadcast(lists) if ranges.count() <= LOOKED_UP else lists, "text_key", "left")

    def make(texts: list[str], ranges: list[list[int] | None]) -> dict:
        return dict(zip(("n_bytes", "n_removed", "n_spans", "kept"), zip(*(
            kept_bytes(t, r, length) for t, r in zip(texts, ranges)))))

    return map_text(both, make, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", "ranges")


def corpus_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What ``documents`` loses with its repeated passages, and a digest of what is left."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
