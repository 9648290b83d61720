"""Exact copies of texts, found through an extendible-hash index on shared files.

Every distinct text is an entry, filed under a 64-bit key.  The directory
starts as one bucket and doubles until no bucket holds more entries than its
capacity: a bucket that is full splits on the next bit of the key, the others
keep their depth.  Each text looks its bucket up in the directory and is
compared there, byte by byte, with the texts of the same key; those that differ
form a chain.  Only DataFrame operations are used.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from srcprov.llm.rows import documents, id_and_text, stored

#: Entries that a bucket holds before it splits.
CAPACITY = 50_000
#: Levels kept below the depth that evenly spread keys need, and added while a bucket stays overfull.
SLACK = 4
#: Slots of a directory that every task gets a copy of; a larger one is joined by a shuffle.
LOOKED_UP = 500_000


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def directory(entries: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Slots of the directory: ``slot``, the ``bucket`` it points to, and that bucket's ``depth``.

    A slot is the leading bits of a key.  A node of the tree of key prefixes is
    a bucket when it fits the capacity and its parent does not.  Only entries
    with one and the same key can overfill a bucket.
    """
    levels = min(63, max(0, ceil(log2(max(1, entries.count() / capacity)))) + SLACK)
    while True:
        slots = stored(entries.groupBy(slot_of("key", levels).alias("slot")).agg(
            F.count("*").alias("n"), (F.min("key") < F.max("key")).alias("splits")))
        if levels == 63 or slots.where((F.col("n") > capacity) & F.col("splits")).isEmpty():
            break
        levels = min(63, levels + SLACK)
    nodes = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftright(slot, {levels} - depth)"))
    sizes = nodes.groupBy("depth", "prefix").agg(F.sum("n").alias("held"))
    return (nodes.join(sizes, ["depth", "prefix"])
            .where((F.col("held") <= capacity) | (F.col("depth") == levels))
            .groupBy("slot").agg(F.min(F.struct("depth", "prefix")).alias("b"))
            .select("slot", F.expr(f"shiftleft(b.prefix, {levels} - b.depth)").alias("bucket"), "b.depth",
                    F.lit(levels).alias("levels")))


def slot_of(key: str, levels: int) -> Column:
    """The leading ``levels`` bits of a key, as a number from 0."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 1), 63 - levels)


def in_buckets(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """``rows`` with the ``bucket`` that the directory names for their ``key``, and its ``depth``."""
    first = slots.first()
    table = slots.drop("levels")
    return rows.withColumn("slot", slot_of("key", first.levels if first else 0)).join(
        F.broadcast(table) if slots.count() <= LOOKED_UP else table, "slot").drop("slot")


def keyed(docs: DataFrame, key) -> DataFrame:
    """``doc_id``, ``key`` and ``text_sha256`` of every row."""
    return id_and_text(docs).select("doc_id", key(F.col("text")).alias("key"), F.sha2("text", 256).alias("text_sha256"))


def build_directory(docs: DataFrame, capacity: int = CAPACITY, key=text_key) -> DataFrame:
    """The directory for the texts of ``docs``, from their hashes alone."""
    return stored(directory(stored(keyed(docs, key).select("key", "text_sha256").distinct()), capacity))


def build_index(docs: DataFrame, capacity: int = CAPACITY, key=text_key, slots: DataFrame | None = None) -> DataFrame:
    """File every distinct text: ``bucket``, ``depth``, ``key``, ``chain`` (place among the
    entries of that key, from 1), ``text_sha256``, ``keep_id``, ``group_size``.

    Copies meet in their bucket, in an aggregate on the key and the text itself,
    so texts are compared byte by byte, and copies are combined before the
    shuffle however many there are.  After that only narrow entries move, to
    the owners of ranges of buckets and keys.
    """
    slots = build_directory(docs, capacity, key) if slots is None else slots
    texts = in_buckets(id_and_text(docs).withColumn("key", key(F.col("text"))), slots)
    entries = texts.groupBy("bucket", "depth", "key", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).select(
        "bucket", "depth", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    return stored(stored(entries).repartitionByRange("bucket", "key").withColumn(
        "chain", F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256"))).select(
        "bucket", "depth", "key", "chain", "text_sha256", "keep_id", "group_size"))


def exact_copies(docs: DataFrame, capacity: int = CAPACITY, key=text_key) -> DataFrame:
    """For every row: the row of its text that stays, and how many rows share the text.

    Returns ``doc_id``, ``keep_id`` (largest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``.  A null text counts as empty.
    Where a row is repeated with the same id and text, one of the repeats
    stays.  A null id is smaller than any other; an empty table gives an empty
    result.
    """
    slots = build_directory(docs, capacity, key)
    index = build_index(docs, capacity, key, slots).drop("depth", "chain")
    repeats = keyed(docs, key).groupBy("doc_id", "key", "text_sha256").agg(F.count("*").cast("int").alias("times"))
    return in_buckets(repeats, slots).join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "text_sha256", F.explode(F.sequence(F.lit(1), "times")).alias("time")).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("time") == 1)).alias("kept"), "text_sha256")


def corpus_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies in the ``documents`` table."""
    return exact_copies(documents(spark, folder))
