"""The tree of shared beginnings of conversations, with totals for every subtree.

Conversations that start with the same turns share a node for each of them, so
the tree tells how much a training or serving run saves by computing shared
beginnings once.  Totals rise in bands of fixed height: a node sends its values
only to its ancestors within its band; the finished totals of the bands' top
nodes then rise to the band above.  The top nodes form a tree of their own, which
is summed up in the same way, so a tree of depth d takes about log d rounds and
no node sends more than ``BAND`` rows in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from srcprov.llm.hot_keys import join_groups
from srcprov.llm.rows import stored

#: Height of a band.
BAND = 8
#: Turns of a conversation numbered by one window, and ids put together in one string.
CHUNK, LISTED = 1 << 16, 512
#: A node's name: 128 bits from the hashes of all turns that lead to it.
NAME = ["a", "b"]


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns in order: ``conv_id``, ``place`` from 1, ``length`` of the conversation, ``role``, ``text``.

    The order is by ``turn`` (null first), then role and text.  Null roles and
    texts count as empty; turns without a conversation id are left out.
    A conversation with very many turns is numbered by several tasks.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
        F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-1 << 60)).alias("chunk"))
    every = Window.partitionBy("conv_id")
    earlier = every.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    # conversations that lie in one chunk, nearly all, need nothing from elsewhere
    split = rows.groupBy("conv_id", "chunk").agg(F.count("*").alias("n")).select(
        "conv_id", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(every).alias("total"), F.count("*").over(every).alias("chunks")).where("chunks > 1").drop("chunks")
    inside = Window.partitionBy("conv_id", "chunk")
    return rows.withColumns({
        "place": F.row_number().over(inside.orderBy("turn", "role", "text")).cast("bigint"),
        "length": F.count("*").over(inside)}).join(split, ["conv_id", "chunk"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"),
        F.coalesce("total", "length").alias("length"), "role", "text")


def name_prefixes(turns: DataFrame) -> DataFrame:
    """For every numbered turn the name of the node it leads to, and of the nodes above it.

    Returns ``conv_id``, ``depth``, ``a``, ``b``, ``up`` (names of the ancestors down
    from the top of the band, or of the whole band above for a top node),
    ``words`` and ``ended``.  A name combines hashes of (place, role, text), so
    running names need no text and can be carried from chunk to chunk.
    """
    digest = F.sha2(F.concat_ws(" ", "place", F.length("role"), F.concat("role", "text")), 256)
    rows = turns.select(
        "conv_id", F.col("place").alias("depth"), digest.alias("digest"), (F.col("place") == F.col("length")).alias("ended"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words")).select(
        "*", F.xxhash64(F.substring("digest", 1, 32)).alias("x"), F.xxhash64(F.substring("digest", 33, 32)).alias("y"),
        F.expr(f"(depth - 1) div {CHUNK}").alias("chunk")).drop("digest")
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("conv_id", "chunk").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")).select(
        "conv_id", "chunk", F.bit_xor("x").over(earlier).alias("x0"), F.bit_xor("y").over(earlier).alias("y0")).where("chunk > 0")
    running = Window.partitionBy("conv_id", "chunk").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    named = rows.withColumns({"a": F.bit_xor("x").over(running), "b": F.bit_xor("y").over(running)}).join(
        carried, ["conv_id", "chunk"], "left").withColumns({
            "a": F.col("a").bitwiseXOR(F.coalesce("x0", F.lit(0))), "b": F.col("b").bitwiseXOR(F.coalesce("y0", F.lit(0)))})
    return with_ancestors(named.withColumn("parent", F.struct(
        F.col("a").bitwiseXOR(F.col("x")).alias("a"), F.col("b").bitwiseXOR(F.col("y")).alias("b"))), "depth").select(
        "conv_id", "depth", *NAME, "up", "words", "ended")


def with_ancestors(steps: DataFrame, level: str) -> DataFrame:
    """Add ``up``: the ``parent`` of this row and of those above it in the same band and conversation."""
    band = Window.partitionBy("conv_id", F.expr(f"({level} - 1) div {BAND}")).orderBy(level)
    return steps.withColumn("up", F.collect_list("parent").over(band.rowsBetween(Window.unboundedPreceding, 0)))


def top_steps(steps: DataFrame) -> DataFrame:
    """The top nodes of the bands as steps of a tree of their own, ``level`` counted in bands."""
    tops = steps.where(f"level % {BAND} = 0 and level > 0").select(
        "conv_id", *NAME, F.expr(f"level div {BAND}").alias("level"), F.col("up")[0].alias("parent"))
    return stored(with_ancestors(tops, "level").drop("parent"))


def lifted(nodes: DataFrame) -> DataFrame:
    """A node's values for each ancestor it knows; the nearest of them counts it as a child."""
    return nodes.select(F.posexplode("up").alias("at", "to"), (F.size("up") - 1).alias("nearest"), "leaves", "saved").select(
        "to.a", "to.b", "leaves", "saved", (F.col("at") == F.col("nearest")).cast("bigint").alias("children"))


def roll_up(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over every node's subtree, and its number of ``children``.

    ``nodes`` has a node's name, ``level``, ``up`` and own values; ``steps`` has the
    same nodes once per conversation that passes them.
    """
    def summed(values: DataFrame) -> DataFrame:
        return values.groupBy(*NAME).agg(*[F.sum(c).alias(c) for c in ("leaves", "saved", "children")])

    own = nodes.select(*NAME, "leaves", "saved", F.lit(0).cast("bigint").alias("children"))
    within = summed(own.unionByName(lifted(nodes.where(f"level % {BAND} > 0"))))
    if nodes.where(f"level >= {BAND}").isEmpty():
        return within
    within, above = stored(within), top_steps(steps)
    known = above.select(*NAME, "level", "up").distinct().unionByName(
        nodes.where("level = 0").select(*NAME, "level", "up"))
    tops = roll_up(stored(known.join(within.drop("children"), NAME)), above).select(*NAME, "leaves", "saved")
    rising = nodes.where(f"level % {BAND} = 0 and level > 0").select(*NAME, "up").join(tops, NAME)
    return summed(within.unionByName(lifted(rising)))


def digest_lists(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at a node, smallest first.

    Ids are put together in short strings where they lie; a task then feeds the
    strings of a node to the hash one after the other and never holds them all.
    """
    parts = ends.groupBy(*NAME, F.floor(F.col("conv_id") / LISTED).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, running = None, sha256()
        for batch in batches:
            out = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*NAME, "ids"))):
                if (a, b) == name:
                    running.update(b",")
                else:
                    if name:
                        out.append((*name, running.hexdigest()))
                    name, running = (a, b), sha256()
                running.update(ids.encode())
            yield rows(out)
        if name:
            yield rows([(*name, running.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else ([], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], [*NAME, "ends_sha256"])

    return parts.repartition(*NAME).sortWithinPartitions(*NAME, "part").select(*NAME, "ids").mapInArrow(
        run, "a bigint, b bigint, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; see ``number_turns`` for
    order and odd rows.  ``conversations`` may name more of them by ``conv_id``: those without any turn
    end at the root.  Repeated turns count each.  An empty table gives an empty
    result.  Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for
    the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes of
    the subtree, itself included), ``saved_tokens`` (words of the subtree's turns that
    need not be computed again, once for each further member), ``ends_sha256``.
    """
    steps = name_prefixes(number_turns(turns))
    first = steps.where("depth = 1").select("conv_id", F.lit(False).alias("ended"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(
            turns.select("conv_id").distinct(), "conv_id", "left_anti")
        first = first.unionByName(silent.withColumn("ended", F.lit(True)))
    root = first.select("conv_id", F.lit(0).cast("bigint").alias("depth"), *[F.lit(0).cast("bigint").alias(c) for c in NAME],
                        F.expr("cast(array() as array<struct<a: bigint, b: bigint>>)").alias("up"),
                        F.lit(0).cast("bigint").alias("words"), "ended")
    steps = stored(steps.unionByName(root))
    # all members of a node agree on its depth, words and ancestors
    nodes = stored(steps.groupBy(*NAME, "depth", "words", "up").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.sum(F.col("ended").cast("bigint")).alias("n_ends")).withColumns({
            "level": F.col("depth"), "leaves": (F.col("n_convs") == F.col("n_ends")).cast("bigint"),
            "saved": (F.col("n_convs") - 1) * F.col("words")}))
    sums = roll_up(nodes, steps.withColumnRenamed("depth", "level"))
    lists = digest_lists(steps.where("ended").select(*NAME, "conv_id"))
    whole = stored(nodes.drop("leaves", "saved").join(sums, NAME).join(lists, NAME, "left").select(
        "conv_id", "depth", "n_convs", F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        F.struct(*NAME).alias("node"), F.try_element_at("up", F.lit(-1)).alias("parent")))
    parents = whole.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    below = join_groups(whole.where("depth > 0"), parents, ["parent"], "n_children")
    return below.unionByName(whole.where("depth = 0"), allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
