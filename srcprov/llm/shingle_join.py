"""Near-duplicate texts: a similarity join on the sets of their word shingles.

1. Texts with equal sets form one class, so copies cost nothing further.
2. Each class is searched by a sketch: its ``SKETCH`` smallest shingle hashes, or
   the whole set if it is smaller.  Sketches are put in one global order, rare
   shingles first.  Two sets that link share at least a third of their sketches
   (for random hashes the chance of fewer is below one in a billion), so they
   share one of the first shingles of both.
3. Classes that are connected through such shingles form a family.  Only families
   go on, with their full sets, split by set size and into blocks.
4. In a block the sets are stored as a prefix tree, again rarest shingles first.
   All sets of the other block walk down the tree together; paths that begin alike
   share the overlap counted so far, and a set leaves a subtree when it has missed
   more shingles than the similarity allows.
5. A block returns each set with the least one it is linked to, not the pairs.
"""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from srcprov.llm.components import components, least_linked
from srcprov.llm.rows import documents, id_and_text, map_text, stored
from srcprov.llm.spans import Spans, mixed

WORDS, PERCENT = 5, 80
SKETCH = 32
#: Sets of a family compared at once; larger families are compared block by block.
BLOCK = 250
#: Sets that one task compares, block by block, and shingles of a path counted between two looks at who is left.
SHARD, STRIDE = 5_000, 32
#: Texts looked up by a broadcast of their keys; more are joined by a shuffle.
LOOKED_UP = 500_000


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, or of all words if there are fewer."""
    data = b" ".join(text.encode().lower().split())
    if not data:
        return np.zeros(0, np.int64)
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    start, end = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
    run = min(words, len(start))
    return np.unique(Spans(data).keys(start[:len(start) - run + 1], end[run - 1:]).view(np.int64))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n`` (size of the set), ``set`` (key of the set), ``sketch``."""
    rows = id_and_text(docs).select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc_id"), "text")

    def make(texts: list[str]) -> dict:
        sets = [shingles(t, words) for t in texts]
        keys = [int(mixed(s.view(np.uint64)).sum().view(np.int64)) if len(s) else 0 for s in sets]
        return {"n": [len(s) for s in sets], "set": keys, "sketch": [s[:SKETCH] for s in sets]}

    return map_text(rows, make, "n bigint, set bigint, sketch array<bigint>").select("doc_id.*", "n", "set", "sketch")


def families(classes: DataFrame) -> DataFrame:
    """``set`` and ``family`` of every class that may have a partner."""
    each = classes.select("set", F.explode("sketch").alias("gram"))
    common = each.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    lists = each.join(common, "gram").groupBy("set").agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("s"))
    # a partner shares `need` of the sketch; of the shingles that others have, all but the last need - 1 are searched
    need = F.greatest(F.lit(1), F.floor(F.size("sketch") * 3 / 8)).cast("int")
    searched = stored(lists.join(classes, "set").withColumn("first", F.size("s") - need + 1).where("first > 0").select(
        "set", F.explode(F.slice("s.gram", 1, F.col("first"))).alias("gram")))
    hubs = searched.groupBy("gram").agg(F.min("set").alias("hub"), F.count("*").alias("held")).where("held > 1")
    met = searched.join(hubs, "gram").select("set", "hub").distinct()
    roots = components(met.select(F.col("set").alias("u"), F.col("hub").alias("v")))
    return roots.select(F.col("node").alias("set"), F.col("root").alias("family")).unionAll(
        roots.select(F.col("root").alias("set"), F.col("root").alias("family")).distinct())


def blocks(members: DataFrame, percent: int) -> DataFrame:
    """Members dealt out for comparison: ``family``, ``size`` class, ``own`` block, and the pair of blocks ``a``, ``b``.

    Linked sets are at most one size class apart, so every class is compared
    with itself and the next smaller one.
    """
    level = F.floor(F.log(F.col("n")) / F.lit(log(100 / percent))).cast("int")
    rows = members.withColumn("size", F.explode(F.array(level, level + 1)))
    held = rows.groupBy("family", "size").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("held"))
    return rows.join(held.where("held > 1"), ["family", "size"]).withColumn("own", F.pmod(F.xxhash64("set"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "set", "family", "size", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))


def tree_links(sets: list[np.ndarray], stored_in: np.ndarray, walking: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked pairs between the sets stored in the tree and those that walk down it."""
    sizes = np.array([len(s) for s in sets])
    grams, at, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(grams), np.int64)
    place[np.lexsort((grams, held))] = np.arange(len(grams))
    lone = int((held == 1).sum())  # shingles of one set only come first and match nothing
    paths = [np.sort(p) for p in np.split(place[at], np.cumsum(sizes)[:-1])]
    walkers = np.flatnonzero(walking)
    holds = np.zeros((len(grams) - lone, len(walkers)), bool)
    for k, w in enumerate(walkers):
        holds[paths[w][paths[w] >= lone] - lone, k] = True
    found_i, found_j = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    spare = int(sizes.max() * (100 - percent) / 100)
    # the tree's leaves from left to right; states of the current path are kept at its forks
    leaves = sorted(np.flatnonzero(stored_in), key=lambda i: tuple(paths[i]))
    forks = [shared_start(paths[x], paths[y]) for x, y in zip(leaves, leaves[1:])] + [0]
    states = [(0, np.arange(len(walkers)), np.zeros(len(walkers), np.int64))]
    for leaf, fork in zip(leaves, forks):
        path = paths[leaf]
        depth, alive, overlap = states[-1]
        for end in sorted({*range(depth, len(path), STRIDE), fork, len(path)}):
            if end <= depth:
                continue
            step = path[depth:end]
            step = step[step >= lone] - lone
            overlap = overlap + holds[step][:, alive].sum(0)
            fit = end - overlap <= spare
            depth, alive, overlap = end, alive[fit], overlap[fit]
            if end <= fork:
                states.append((depth, alive, overlap))
            elif not len(alive):
                break
        if depth == len(path):
            near = overlap * 100 >= (sizes[walkers[alive]] + len(path) - overlap) * percent
            found_j.append(walkers[alive[near]])
            found_i.append(np.full(near.sum(), leaf))
        while states[-1][0] > fork:
            states.pop()
    return np.concatenate(found_i), np.concatenate(found_j)


def shared_start(x: np.ndarray, y: np.ndarray) -> int:
    n = min(len(x), len(y))
    other = np.flatnonzero(x[:n] != y[:n])
    return int(other[0]) if len(other) else n


def compare(part: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Every set of a shard with the least set it is linked to in its block."""
    out = [np.zeros((0, 2), np.int64)]
    for (_, _, a, b), rows in part.groupby(["family", "size", "a", "b"]):
        if len(rows) > 1:
            ids = rows["set"].to_numpy()
            i, j = tree_links(rows["grams"].tolist(), (rows["own"] == a).to_numpy(), (rows["own"] == b).to_numpy(), percent)
            out.append(np.stack([ids, least_linked(ids, i, j)], 1))
    links = np.concatenate(out)
    return pd.DataFrame(links[links[:, 0] != links[:, 1]], columns=["u", "v"])


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of texts whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words stand between ASCII white space; only A to Z are lower-cased.  A text
    with fewer words has one shingle, all of them.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the least id reachable over links.
    Null, empty and blank texts have no shingles and link with nothing;
    repeated rows link with each other; an empty table gives an empty result.
    """
    found = stored(sketches(docs, words))
    # min over a struct keeps one text and one row of it for each class
    classes = stored(found.where("n > 0").groupBy("set", "n").agg(
        F.min(F.struct("text_key", "doc_id")).alias("text"), F.min("doc_id").alias("least")))
    one = found.join(classes.select("set", "n", "text.text_key"), ["set", "n", "text_key"], "left_semi")
    members = stored(families(one.select("set", "sketch").distinct()).join(classes, "set").select("set", "n", "family", "text"))

    wanted = members.select("set", "text.*").withColumnRenamed("doc_id", "row_id")
    texts = id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    texts = texts.join(F.broadcast(wanted) if wanted.count() <= LOOKED_UP else wanted, "text_key").where(
        F.col("doc_id").eqNullSafe(F.col("row_id"))).select(F.col("set").alias("doc_id"), "text")
    full = map_text(texts, lambda part: {"grams": [shingles(t, words) for t in part]}, "grams array<bigint>").withColumnRenamed(
        "doc_id", "set")

    dealt = stored(blocks(members, percent))
    shards = max(1, dealt.count() // SHARD)
    links = dealt.join(full, "set").withColumn("shard", F.pmod(F.xxhash64("family", "size", "a", "b"), F.lit(shards))).groupBy(
        "shard").applyInPandas(lambda part: compare(part, percent), "u bigint, v bigint")
    roots = components(links)
    named = classes.join(roots.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "n", "least", F.coalesce("root", "set").alias("root"))
    groups = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return found.join(named.join(groups, "root").select("set", "n", "component_id"), ["set", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def corpus_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies in ``documents``: four-word shingles, similarity 0.85."""
    return near_copies(documents(spark, folder), words=4, percent=85)
