"""Near-duplicate embeddings: vectors of one label whose cosine reaches a threshold.

Vectors are filed in cells of the E8 lattice in several tables (see
``lattice``); those that share a cell are compared in double precision.  A pair
that shares several cells counts in the first of them only, so no list of pairs
is needed: a block of vectors returns how many links each has, and one link to
the least vector of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from srcprov.llm import lattice
from srcprov.llm.components import components, least_linked
from srcprov.llm.rows import stored

COSINE = 0.93
#: Vectors of a cell compared at once; larger cells are compared block by block.
BLOCK = 1_000
#: Rows that one task compares, cell by cell.
SHARD = 20_000


def unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide = wide / np.abs(wide).max(1, keepdims=True)  # no square overflows or vanishes
    return wide / np.sqrt((wide * wide).sum(1, keepdims=True))


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row for equal vectors of a label: ``id`` (the least), ``copies``, ``label``, ``embedding``."""
    value = F.col("embedding")
    usable = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(value, lambda x: x != 0)
    return vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))).groupBy(
        "label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))


def filed(vectors: DataFrame) -> DataFrame:
    """``id`` and the lattice ``cells`` it is filed in, table by table."""
    out = pa.schema([("id", pa.int64()), ("cells", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.to_pandas()
            part["width"] = part["embedding"].map(len)
            for width, same in part.groupby("width"):
                keys = lattice.cells(unit(np.stack(same["embedding"])), pd.util.hash_array(
                    same["label"].to_numpy()).astype(np.int64) + width)
                yield pa.RecordBatch.from_arrays([pa.array(same["id"], pa.int64()), pa.array(list(keys), out[1].type)], schema=out)

    return vectors.select("id", "label", "embedding").mapInArrow(run, "id bigint, cells array<bigint>")


def compare(part: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links among the vectors of each cell of a shard: ``id``, ``n`` (links counted here), ``root``."""
    out = []
    for (cell, a, b), rows in part.groupby(["cell", "a", "b"]):
        u = unit(np.stack(rows["embedding"]))
        left, right = (rows["block"] == a).to_numpy(), (rows["block"] == b).to_numpy()
        near = u @ u.T >= cosine
        near &= left[:, None] & right[None]
        i, j = np.nonzero(np.triu(near | near.T, 1))
        if not len(i):
            continue
        # cells are listed in one order, the same for both: only the first common one counts the pair
        keys = np.stack(rows["cells"])
        first = np.ones(len(i), bool)
        for at in range(0, len(i), 100_000):
            s = slice(at, at + 100_000)
            for t in range(0, keys.shape[1], lattice.CELLS):
                for k in range(t, t + lattice.CELLS):
                    mine = keys[i[s], k]
                    common = (keys[j[s], t:t + lattice.CELLS] == mine[:, None]).any(1)
                    first[s] &= ~(common & earlier(mine, t, cell, keys[i[s]]))
        copies, ids = rows["copies"].to_numpy(), rows["id"].to_numpy()
        n = np.bincount(i[first], copies[j[first]], len(rows)) + np.bincount(j[first], copies[i[first]], len(rows))
        out.append(pd.DataFrame({"id": ids, "n": n.astype(np.int64), "root": least_linked(ids, i, j)}))
    return pd.concat(out) if out else pd.DataFrame({"id": [], "n": [], "root": []}).astype("int64")


def earlier(key: np.ndarray, table: int, cell: int, own: np.ndarray) -> np.ndarray:
    """Whether a common cell comes before ``cell``: in an earlier table, or in the same one with a smaller key."""
    here = (own == cell).argmax(1) // lattice.CELLS * lattice.CELLS
    return (table < here) | ((table == here) & (key < cell))


def near_embeddings(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """Links and groups of near-duplicate embeddings.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns
    ``vec_id``, ``n_links`` (other vectors of the label with at least that
    cosine), ``component_id`` (least id reachable over links) and ``kept`` (the
    vector with that id).  Vectors without a label, null, zero, or with a null or
    non-finite part link with nothing, as do vectors of different lengths.
    Repeated rows count as vectors of their own.  An empty table gives an empty
    result.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    classes = stored(distinct_vectors(rows))
    lists = stored(filed(classes))
    cells = lists.select("id", F.explode("cells").alias("cell"))
    full = cells.groupBy("cell").agg(F.count("*").alias("held")).where("held > 1")
    # each block of a cell meets itself and every other block once
    shared = stored(cells.join(full, "cell").withColumn("blocks", F.ceil(F.col("held") / block)).withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "id", "cell", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))
    shards = max(1, shared.count() // SHARD)
    met = shared.join(classes.join(lists, "id"), "id").withColumn("shard", F.pmod(F.xxhash64("cell", "a", "b"), F.lit(shards)))
    links = stored(met.groupBy("shard").applyInPandas(lambda part: compare(part, cosine), "id bigint, n bigint, root bigint"))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    roots = components(links.select(F.col("id").alias("u"), F.col("root").alias("v")))
    found = classes.join(counts, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
    named = F.col("vec_id").isNotNull()
    return rows.join(found, ["label", "embedding"], "left").select(
        "vec_id", F.when(named, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"),
        F.when(named, F.coalesce("component_id", "vec_id")).alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def corpus_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
