"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram's presence is scaled by its naive Bayes log-count ratio (how much
more often toxic texts hold it than others), and logistic regression weighs the
scaled features.  The ratio alone is robust, the regression corrects for
n-grams that occur together (Wang and Manning, 2012).  Both classes weigh the
same, so that signs known from few toxic texts, as in rarer languages, count.
"""

from __future__ import annotations

from math import exp

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from srcprov.llm.features import gram_buckets, sigmoid
from srcprov.llm.rows import documents, id_and_text, map_text

SIZES, BITS = (4, 5, 6), 22
#: Labelled texts of each class that the classifier learns from, taken in the order of a hash of their id.
SAMPLE = 2_000
#: Of those, how many must hold an n-gram before it counts: fewer say nothing about other texts.
SUPPORT = 3
#: Passes over the sample at most, the relative change that ends them, and the most a text may pull.
PASSES, CLOSE, PULL = 30, 1e-2, 10.0


def presence(text: str, known: np.ndarray | None = None) -> np.ndarray:
    """Distinct n-gram buckets of a text, whatever its letters' case; only those marked in ``known``, if given."""
    found = gram_buckets(text.lower(), SIZES, BITS, "utf-32-le")
    found = np.sort(found if known is None else found[known[found] != 0])
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> list[tuple[str, int]]:
    """At most ``size`` texts of each class, chosen by id alone."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for c in (0, 1)]
    rows = id_and_text(docs).join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id", "text")  # training depends on the order
    return [(r.text, r.toxic) for r in rows.collect()]


def train(sample: list[tuple[str, int]]) -> tuple[np.ndarray, float]:
    """For every bucket its weight and the square of its ratio, and the intercept.

    Without examples of both classes the weights are zero and the intercept
    says how common the only class is.
    """
    table = np.zeros((2, 1 << BITS), np.float32)
    y = np.array([t for _, t in sample], np.float64)
    if len(set(y)) < 2:
        return table, 10.0 * float(np.sign(y.mean() - 0.5)) if len(y) else -10.0
    counts = np.zeros((2, 1 << BITS), np.float32)
    for t, c in sample:
        counts[int(c), presence(t)] += 1
    known = counts.sum(0) >= SUPPORT
    used = np.flatnonzero(known)
    counts, place = counts[:, used], np.cumsum(known, dtype=np.int32) - 1
    # all texts' n-grams in one array, whose memory goes back to the system at the end
    held, ends = np.empty(int(counts.sum(dtype=np.float64)), np.int32), [0]
    for t, _ in sample:
        found = place[presence(t, known)]
        ends.append(ends[-1] + len(found))
        held[ends[-2]:ends[-1]] = found
    size = [int((y == c).sum()) for c in (0, 1)]

    def ratio(clean: int, toxic: int) -> np.ndarray:
        """Log-count ratios without so many texts of each class, which hold the n-gram."""
        part = [np.log((np.maximum(counts[c] - less, 0) + 1) / (size[c] - less + 2)) for c, less in ((0, clean), (1, toxic))]
        return (part[1] - part[0]).astype(np.float32)

    # a text's own label must not show in its features
    own = [ratio(1, 0), ratio(0, 1)]
    weights, intercept, pull = np.zeros(len(used), np.float32), 0.0, np.zeros(len(y))
    most = [PULL * len(y) / (2 * n) for n in size]
    order = np.random.default_rng(0)
    for _ in range(PASSES):  # coordinate ascent of the dual: one text after the other gets its best pull
        moved = 0.0
        for i in order.permutation(len(y)):
            c, grams = int(y[i]), held[ends[i]:ends[i + 1]]
            row, sign = own[c][grams], 2 * c - 1
            row /= float(row @ row) ** 0.5 or 1.0
            margin = sign * (float(weights[grams] @ row) + intercept)
            step = best_pull(margin, pull[i], float(row @ row) + 1, most[c]) - pull[i]
            pull[i] += step
            weights[grams] += sign * step * row
            intercept += sign * step
            moved = max(moved, abs(step) / most[c])
        if moved < CLOSE:
            break
    scale = ratio(0, 0)
    table[:, used] = weights * scale, scale ** 2
    return table, intercept


def best_pull(margin: float, now: float, square: float, most: float) -> float:
    """The pull at which a text's logistic loss is as steep as the pull itself, by bisection.

    ``margin`` is the text's margin at the pull ``now``; it grows by ``square`` a unit.
    """
    low, high = 0.0, most
    for _ in range(30):
        middle = (low + high) / 2
        if middle * (1 + exp(max(-30.0, min(30.0, margin + (middle - now) * square)))) < most:
            low = middle
        else:
            high = middle
    return (low + high) / 2


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """The classifier that ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of ``docs`` teach.

    Labels that are null or have no document teach nothing; without labels
    nothing is toxic.
    """
    return train(labelled_sample(docs, labels))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is toxic.

    Only the text enters a score: equal texts have equal scores; null and
    empty ones get the intercept alone; repeated rows are scored each; an empty
    table gives an empty result.  Rows are scored where they are read, without
    a shuffle.
    """
    learnt, intercept = model
    used = np.flatnonzero(learnt[1])
    values = learnt[:, used]

    table = None

    def make(texts: list[str]) -> dict:
        nonlocal table
        if table is None:  # once per task
            table = np.zeros((2, 1 << BITS), np.float32)
            table[:, used] = values
        return {"score": [float(sigmoid(intercept + score(table, t))) for t in texts]}

    return map_text(docs, make, "score double")


def score(table: np.ndarray, text: str) -> float:
    """Sum of the weights of a text's distinct buckets, over the length of its row of ratios."""
    found = presence(text, table[1])
    weight, square = (float(row[found].sum(dtype=np.float64)) for row in table)
    return weight / (square ** 0.5 or 1.0)


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all ids that the corpus query never learns from."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``; a fifth of the labels is held out to measure it."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    docs = documents(spark, folder)
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
