"""Expected quality grades from an ordinal regression on graded ratings.

A cumulative-link model: one set of weights over hashed text gives every text a
place on a line, and ordered thresholds cut the line into grades, so
P(grade >= k) = sigmoid(place - threshold_k).  The weights are shared by all
grades, which ratings of neighbouring grades support together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from srcprov.llm.features import gram_buckets, sigmoid
from srcprov.llm.rows import documents, id_and_text, map_text
from srcprov.llm.toxicity import held_out

SIZES, BITS = (1, 2, 3), 12
#: Rated texts of each grade that the model learns from, taken in the order of a hash of their id.
SAMPLE = 1_000
STEPS, RIDGE, GAP = 300, 1e-5, 1e-3
#: After the hashed n-grams: words equal to the word before, words seen before, and a constant.
EXTRA = 3


def profile(text: str) -> np.ndarray:
    """Square roots of the shares of a text's n-gram buckets, and how repetitive its words are."""
    out = np.zeros((1 << BITS) + EXTRA, np.float32)
    found = gram_buckets(text, SIZES, BITS)
    if len(found):
        out[:1 << BITS] = np.sqrt(np.bincount(found, minlength=1 << BITS) / len(found))
    words = text.split()
    if words:
        out[-3] = sum(map(str.__eq__, words, words[1:])) / len(words)
        out[-2] = 1 - len(set(words)) / len(words)
    out[-1] = 1
    return out


def rated_sample(docs: DataFrame, ratings: DataFrame, grades: int, size: int = SAMPLE) -> list[tuple[str, int]]:
    """At most ``size`` texts of each grade, chosen by id alone."""
    known = ratings.where(F.col("grade").between(0, grades - 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("grade").cast("int").alias("grade")).distinct()
    picked = [known.where(F.col("grade") == g).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for g in range(grades)]
    ids = picked[0]
    for more in picked[1:]:
        ids = ids.unionAll(more)
    return [(r.text, r.grade) for r in id_and_text(docs).join(F.broadcast(ids), "doc_id").select("text", "grade").collect()]


def train(sample: list[tuple[str, int]], grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and the ``grades - 1`` ordered thresholds, by gradient ascent of the likelihood."""
    w, cuts = np.zeros((1 << BITS) + EXTRA), np.linspace(-1, 1, grades - 1)
    if not sample:
        return w, cuts
    y = np.array([g for _, g in sample])
    x = np.stack([profile(text) for text, _ in sample])
    square_w, square_c = np.full_like(w, 1e-8), np.full_like(cuts, 1e-8)
    for _ in range(STEPS):  # steps adapted to each weight (Adagrad)
        place = (x @ w.astype(np.float32)).astype(float)
        below = np.hstack([np.zeros((len(y), 1)), sigmoid(cuts - place[:, None]), np.ones((len(y), 1))])
        low, high = below[np.arange(len(y)), y], below[np.arange(len(y)), y + 1]
        step_w = (high + low - 1).astype(np.float32) @ x / len(y) - RIDGE * w
        chance = np.maximum(high - low, 1e-9)
        up = np.bincount(y, high * (1 - high) / chance, grades)[:-1]
        down = np.bincount(y, low * (1 - low) / chance, grades)[1:]
        step_c = (up - down) / len(y)
        square_w += step_w ** 2
        square_c += step_c ** 2
        w += 0.3 * step_w / np.sqrt(square_w)
        cuts = np.maximum.accumulate(cuts + 0.1 * step_c / np.sqrt(square_c) - GAP * np.arange(grades - 1)) + GAP * np.arange(grades - 1)
    return w, cuts


def grade_texts(docs: DataFrame, ratings: DataFrame, grades: int = 3) -> DataFrame:
    """Expected grade of each whole text, learnt from ``ratings`` (``doc_id``, ``grade`` from 0).

    Returns ``doc_id``, ``expected_grade`` and ``tail``: for each grade from 1,
    the probability of that grade or a better one; it never rises with the
    grade.  Null and empty texts get the grade of a text without n-grams.
    Ratings that are null, out of range or without a document teach nothing.
    Rows are graded where they are read, without a shuffle.
    """
    weights, cuts = train(rated_sample(docs, ratings, grades), grades)
    weights = weights.astype(np.float32)

    def make(texts: list[str]) -> dict:
        tails = [sigmoid(float(profile(t) @ weights) - cuts) for t in texts]
        return {"expected_grade": [float(t.sum()) for t in tails], "tail": [t.tolist() for t in tails]}

    return map_text(docs, make, "expected_grade double, tail array<double>")


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of ``documents``, and whether to keep it.

    Ratings have three grades: 0 for poor texts, 1 for good but toxic ones, 2
    for good ones.  A document is kept when grade 1 or better is likelier than
    not.  A fifth of the ratings is held out to measure the model.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    ratings = labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(
        F.col("quality") == 1, 2).alias("grade"))
    return grade_texts(documents(spark, folder), ratings).select(
        "doc_id", held_out().alias("held_out"), "expected_grade", F.col("tail")[0].alias("score"),
        F.col("tail")[1].alias("score_best"), (F.col("tail")[0] >= 0.5).alias("kept"))
