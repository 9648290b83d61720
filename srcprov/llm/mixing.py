"""Mixing a corpus to target weights when membership in its domains is soft.

A classifier learnt from labelled texts gives every document a probability for
each domain.  Projected gradient descent then finds a rate for every document,
how often it should occur in the mixture, so that the expected tokens of each
domain match the targets while rates stay as close to one as possible.  A step
needs only the domains' totals, which one aggregate over narrow rows gives; a
document's rate follows from its probabilities and the totals of all steps.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from srcprov.llm.quality import profile
from srcprov.llm.rows import documents, id_and_text, map_text, stored

log = logging.getLogger(__name__)

#: Shares of tokens that the mixture of the ``documents`` table aims at, by language.
TARGETS = {"en": 0.5, "fr": 0.2, "de": 0.2, "es": 0.1}
#: Labelled texts of each domain that the classifier learns from, taken in the order of a hash of their id.
SAMPLE = 500
EPOCHS, RATE, RIDGE = 200, 20.0, 1e-4
#: The relative error of the domain totals that ends the descent, and the pull of rates towards one.
CLOSE, PULL = 1e-3, 1e-3
#: The descent also ends when this many steps together lower the error by less than a hundredth.
PATIENCE = 10


def fit_domains(docs: DataFrame, label: str, domains: list[str], size: int = SAMPLE) -> np.ndarray:
    """Weights of a softmax regression over hashed text, one column a domain, from at most ``size`` texts of each.

    ``label`` is the column of ``docs`` that names a text's domain; texts whose
    domain is null or unknown teach nothing.  Without any labelled text every
    domain is equally likely.
    """
    known = docs.where(F.col(label).isin(domains)).select("doc_id", F.col(label).alias("domain"))
    ids = None
    for d in domains:
        some = known.where(F.col("domain") == d).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        ids = some if ids is None else ids.unionAll(some)
    rows = id_and_text(docs).join(F.broadcast(ids), "doc_id").select("text", "domain").collect()
    width = len(profile(""))
    w = np.zeros((width, len(domains)), np.float32)
    if not rows:
        return w
    x = np.stack([profile(r.text) for r in rows])
    y = np.eye(len(domains), dtype=np.float32)[[domains.index(r.domain) for r in rows]]
    y /= y.sum(0).clip(1) * (y.sum(0) > 0).sum()  # every domain weighs the same
    for _ in range(EPOCHS):
        w += RATE * (x.T @ (y - softmax(x @ w) * y.sum(1, keepdims=True)) - RIDGE * w)
    return w


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def memberships(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``tokens`` (words between white space) and ``domains``, the probability of each domain."""
    def make(texts: list[str]) -> dict:
        return {"tokens": [len(t.split()) for t in texts], "domains": [softmax(profile(t) @ weights).tolist() for t in texts]}

    return map_text(docs, make, "tokens bigint, domains array<double>")


def rate(history: list[list[float]], least: float) -> Column:
    """A document's rate after the steps so far: each moves it against its domains' surplus, never below ``least``."""
    def step(r: Column, surplus: Column) -> Column:
        push = F.aggregate(F.zip_with("domains", surplus, lambda p, q: p * q), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(least), r - push - PULL * (r - 1))

    start = F.lit(float(max(1.0, least)))
    if not history:
        return start
    return F.aggregate(F.array(*[F.array(*map(F.lit, q)) for q in history]), start, step)


def fit_rates(members: DataFrame, targets: list[float], least: float = 0.0) -> list[list[float]]:
    """Surplus of each domain at every step of the descent, from which ``rate`` follows.

    The mixture is as large as it must be for no domain to shrink: its tokens
    are the largest ratio of a domain's tokens to its target share.  A step
    at most doubles a domain that has grown far.  Targets that cannot be reached
    are logged.
    """
    share = np.array(targets, float) / sum(targets)
    sums = [F.sum(F.col("rate") * F.col("tokens") * F.col("domains")[k]) for k in range(len(share))]
    history: list[list[float]] = []
    goal = held = None
    errors: list[float] = []
    while True:
        now = np.array([x or 0.0 for x in members.withColumn("rate", rate(history, least)).agg(*sums).first()])
        if goal is None:
            held = np.maximum(now, 1e-9 * max(now.sum(), 1.0))
            goal = share * (now[share > 0] / share[share > 0]).max()
        errors.append(float(np.abs(now - goal).max()))
        if errors[-1] <= CLOSE * goal.sum():
            return history
        if len(errors) > PATIENCE and min(errors[-PATIENCE:]) > 0.99 * min(errors[:-PATIENCE]):
            log.warning("target shares %s not reached, the mixture has %s", share.tolist(), (now / max(now.sum(), 1.0)).tolist())
            return history
        history.append([float(x) for x in np.clip((now - goal) / held, -np.maximum(10, now / held), 10)])


def copies(key: Column) -> Column:
    """Whole copies whose expected number is the rate; a hash of ``key`` decides on the last one."""
    even = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor("rate") + F.when(even < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("int")


def mix(docs: DataFrame, targets: dict[str, float], label: str, least: float = 0.0, rows: DataFrame | None = None) -> DataFrame:
    """Rates at which the documents give the target shares of tokens.

    Returns ``doc_id``, ``tokens``, ``domains`` (probabilities in the order of
    ``targets``), ``rate`` and ``copies``.  ``rows`` may name other rows to
    return, with ``doc_id`` and ``text`` or as :func:`~srcprov.llm.rows.whole_rows`.  Null and empty texts have no tokens
    and do not count in the totals; equal texts have equal rates; repeated rows
    count each; an empty table gives an empty result.
    """
    weights = fit_domains(docs, label, list(targets))
    members = stored(memberships(docs, weights))
    history = fit_rates(members, list(targets.values()), least)
    found = members if rows is None else memberships(rows, weights)
    return found.withColumn("rate", rate(history, least)).withColumn("copies", copies(F.col("doc_id")))


def corpus_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that bring the languages of ``documents`` to ``TARGETS``, with each document's likeliest language."""
    names = F.array(*map(F.lit, TARGETS))
    return mix(documents(spark, folder), TARGETS, "lang").select(
        "doc_id", "tokens", F.element_at(names, F.array_position("domains", F.array_max("domains")).cast("int")).alias("domain"),
        F.array_max("domains").alias("probability"), "rate", "copies")
