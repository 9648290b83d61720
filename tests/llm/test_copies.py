"""Exact and near copies, repeated passages and embeddings against brute force."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from srcprov.llm import embedding_copies, exact_copies, repeated_passages, shingle_join


def grouped(ids, linked):
    """Least id that each position reaches over pairs for which ``linked`` holds."""
    root = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if root[i] != root[j] and linked(i, j):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = defaultdict(lambda: 10**9)
    for i, r in enumerate(root):
        least[r] = min(least[r], ids[i])
    return [least[r] for r in root]


def test_exact_copies_of_odd_rows(odd_docs, no_docs):
    rows = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    found = exact_copies.exact_copies(odd_docs).collect()
    size = Counter(t for _, t in rows)
    assert sorted((r.text_sha256, r.group_size) for r in found) == sorted(
        (hashlib.sha256(t.encode()).hexdigest(), size[t]) for _, t in rows)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter({hashlib.sha256(t.encode()).hexdigest(): 1 for t in size})
    assert {r.doc_id for r in found if r.kept} == {2, 4, 5, 6, 7, None}
    assert exact_copies.exact_copies(no_docs).count() == 0


def test_colliding_keys_chain_and_full_buckets_split(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "cast(id % 700 as string) text")

    def few(text):
        return F.xxhash64(text).bitwiseAND(F.lit(-1 << 56))

    index = exact_copies.build_index(docs, capacity=20, key=few)
    assert index.count() == 700 and index.agg(F.max("chain")).first()[0] > 1
    assert index.select("depth").distinct().count() > 1
    assert index.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 20
    assert exact_copies.exact_copies(docs, 20, few).where("kept").count() == 700


def test_crowded_keys_split_as_deep_as_they_need(spark):
    docs = spark.range(500).selectExpr("id doc_id", "cast(id as string) text")
    index = exact_copies.build_index(docs, capacity=10, key=lambda text: text.cast("bigint"))  # alike but for the last bits
    assert index.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 10
    assert index.agg(F.max("depth")).first()[0] > 50


def test_copies_are_found_through_the_directory(spark):
    docs = spark.range(300).selectExpr("id doc_id", "cast(id % 100 as string) text")
    slots = exact_copies.build_directory(docs, capacity=5)
    astray = slots.withColumn("bucket", F.when(F.col("slot") % 2 == 0, F.col("bucket")))
    assert exact_copies.build_index(docs, slots=slots).agg(F.sum("group_size")).first()[0] == 300
    assert exact_copies.in_buckets(exact_copies.keyed(docs, exact_copies.text_key), astray).join(
        exact_copies.build_index(docs, slots=slots), ["bucket", "key", "text_sha256"]).count() < 300


def test_near_copies_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(1)
    rows = [(r.doc_id if r.doc_id is not None else 99, r.text) for r in odd_docs.collect()]
    for family in range(12):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 20, 60, 300]))]
        for _ in range(8):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(words) // 25))):
                words[rng.randrange(len(words))] = f"n{rng.randint(0, 9999)}"
            rows.append((100 + len(rows), " ".join(words)))
    for words, percent in ((4, 85), (5, 80)):
        sets = []
        for _, t in rows:
            w = (t or "").encode().lower().split()
            sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
        want = grouped([i for i, _ in rows], lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]))
        found = shingle_join.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), words, percent).collect()
        assert sorted(map(tuple, found)) == sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, want))
    assert shingle_join.near_copies(no_docs).count() == 0


def test_tree_links_share_and_prune():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 10**9, 80)
    sets = [np.unique(np.concatenate([rng.permutation(base)[:rng.integers(60, 80)], rng.integers(0, 10**9, rng.integers(1, 12))]))
            for _ in range(60)]
    yes = np.ones(60, bool)
    i, j = shingle_join.tree_links(sets, yes, yes, 80)
    want = {(a, b) for a in range(60) for b in range(60)
            if a != b and 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))}
    assert {(a, b) for a, b in zip(i.tolist(), j.tolist()) if a != b} == want


def test_repeated_passages_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(2)
    texts = ["a" * 50, "a" * 9, "é" * 30, *("".join(rng.choice("ab") for _ in range(rng.randint(0, 60))) for _ in range(150))]
    rows = [(r.doc_id, r.text) for r in odd_docs.where("length(text) < 1000 or text is null").collect()] + list(enumerate(texts, 100))
    for length, core in ((12, 4), (20, 8)):
        data = [(t or "").encode() for _, t in rows]
        seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
        want = []
        for (i, _), d in zip(rows, data):
            gone = [False] * len(d)
            for k in range(len(d) - length + 1):
                if seen[d[k:k + length]] > 1:
                    gone[k:k + length] = [True] * length
            spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
            want.append((i, len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
        found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), length, core).collect()
        assert sorted(((*r[:4], bytes(r.kept)) for r in found), key=str) == sorted(want, key=str)
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(8, 16))
    vectors = [base[k % 8] + rng.normal(size=16) * rng.choice([0, 0.1, 0.3]) for k in range(150)]
    rows = [(k, [float(np.float32(x)) for x in v], k % 3 or None) for k, v in enumerate(vectors)]
    rows += [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, [], 1), (504, [None] * 16, 1), (505, [1.0] * 5, 2)]

    def linked(i, j):
        if i == j or i >= 150 or j >= 150 or rows[i][2] is None or rows[i][2] != rows[j][2]:
            return False
        a, b = np.array(rows[i][1]), np.array(rows[j][1])
        return a @ b / np.sqrt(a @ a * (b @ b)) >= 0.93

    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    roots = grouped([r[0] for r in rows], linked)
    want = [(r[0], sum(linked(i, j) for j in range(len(rows))), c, r[0] == c) for i, (r, c) in enumerate(zip(rows, roots))]
    for block in (1000, 7):
        assert sorted(map(tuple, embedding_copies.near_embeddings(frame, block=block).collect())) == want
    assert embedding_copies.near_embeddings(frame.limit(0)).count() == 0
