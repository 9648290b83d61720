"""All-pairs distances, near-copy components and compaction on small hand-built inputs."""

import hashlib
import itertools
import random

from pyspark.sql import functions as F
from srcprov.operators import history as ops
from srcprov.operators import ingest


def _text(rng, n):
    words = ["int", "return", "static", "void", "if", "else", "for", "while", "struct", "char", "0", "1", "x", "y"]
    out = []
    while sum(len(w) + 1 for w in out) < n:
        out.append(rng.choice(words))
    return " ".join(out).encode()[:n]


def _fp_rows():
    """Fingerprint rows of one key held by several repos (made up for the test).

    Repos: r1 priority 1, r2 priority 2, r3 priority null, u unregistered.
    """
    key = ("p", "s1", "Makefile")
    rows = [
        ("r2", "v1", "normal"), ("r2", "v2", "normal"), ("r1", "v3", "normal"),
        ("r1", "m1", "merge"), ("r3", "m2", "merge"), ("u", "v4", "normal"), ("u", "m3", "merge"),
        # a key held only by merge rows of r2 and r3: r2 wins
        ("r2", "m4", "merge"), ("r3", "m5", "merge"),
        # a key inside one repo only: untouched
        ("r3", "v6", "normal"), ("r3", "v7", "normal"),
    ]
    out = []
    for i, (repo, rev, kind) in enumerate(rows):
        sha = "s1" if i < 7 else ("s2" if i < 9 else "s3")
        out.append((repo, rev, key[2], "Makefile", key[0], sha, None, kind, "b"))
    return out


def _repos(spark):
    return spark.createDataFrame(
        [("r1", 1, True), ("r2", 2, True), ("r3", None, True)],
        "repo_url string, priority int, registered boolean")


def test_compaction_rules_and_idempotence(spark):
    fp = spark.createDataFrame(_fp_rows(), "repo_url string, revision string, filepath string, filename string, "
                                           "project string, sha256 string, digest string, revision_type string, "
                                           "blob_id string")
    repos = _repos(spark)
    once = ingest.compact_history(fp, repos)
    kept = {(r.repo_url, r.revision) for r in once.collect()}
    # s1: best non-merge repo r1; r2's non-merge rows go; r1's merge row goes (r1 holds a non-merge row);
    # r3's merge row goes (registered, not best); unregistered u keeps all.
    # s2: merge rows only, r2 (priority 2) beats r3 (null).  s3: one repo, untouched.
    assert kept == {("r1", "v3"), ("u", "v4"), ("u", "m3"), ("r2", "m4"), ("r3", "v6"), ("r3", "v7")}
    twice = {(r.repo_url, r.revision) for r in ingest.compact_history(once, repos).collect()}
    assert twice == kept
    best = {r.sha256: (r.nonmerge_best, r.best) for r in ingest.best_repo(fp, repos).collect()}
    assert best == {"s1": ("r1", "r1"), "s2": (None, "r2")}


def test_tombstones_skip_empty_revisions(spark):
    fp = spark.createDataFrame(_fp_rows(), "repo_url string, revision string, filepath string, filename string, "
                                           "project string, sha256 string, digest string, revision_type string, "
                                           "blob_id string")
    repos = _repos(spark)
    status = spark.createDataFrame([("r2", "v2", "empty")], "repo_url string, revision string, status string")
    dead = {(r.repo_url, r.revision) for r in ingest.tombstones(fp, ingest.compact_history(fp, repos), status).collect()}
    assert dead == {("r2", "v1"), ("r1", "m1"), ("r3", "m2"), ("r3", "m5")}


def test_merge_rows_stay_only_where_they_came_first(spark):
    rows = [(1, "p", "a", "f", False, 1), (2, "p", "a", "f", False, 2), (3, "p", "a", "f", True, 0),  # a merge of known content
            (4, "p", "b", "f", True, 5), (5, "p", "b", "f", True, 6), (6, "p", "b", "f", True, 5),  # the first of them came twice
            (7, "p", "c", "f", None, 1), (8, "p", "c", "f", False, 1), (9, None, "d", "f", False, 1)]
    dealt = spark.createDataFrame([(*r, "r", "u") for r in rows], "file_id bigint, project string, sha256 string, filepath string, "
                                  "is_merge boolean, commit_seq bigint, revision string, repo_url string").repartition(3, "revision")
    kept = ingest.first_seen(dealt)
    # the rows are not worked out again for each use
    assert "REPARTITION_BY_NUM" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.file_id for r in kept.collect()) == [1, 2, 4, 6, 7, 8]


def test_merge_duplicates_name_first_row(spark):
    rows = spark.createDataFrame([
        (1, "p", "r1", "a", 1, False, "x.c", "h1"),
        (2, "p", "r1", "m", 5, True, "x.c", "h1"),
        (3, "p", "r2", "n", 3, True, "x.c", "h1"),
        (4, "p", "r1", "q", 7, True, "y.c", "h2"),
    ], "file_id long, project string, repo_url string, revision string, commit_seq long, is_merge boolean, "
       "filepath string, sha256 string")
    got = {tuple(r) for r in ops.merge_duplicates(rows).collect()}
    # non-merge rows come first in order, so both merge rows of x.c are duplicates of file 1
    assert got == {(2, "p", "x.c", "r1", "a"), (3, "p", "x.c", "r1", "a")}


def test_lower_median_is_exact(spark):
    from srcprov.functions.quantile import lower_median
    rng = random.Random(2)
    data = [("g1", rng.randrange(-10**7, 10**7)) for _ in range(501)] + [("g2", v) for v in (5, 1, 3, 3)]
    df = spark.createDataFrame(data, "k string, v long")
    got = {r.k: r.v for r in lower_median(df, ["k"], "v", bucket_width=1000).collect()}
    for k in ("g1", "g2"):
        vals = sorted(v for kk, v in data if kk == k)
        assert got[k] == vals[(len(vals) + 1) // 2 - 1]


def test_blob_id_matches_git(spark):
    from srcprov.functions.hashing import git_blob_id
    data = [b"", b"hello\n", bytes(range(256))]
    df = spark.createDataFrame([(d,) for d in data], "content binary")
    got = [r.b for r in df.select(git_blob_id(F.col("content")).alias("b")).collect()]
    assert got == [hashlib.sha1(b"blob %d\0" % len(d) + d).hexdigest() for d in data]


def test_long_chain_of_near_copies_is_one_group(spark):
    rng = random.Random(21)
    ids = [f"{i:03d}" for i in range(60)]
    rng.shuffle(ids)  # a chain whose ids are in no particular order
    nodes = spark.createDataFrame([("p", "f.c", s, None) for s in ids] + [("p", "f.c", "zzz", None)],
                                  "project string, filename string, sha256 string, digest string")
    dist = spark.createDataFrame([("p", "f.c", min(a, b), max(a, b), 5) for a, b in zip(ids, ids[1:])],
                                 "project string, filename string, sha_a string, sha_b string, distance int")
    got = {r.sha256: (r.group_id, r.group_size) for r in ops.near_duplicate_groups(nodes, dist).collect()}
    assert got.pop("zzz") == ("zzz", 1)
    assert set(got.values()) == {("000", 60)}
