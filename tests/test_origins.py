"""Origins of builds and lines, bills of materials and missed updates, against plain loops over the same rows."""

import datetime as dt
import hashlib
import random
from collections import defaultdict

import pytest

from helpers import DATA
from srcprov.operators import materials
from srcprov.plans import history, trace, verify
from srcprov.sources.registry import trusted_pairs
from srcprov.sources.tables import SCHEMAS, Tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def sha(content):
    return hashlib.sha256(content).hexdigest()


def greedy(contents, known):
    """One package version at a time, for ``contents`` = {drop: hashes} and ``known`` = {(package, version): hashes}."""
    out = []
    for drop, held in contents.items():
        left, step = {h for h in held if any(h in k for k in known.values())}, 0
        while left:
            best = min(known, key=lambda p: (-len(known[p] & left), p))
            step += 1
            out.append((drop, step, *best, len(known[best] & left), len(known[best] & held)))
            left -= known[best]
    return sorted(out)


def test_bill_equals_choosing_one_at_a_time(spark):
    rng = random.Random(5)
    known = {(f"p{i % 7}", f"v{i}"): {f"h{rng.randrange(60)}" for _ in range(rng.randrange(1, 25))} for i in range(40)}
    contents = {d: {f"h{rng.randrange(80)}" for _ in range(40)} for d in range(12)}
    listed = [(h.upper(), *p) for p, hs in known.items() for h in hs]
    found = materials.bill_of_materials(
        spark.createDataFrame([(d, h) for d, hs in contents.items() for h in hs] * 2, "scan_id bigint, sha256 string"),
        spark.createDataFrame(listed + listed[:9], SCHEMAS["known_files"]))
    assert rows(found) == greedy(contents, known)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bill_of_stored_drops(spark, folder):
    t = Tables(spark, f"{DATA}/{folder}")
    contents, known = defaultdict(set), defaultdict(set)
    for r in t.scan_files.where("NOT is_symlink AND octet_length(content) > 0").collect():
        contents[r.scan_id].add(sha(r.content))
    for r in t.known_files.collect():
        known[r.package, r.version].add(r.sha256.lower())
    assert rows(verify.bill_of_materials(spark, t.folder)) == greedy(contents, known)


def walk_back(versions):
    """Line origins by going back version by version."""
    files = defaultdict(dict)
    for r in versions:
        if r.file_mode != "120000" and b"\0" not in r.content:
            files[r.repo_url, r.filepath][r.commit_seq, r.revision, r.file_id] = r.content
    out = []
    for name, held in files.items():
        order = sorted(held, reverse=True)
        split = [held[k].split(b"\n") for k in order]
        split = [s[:-1] if s[-1] == b"" else s for s in split]
        sets = [set(s) for s in split]
        for place, line in enumerate(split[0], 1):
            n = next((i for i, s in enumerate(sets) if line not in s), len(sets))
            out.append((*name, place, order[n - 1][1], n))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lines_of_stored_files(spark, folder):
    versions = Tables(spark, f"{DATA}/{folder}").file_versions
    assert rows(history.line_origins(spark, f"{DATA}/{folder}")) == walk_back(versions.collect())


def version(i, seq, path, content, at=None, mode="100644", repo="u"):
    return (i, repo, "p", f"r{seq}", seq, False, path, mode, "", content, at, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_builds_see_the_versions_of_their_time(spark, folder):
    t = Tables(spark, f"{DATA}/{folder}")
    runs = {r.trace_id: r for r in t.trace_runs.collect()}
    held, packages, trusted = defaultdict(list), defaultdict(set), set()
    for r in t.file_versions.where("file_mode <> '120000'").collect():
        held[r.project, r.filepath].append(r)
    pairs = {tuple(r) for r in trusted_pairs(t.trust_settings).select("package", "origin").collect()}
    good = {(r.package, r.version) for r in t.package_origins.collect() if (r.package, r.origin) in pairs}
    for r in t.known_files.collect():
        packages[r.sha256.lower()].add(r.package)
        if (r.package, r.version) in good:
            trusted.add(r.sha256.lower())
    want = []
    for r in trace.trace_build_inputs(spark, t.folder).collect():
        run = runs[r.trace_id]
        seen = [v for v in held[run.project, r.rel_path] if v.committed_at <= run.recorded_at]
        h = sha(max(seen, key=lambda v: (v.commit_seq, v.file_id)).content) if seen else None
        status = "absent" if h is None else "unknown" if h not in packages else "trusted" if h in trusted else "untrusted"
        want.append((r.trace_id, r.rel_path, h, sorted(packages[h]) if h in packages else [], status))
    found = trace.build_origins(spark, t.folder).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_updates_of_stored_drops(spark, folder):
    t = Tables(spark, f"{DATA}/{folder}")
    history_of, content_at = defaultdict(set), {}
    for r in t.file_versions.collect():
        history_of[r.repo_url, r.filepath].add((r.commit_seq, r.revision, r.content))
        content_at[r.repo_url, r.revision, r.filepath] = r.content
    stems = {r.scan_file_id: tuple(r)[1:4] for r in verify.nearest_upstream(spark, t.folder).collect()}
    stems |= {r.scan_file_id: tuple(r)[3:6] for r in verify.exact_matches(spark, t.folder).collect()}
    want = set()
    for r in t.scan_files.select("scan_file_id", "scan_id").collect():
        if r.scan_file_id in stems:
            repo, revision, path = stems[r.scan_file_id]
            last = max(s for s, _, c in history_of[repo, path] if c == content_at[repo, revision, path])
            want |= {(*r, repo, path, rev) for s, rev, _ in history_of[repo, path] if s > last}
    assert rows(verify.missing_updates(spark, t.folder)) == sorted(want)
