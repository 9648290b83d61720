"""Patch fingerprints, similarity candidates and top processes against plain loops."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from srcprov.functions import digest
from srcprov.operators import trace as trace_ops
from srcprov.plans import diffs, verify
from srcprov.sources.registry import repo_dim
from srcprov.sources.tables import SCHEMAS, Tables


def test_fingerprints_are_equal_exactly_when_patches_are(spark, tiny):
    bodies = defaultdict(list)
    for (repo, revision), lines in logs(spark, tiny).items():
        path = None
        for line in lines:
            if line.startswith("diff --git "):
                path = line.split(" b/")[-1]
            elif path and line[:1] in ("+", "-") and line[:4] not in ("+++ ", "--- "):
                bodies[repo, revision, path].append(re.sub(r"[ \t\n\x0b\f\r]", "", line))
    ordered, loose = set(), set()
    found = diffs.patch_fingerprints(spark, tiny).collect()
    for r in found:
        body = bodies[r.repo_url, r.revision, r.path]
        ordered.add((r.patch_fp, tuple(body)))
        loose.add((r.line_fp, tuple(sorted(body))))
    assert len(ordered) < len(found)  # forks hold the same changes
    for pairs in (ordered, loose):
        assert len(pairs) == len({fp for fp, _ in pairs}) == len({body for _, body in pairs})


def logs(spark, folder):
    out = defaultdict(list)
    for r in Tables(spark, folder).diff_lines.orderBy("repo_url", "revision", "line_no").collect():
        out[r.repo_url, r.revision].append(r.line)
    return out


def test_candidates_of_scanned_files(spark, tiny):
    t = Tables(spark, tiny)
    trusted = {r.repo_url for r in repo_dim(t.repo_registry).where("trusted").collect()}
    hashed = t.file_versions.where("file_mode <> '120000' AND octet_length(content) >= 256").withColumn(
        "sha256", F.sha2("content", 256))
    good = {r.sha256 for r in digest.content_digests(digest.distinct_contents(hashed)).where("digest IS NOT NULL").collect()}
    versions, contents = defaultdict(set), defaultdict(set)
    for r in hashed.drop("content").collect():
        if r.repo_url in trusted and r.sha256 in good:
            name = r.filepath.rsplit("/", 1)[-1]
            versions[name].add((r.repo_url, r.revision, r.filepath))
            contents[name].add(r.sha256)
    want = set()
    for r in t.scan_files.where("NOT is_symlink AND octet_length(content) >= 256").collect():
        name = r.path.rsplit("/", 1)[-1]
        want.add((r.scan_file_id, name, len(versions[name]), len(contents[name])))
    assert any(n for *_, n in want)
    assert {tuple(r) for r in verify.near_candidates(spark, tiny).collect()} == want


def test_top_process_shows_its_pid_when_it_resumes(spark):
    # a made-up build: 10 starts 11, which works first; later 10 itself is printed with a prefix
    lines = ["execve(\"/bin/sh\", [\"sh\"], 0x1) = 0", "clone(child_stack=NULL, flags=SIGCHLD <unfinished ...>",
             "[pid 11] open(\"/s/a.c\", O_RDONLY <unfinished ...>", "[pid 10] <... clone resumed>) = 11",
             "[pid 11] <... open resumed>) = 3</s/a.c>"]
    table = spark.createDataFrame([(1, n, t) for n, t in enumerate(lines, 1)] + [(2, 1, lines[0])], SCHEMAS["trace_lines"])
    events = trace_ops.parse_trace(table)
    found = trace_ops.top_pid(table, events, trace_ops.process_tree(events))
    assert {tuple(r) for r in found.collect()} == {(1, 10, 4), (2, None, None)}
