"""Changes that forks lack, recorded patches that move lines, repeated store ingest.  All rows are made up."""

import re

from pyspark.sql import functions as F

from srcprov.operators import diffs, history, ingest, trace, verify
from srcprov.plans import history as jobs
from srcprov.plans import verify as verify_jobs
from srcprov.sources.tables import SCHEMAS

REGISTRY = [("a", "project", "p", "main", 1, True, True, None), ("b", "project", "p", "fork", 2, True, True, None)]


def version(i, repo, revision, seq, path, text, merge=False):
    return (i, repo, "p", revision, seq, merge, path, "100644", f"blob {text}", text.encode(), None, None)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fork_lacks_changes_it_never_took(spark):
    rows = [version(1, "main", "r1", 1, "f", "one"), version(2, "fork", "r1", 1, "f", "one"),
            version(3, "main", "r2", 2, "f", "two"),  # never taken
            version(4, "main", "r3", 3, "f", "three"), version(5, "fork", "x", 9, "f", "three"),  # same blob later
            version(6, "main", "r4", 4, "f", "four"), version(7, "fork", "y", 8, "f", "4"),  # same patch
            version(8, "main", "r5", 5, "g", "new"),  # the fork never held the file
            version(9, "elsewhere", "r2", 2, "f", "two")]  # not a registered repository
    patches = [("main", f"r{i}", "g" if i == 5 else "f", f"fp{i}") for i in range(1, 6)] + [("fork", "y", "f", "fp4")]
    found = history.missing_patches(
        spark.createDataFrame(rows + rows[:3], SCHEMAS["file_versions"]),
        spark.createDataFrame(patches, "repo_url string, revision string, path string, patch_fp string"),
        spark.createDataFrame(REGISTRY, SCHEMAS["repo_registry"]))
    # versions and patches of other repositories are left out before any shuffle
    assert len(re.findall(r"\[repo_url\], \[(?:main_repo|fork)\], LeftSemi", re.sub(r"#\d+", "", plan(found)))) == 4
    assert [tuple(r) for r in found.collect()] == [("p", "fork", "main", "r2", "f")]


def test_patch_that_moves_a_line_is_recognised_both_ways(spark):
    log = ["commit r", "diff --git a/f b/f", "index 1..2 100644", "--- a/f", "+++ b/f", "@@ -1,3 +1,3 @@",
           "-moved", " kept", "+moved", "-old line", "+new line"]
    lines = spark.createDataFrame([("u", "r", i, t) for i, t in enumerate(log)], SCHEMAS["diff_lines"])
    listed = spark.createDataFrame([("u", "r", 0, "2\t2\tf")], SCHEMAS["numstat_lines"])
    patches = diffs.net_fingerprints(lines, listed)
    pairs = spark.createDataFrame([(1, "u", "q", "f"), (2, "u", "q", "f"), (3, "u", "q", "f")],
                                  "scan_file_id bigint, match_repo string, match_revision string, match_path string")
    old, new = b"moved\nkept\nold line\n", b"kept\nmoved\nnew line\n"
    scans = spark.createDataFrame([(1, new), (2, old), (3, b"other\n")], "scan_file_id bigint, content binary")
    ups = spark.createDataFrame([(1, old), (2, new), (3, old)], "scan_file_id bigint, content binary")
    delta = verify.line_delta(pairs, scans, ups)
    assert {(r.line, r.delta) for r in delta.where("scan_file_id = 1").collect()} == {("new line", 1), ("old line", -1)}
    found = {r.scan_file_id: (r.patch_found, r.direction) for r in verify.known_patches(pairs, delta, patches).collect()}
    assert found == {1: (True, 1), 2: (True, 2), 3: (False, None)}


def test_summaries_need_only_the_heads_of_segments(spark):
    log = ["commit r", "diff --git a/f b/f", "index 1..2 100644", "--- a/f", "+++ b/f", "@@ -1,3 +1,3 @@", "-diff --git a/x b/x",
           " index 7..8", "+new", "diff --git a/g b/g", "deleted file mode 100644", "index 3..0", "--- a/g", "+++ /dev/null", "-gone"]
    lines = spark.createDataFrame([("u", "r", i, t) for i, t in enumerate(log)], SCHEMAS["diff_lines"])
    heads = diffs.segment_heads(lines)
    assert [r.line_no for r in heads.orderBy("line_no").collect()] == [1, 2, 4, 5, 9, 10, 11]
    whole, short = (sorted(diffs.summarize_segments(diffs.segment_diffs(d)).collect()) for d in (lines, heads))
    assert short == whole and [r.path for r in short] == ["f", "g"]


def test_first_segment_of_a_file_gives_its_fingerprint(spark):
    def part(path, *body):
        return [f"diff --git a/{path} b/{path}", "index 1..2 100644", f"+++ b/{path}", "@@ -1 +1 @@", *body]

    logs = {"r": part("f", "-old", "+new") + part("f", "+other") + part("empty") + part("g", "+ other"),
            "once": part("f", "-o l d", "+new") + part("h", "+other")}
    lines = spark.createDataFrame([("u", r, i, t) for r, log in logs.items() for i, t in enumerate(log)], SCHEMAS["diff_lines"])
    listed = spark.createDataFrame([("u", r, i, f"1\t1\t{p}") for r in logs for i, p in enumerate(["f", "empty", "g", "h", "f"])],
                                   SCHEMAS["numstat_lines"])
    found = diffs.patch_fingerprints(lines, listed)
    rows = {(r.revision, r.path): (r.patch_fp, r.line_fp) for r in found.collect()}
    assert found.count() == len(rows) == 5
    assert rows["r", "f"] == rows["once", "f"] and rows["r", "g"] == rows["once", "h"]
    assert len(set(rows.values())) == 3 and None not in rows["r", "empty"]
    # the finished fingerprints are not dealt out once more to find each file's first segment
    assert "hashpartitioning(repo_url, revision, path" not in re.sub(r"#\d+L?", "", plan(found))


def test_ingest_after_compaction_adds_nothing(spark, tmp_path):
    folder, store = str(tmp_path / "tables"), str(tmp_path / "store")
    rows = [version(1, "main", "r1", 1, "f", "same"), version(2, "fork", "x1", 2, "f", "same"),
            version(3, "fork", "x2", 3, "g", "own")]
    tables = {"file_versions": rows, "repo_registry": REGISTRY,
              "numstat_lines": [(r[1], r[3], 0, f"1\t0\t{r[6]}") for r in rows],
              "diff_lines": [(r[1], r[3], 0, f"commit {r[3]}") for r in rows]}
    for name, data in tables.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")

    def held():
        return sorted(tuple(r) for r in spark.read.parquet(f"{store}/fingerprints").select(*ingest.KEY).collect())

    jobs.write_store(spark, folder, store)
    assert len(held()) == 3
    jobs.compact_store(spark, store, spark.createDataFrame(REGISTRY, SCHEMAS["repo_registry"]))
    left = held()
    assert left == [("fork", "x2", "g"), ("main", "r1", "f")]
    jobs.write_store(spark, folder, store)
    assert held() == left
    fanout = {r.revision: tuple(r)[1:] for r in jobs.revision_fanout(spark, folder).collect()}
    assert fanout == {"r1": (1, 1, 1), "x1": (1, 0, 0), "x2": (1, 1, 1)}


def test_lag_does_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.sql("select 'u' repo_url, timestamp_ntz'2025-03-30 00:00:00' committed_at, "
                     "timestamp_ntz'2025-03-31 06:00:01.5' ingested_at")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # summer time began that night
        assert history.ingest_lag(rows).first().max_lag_s == 30 * 3600 + 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_later_find_counts_in_a_trace_without_a_run(spark):
    lines = spark.createDataFrame([(1, 1, 'open("a.h", O_RDONLY) = -1 ENOENT (No such file or directory)'),
                                   (1, 2, 'open("/i/a.h", O_RDONLY) = 3</i/a.h>')], SCHEMAS["trace_lines"])
    events = trace.parse_trace(lines)
    assert trace.failed_opens(events, lines, trace.completed_calls(events)).first().found_later


def test_drift_by_package_ranks_means(spark, tiny):
    got = verify_jobs.drop_drift_by_package(spark, tiny).collect()
    for r in got:
        assert r.rank == 1 + sum(o.scan_id == r.scan_id and o.mean_distance > r.mean_distance for o in got)
    changed = verify_jobs.verify_drop(spark, tiny).where(F.col("verdict") == "notexact").groupBy("scan_id").count()
    most = {r.scan_id: r["count"] for r in changed.collect()}
    assert got and all(r.n_changed <= most[r.scan_id] for r in got)
