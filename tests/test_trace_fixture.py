"""The trace jobs on one small hand-written build log with known answers."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from srcprov.operators import trace as ops
from srcprov.plans import trace
from srcprov.session import checkpoint_dir

# Made up for the test: a build under /b whose top process clones child 101 (an
# interrupted clone), the child changes into src, reads, creates and renames
# files, and resumes an interrupted open after another process's line.
LINES = [
    'getcwd("/b", 4096) = 3',
    'openat(AT_FDCWD, "src/a.c", O_RDONLY) = 3</b/src/a.c>',
    'clone(child_stack=NULL, flags=CLONE_CHILD_CLEARTID|SIGCHLD <unfinished ...>',
    '[pid 101] chdir("src") = 0',
    '<... clone resumed>, child_tidptr=0x7f00) = 101',
    '[pid 101] openat(AT_FDCWD, "b.h", O_RDONLY) = 3</b/src/b.h>',
    '[pid 101] openat(AT_FDCWD, "out.o", O_WRONLY|O_CREAT|O_TRUNC, 0666) = 4</b/src/out.o>',
    '[pid 101] openat(AT_FDCWD, "out.o", O_RDONLY) = 5</b/src/out.o>',
    '[pid 101] rename("out.o", "final.o") = 0',
    '[pid 101] openat(AT_FDCWD, "final.o", O_RDONLY) = 3</b/src/final.o>',
    'openat(AT_FDCWD, "/b/inc", O_RDONLY|O_DIRECTORY) = 3</b/inc>',
    'openat(AT_FDCWD, "/b/inc", O_RDONLY) = 4</b/inc>',
    'openat(AT_FDCWD, "/b2/x.c", O_RDONLY) = 3</b2/x.c>',
    '[pid 101] openat(AT_FDCWD, "../lib/c.h", O_RDONLY <unfinished ...>',
    'openat(AT_FDCWD, "/b/d.h", O_RDONLY) = -1 ENOENT (No such file or directory)',
    '[pid 101] <... openat resumed>) = 6</b/lib/c.h>',
    '[pid 101] +++ exited with 0 +++',
    'openat(AT_FDCWD, "/b/./src//a.c", O_RDONLY) = 3</b/src/a.c>',
    'openat(AT_FDCWD, "/b/late.c", O_RDONLY) = 3</b/late.c>',
    'openat(AT_FDCWD, "/b/gen.c", O_WRONLY|O_CREAT|O_EXCL, 0644) = 3</b/gen.c>',
    'openat(AT_FDCWD, "/b/late.c", O_WRONLY|O_CREAT|O_TRUNC, 0644) = 3</b/late.c>',
    'openat(AT_FDCWD, "/b/gen.c", O_RDONLY) = 3</b/gen.c>',
    'openat(AT_FDCWD, "/b/src/cut.c", O_RDON',
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("trace"))
    spark.createDataFrame([(1, i + 1, line) for i, line in enumerate(LINES)],
                          "trace_id bigint, line_no bigint, line string").write.parquet(f"{path}/trace_lines.parquet")
    spark.sql("select 1L as trace_id, 'p' as project, '/b' as base_path, timestamp_ntz'2025-01-01' as recorded_at "
              "union all select 2L, 'p', '/c', timestamp_ntz'2025-01-02'").write.parquet(f"{path}/trace_runs.parquet")
    return path


def test_build_inputs(spark, folder):
    got = sorted(tuple(r) for r in trace.trace_build_inputs(spark, folder).collect())
    assert got == [(1, "/b/late.c", "late.c", 19), (1, "/b/lib/c.h", "lib/c.h", 16),
                   (1, "/b/src/a.c", "src/a.c", 2), (1, "/b/src/b.h", "src/b.h", 6)]


def test_created_files_follow_renames(spark, folder):
    got = sorted(tuple(r) for r in trace.ignored_paths(spark, folder).collect())
    assert got == [(1, "/b/gen.c", 20), (1, "/b/late.c", 21), (1, "/b/src/final.o", 9), (1, "/b/src/out.o", 7)]


def test_working_directories(spark, folder):
    cwd = {r.line_no: r.cwd for r in trace.carry_cwd(spark, folder).collect()}
    assert cwd[1] == "/b" and cwd[2] == "/b"
    assert cwd[4] == "/b"  # the child starts where its parent was at the clone
    assert cwd[6] == "/b/src" and cwd[14] == "/b/src"
    assert 17 not in cwd  # exit notices are not calls


def test_pairs_tree_and_kinds(spark, folder):
    pairs = {(r.call, r.start_line, r.end_line, r.pid, r.ret, r.resolved) for r in trace.pair_calls(spark, folder).collect()}
    assert pairs == {("clone", 3, 5, None, 101, None), ("openat", 14, 16, 101, 6, "/b/lib/c.h")}
    assert [tuple(r) for r in trace.process_tree(spark, folder).collect()] == [(1, 101, 0, 5, 1)]
    kinds = {r.line_no: (r.kind, r.in_base) for r in trace.open_kinds(spark, folder).collect()}
    assert kinds[7] == ("CREATE", True) and kinds[11] == ("DIR", True) and kinds[13] == ("OPEN", False)
    assert kinds[16] == ("OPEN", True) and 15 not in kinds and 14 not in kinds
    assert len(kinds) == 14


def test_failed_opens_and_summary(spark, folder):
    assert [tuple(r) for r in trace.failed_opens(spark, folder).collect()] == [(1, "/b/d.h", "ENOENT", 1, 15, False)]
    summary = sorted(tuple(r) for r in trace.trace_summary(spark, folder).collect())
    assert summary == [(1, 23, 2, 10, 3, 1, 4, 4), (2, 0, 0, 0, 0, 0, 0, 0)]


def test_normalized_paths_match_resolved(spark, folder):
    rows = {r.line_no: (r.normalized, r.matches_resolved) for r in trace.normalize_paths(spark, folder).collect()}
    assert rows[18] == ("/b/src/a.c", True)
    assert rows[6] == ("/b/src/b.h", True)
    assert all(ok for _, ok in rows.values())


def test_outputs_name_the_sources_they_were_made_from(spark, folder):
    got = sorted((r.output, r.source) for r in trace.output_sources(spark, folder).collect())
    top = [(o, s) for o in ("/b/gen.c", "/b/late.c") for s in ("/b/late.c", "/b/src/a.c")]
    child = [(o, s) for o in ("/b/src/final.o", "/b/src/out.o") for s in ("/b/lib/c.h", "/b/src/b.h")]
    assert got == top + child


def test_sources_pass_through_intermediate_files_of_other_processes(spark):
    # made up: 1 turns a.c into a.o, a reused id 1 and then 2 pass it on; 3 reads nothing of it
    kinds = [(1, 1, "OPEN", "/a.c"), (2, 1, "CREATE", "/a.o"), (4, 1, "OPEN", "/a.o"), (5, 1, "CREATE", "/lib.a"),
             (6, 2, "OPEN", "/lib.a"), (7, 2, "CREATE", "/prog"), (8, 3, "OPEN", "/z.c"), (9, 3, "CREATE", "/z.o")]
    frame = spark.createDataFrame([(1, *k) for k in kinds], "trace_id long, line_no long, pid_key long, kind string, path string")
    lives = spark.createDataFrame([(1, n, int(n in (4, 5))) for n in range(1, 10)], "trace_id long, line_no long, life long")
    moves = spark.createDataFrame([(1, 10, "/prog", "/bin")], "trace_id long, r long, src string, path string")
    paths = frame.select("trace_id", "path")
    made = paths.where("path like '%o' or path like '%prog' or path like '%lib.a'").unionAll(moves.select("trace_id", "path"))
    got = ops.output_sources(frame, lives, moves, paths.where("path like '%.c'"), made).collect()
    assert sorted((r.output, r.source) for r in got) == [
        ("/a.o", "/a.c"), ("/bin", "/a.c"), ("/lib.a", "/a.c"), ("/prog", "/a.c"), ("/z.o", "/z.c")]


def test_sources_of_many_outputs_are_passed_on_in_little_space(spark):
    # made up: process 1 reads 1000 files and writes 30, each of three others reads those of the one before and writes 30
    made = [(p, f"/{p}-{k}.o") for p in range(1, 5) for k in range(30)]
    opened = [(1, f"/{k}.c") for k in range(1000)] + [(p + 1, f) for p, f in made if p < 4]
    rows = [(p, "OPEN", f) for p, f in opened] + [(p, "CREATE", f) for p, f in made]
    kinds = spark.createDataFrame([(1, n, *r) for n, r in enumerate(rows)],
                                  "trace_id long, line_no long, pid_key long, kind string, path string")
    lives = kinds.select("trace_id", "line_no", F.lit(0).alias("life"))
    moves = spark.createDataFrame([], "trace_id long, r long, src string, path string")
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = sum(f.stat().st_size for f in folder.rglob("part-*"))
    got = ops.output_sources(kinds, lives, moves, kinds.where("path like '%.c'"), kinds.where("kind = 'CREATE'"))
    assert got.distinct().count() == got.count() == 1000 * len(made)
    assert sum(f.stat().st_size for f in folder.rglob("part-*")) - before < 8 * got.count()
