"""Readers of source trees and raw logs against plain Python reading."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from srcprov.sources import files, logs

#: Names made up for the test: hidden ones, blanks and signs that paths of tables give a meaning to, not UTF-8.
NAMES = [b".hidden", b"_start", b"a b", b"100%", b"%20", b"k=v", b"#1", b"x:y", b"*", b"\xc3\xa9t\xc3\xa9.c", b"back\\slash", b"latin\xe9",
         b"new\nline", b"x._COPYING_", b"'q\"", b"{a,b}[c]?", b"-", b"~", b"n" * 255]


@pytest.fixture
def tree(tmp_path):
    rng, want = random.Random(1), {}
    root = os.fsencode(tmp_path / "tree of files")
    for k in range(400):
        below = [rng.choice(NAMES[:-1]) + b".d" for _ in range(rng.choice([0, 1, 2, 5]))]
        path = b"/".join([*below, rng.choice(NAMES)])
        os.makedirs(os.path.join(root, *below), exist_ok=True)
        want[path] = os.urandom(rng.choice([0, 1, 300]))
        with open(os.path.join(root, path), "wb") as f:
            f.write(want[path])
    deep = b"/".join([b"d"] * 300)
    os.makedirs(os.path.join(root, deep, b"empty folder"))
    os.symlink(root, os.path.join(root, b"link to folder"))
    os.symlink(b"-", os.path.join(root, b"link to file"))
    with open(os.path.join(root, deep, b"end"), "wb") as f:
        f.write(b"end")
    return os.fsdecode(root), want | {deep + b"/end": b"end"}


@pytest.mark.parametrize("budget", [20_000, 40])
def test_every_file_of_a_tree_is_found(spark, tree, budget):
    root, want = tree
    folders = spark.createDataFrame([(1, root), (2, f"file:{root}")], "size_of_drop int, folder string")
    found = files.list_files(folders, budget).collect()
    assert sorted((r.size_of_drop, bytes(r.name), r.size) for r in found) == sorted((k, n, len(d)) for n, d in want.items() for k in (1, 2))


def test_tree_rows_hold_size_hash_and_content(spark, tree):
    root, want = tree
    folders = spark.createDataFrame([("x", root)], "tag string, folder string")
    rows = sorted((files.shown(n), len(d), hashlib.sha256(d).hexdigest(), d) for n, d in want.items())
    assert sorted((r.path, r.size, r.sha256, bytes(r.content)) for r in files.read_tree(folders, content=True).collect()) == rows
    assert sorted((r.path, r.size, r.sha256) for r in files.read_tree(folders).collect()) == [r[:3] for r in rows]
    assert files.read_tree(folders.limit(0)).count() == 0


def test_only_shared_mounts_are_read():
    assert files.local_path("file:///a/é") == files.local_path("file:/a/é") == "/a/é".encode()
    with pytest.raises(ValueError, match="shared mount"):
        files.local_path("hdfs://host/a")


@pytest.mark.parametrize("block", [1, 3, 1 << 22])
def test_ranges_share_out_every_line_once(tmp_path, monkeypatch, block):
    monkeypatch.setattr(logs, "BLOCK", block)
    rng = random.Random(block)
    for text in (b"", b"\n", b"\n\n\n", b"no end", b"one\n", b"a\r\nb\tc\n\nlast", bytes(rng.choice(b"ab\n") for _ in range(200)), b"x" * 60 + b"\n\n"):
        path = os.fsencode(tmp_path / "log")
        with open(path, "wb") as f:
            f.write(text)
        for split in (1, 2, 7, 50, 1000):
            for closed in (True, False):
                got = b"".join(b for at in range(0, len(text), split)
                               for b in logs.whole_lines(path, at, min(len(text), at + split), closed))
                whole = text[:text.rfind(b"\n") + 1]
                assert got == (text + b"\n" if closed and len(whole) < len(text) else whole)


REVISIONS = [hashlib.sha1(bytes([k])).hexdigest() for k in range(40)]


@pytest.mark.parametrize("split", [17, 400, 1 << 27])
def test_revision_lines_do_not_depend_on_the_split(spark, tmp_path, split):
    """Two invented logs; lines look like head lines, hold carriage returns and signs outside ASCII, or are empty."""
    rng, want, paths = random.Random(9), {"patch": [], "changes": []}, []
    bodies = ["", "+é\r", "    commit " + "a" * 40, "commit " + "b" * 39, "commit " + "A" * 40, "1\t2\tpath", "-\t-\tx y", "\x85 \x0c"]
    for kind, counted in (("patch", True), ("changes", False)):
        text = ["before the first head line"]
        for revision in REVISIONS:
            head = f"commit {revision}" if counted else f"{revision} a subject\r"
            body = [rng.choice(bodies) for _ in range(rng.choice([0, 1, 30]))]
            text += [head, *body]
            want[kind] += [(kind, revision, k, line) for k, line in enumerate([head, *body] if counted else body)]
        (tmp_path / kind).write_bytes("\n".join(text).encode() + (b"\n" if counted else b""))
        paths.append((kind, str(tmp_path / kind)))
    found = spark.createDataFrame(paths, "log string, file string")
    assert sorted(map(tuple, logs.read_patch_logs(found.where("log = 'patch'"), split).collect())) == sorted(want["patch"])
    assert sorted(map(tuple, logs.read_change_logs(found.where("log = 'changes'"), split).collect())) == sorted(want["changes"])


def test_appended_trace_lines_are_numbered_on(spark, tmp_path):
    store, grown = str(tmp_path / "store"), {1: b"", 2: b"", 3: b""}
    parts = [{1: b"openat(AT_FDCWD\n\n\nopen(", 2: b"cut off"}, {1: b"\"x\")\n", 3: b"\x01\r tab\t\n" * 50}, {}, {2: b" line\n", 1: b"end"}]
    for k, part in enumerate(parts):
        for trace, more in part.items():
            grown[trace] += more
        for trace, text in grown.items():
            (tmp_path / f"{trace}.log").write_bytes(text)
        found = spark.createDataFrame([(t, str(tmp_path / f"{t}.log")) for t in grown], "trace_id bigint, file string")
        logs.append_trace_logs(found, store, closed=k == 3, split=[5, 64, 9, 1 << 20][k])
        want = [(t, i, line.decode()) for t, text in grown.items()
                for i, line in enumerate((text if k == 3 else text[:text.rfind(b"\n") + 1]).removesuffix(b"\n").split(b"\n"), 1)
                if text and (k == 3 or b"\n" in text)]
        assert sorted(map(tuple, logs.read_trace_store(spark, store).collect())) == sorted(want)
    # lines of a run that failed before it wrote its positions don't count
    logs.read_trace_store(spark, store).write.parquet(f"{store}/lines/run=failed")
    assert logs.read_trace_store(spark, store).count() == len(want)


def test_only_new_bytes_of_a_log_are_read(spark, tmp_path):
    path, store = tmp_path / "t.log", str(tmp_path / "store")
    found = spark.createDataFrame([(1, str(path))], "trace_id bigint, file string")
    path.write_text("one\ntwo\n")
    logs.append_trace_logs(found, store)
    path.write_text("ONE\nTWO\nthree\n")
    logs.append_trace_logs(found, store)
    assert [r.line for r in logs.read_trace_store(spark, store).orderBy(F.col("line_no")).collect()] == ["one", "two", "three"]
    assert re.fullmatch(logs.CHANGES_HEAD, REVISIONS[0])
