"""Files on a mount that every executor shares: found and read by many tasks.

Spark's own file sources skip names that start with '.' or '_', which source
trees are full of, so folders are listed and files read here.  Names are handled
as bytes, whatever the machine's language settings.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from srcprov.session import materialize

#: Entries that a task lists before it hands its open folders back, to be shared out again.
LISTED = 20_000
#: Bytes and files that a task reads, and bytes read at a time.
TASK_BYTES, TASK_FILES, BLOCK = 1 << 27, 5_000, 1 << 22


def local_path(path: str) -> bytes:
    """A path as the operating system takes it; only paths without a scheme or with ``file:`` name such a file."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    elif "://" in path:
        raise ValueError(f"not on a shared mount: {path}")
    return path.encode()


def shown(name: bytes) -> str:
    """A name as text; bytes that are not UTF-8 are written as \\xNN."""
    return name.decode("utf-8", "backslashreplace")


def list_files(folders: DataFrame, budget: int = LISTED) -> DataFrame:
    """Every regular file below each ``folder``.

    ``folders`` has a path in ``folder`` and any columns beside it, which each of its files
    repeats.  Adds ``path`` (relative, parts separated by '/'), ``name`` (the
    same as bytes) and ``size``.  Links are neither listed nor followed.  A
    folder of any size or depth is shared out among tasks in few rounds: a task
    that has listed ``budget`` entries returns the folders it has not opened yet.
    """
    schema = StructType([*folders.schema, *StructType.fromDDL("path string, name binary, size bigint, open boolean")])
    beside = folders.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = budget
        for batch in batches:
            root, start = (batch.column(c).to_pylist() for c in ("folder", "name"))
            for i in range(batch.num_rows):
                todo, files = [start[i]], []
                while todo and left > 0:
                    below = todo.pop()
                    with os.scandir(os.path.join(local_path(root[i]), below)) as entries:
                        for entry in entries:
                            left -= 1
                            name = os.path.join(below, entry.name)
                            if entry.is_dir(follow_symlinks=False):
                                todo.append(name)
                            elif entry.is_file(follow_symlinks=False):
                                files.append((name, entry.stat(follow_symlinks=False).st_size))
                found = [*((n, s, False) for n, s in files), *((n, None, True) for n in todo)]
                names, sizes, opened = zip(*found) if found else ((), (), ())
                same = batch.slice(i, 1).select(beside).take(pa.array([0] * len(found), pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*same.columns, pa.array(map(shown, names), pa.string()), pa.array(names, pa.binary()),
                     pa.array(sizes, pa.int64()), pa.array(opened, pa.bool_())], [*beside, "path", "name", "size", "open"])

    found, todo = [], folders.withColumn("name", F.lit(b""))
    while waiting := todo.count():
        # a task gets few folders at first, and few files' worth of them later
        step = materialize(todo.repartition(min(waiting, 10_000)).mapInArrow(run, schema))
        found.append(step.where("not open").drop("open"))
        todo = step.where("open").select(*beside, "name")
    if not found:
        return folders.sparkSession.createDataFrame([], schema).drop("open")
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def spread(files: DataFrame, size: str = "size") -> DataFrame:
    """Deal rows that stand for files out to tasks by how much there is to read."""
    n, total = files.agg(F.count("*"), F.sum(size)).first()
    # an explicit number is kept by adaptive execution, which would see only a few short rows
    return files.repartition(max(1, min(n, (total or 0) // TASK_BYTES + n // TASK_FILES + 8)))


def read_tree(folders: DataFrame, content: bool = False) -> DataFrame:
    """One row per regular file below each ``folder``, with ``path``, ``size`` and ``sha256``.

    With ``content`` the bytes come too, as comparing and verifying sources needs
    them; without it a file of any size is hashed piece by piece.  See
    ``list_files`` for the columns of ``folders`` and for links and odd names.
    """
    files = materialize(list_files(folders))
    beside = folders.columns
    more = ", content binary" if content else ""
    schema = StructType([*folders.schema, *StructType.fromDDL(f"path string, size bigint, sha256 string{more}")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            root, names = (batch.column(c).to_pylist() for c in ("folder", "name"))
            first, held, rows = 0, 0, []
            for i in range(batch.num_rows):
                size, digest, parts = 0, sha256(), []
                with open(os.path.join(local_path(root[i]), names[i]), "rb") as f:
                    while block := f.read(BLOCK):
                        size += len(block)
                        digest.update(block)
                        if content:
                            parts.append(block)
                rows.append((size, digest.hexdigest(), b"".join(parts)))
                held += size if content else 0
                if held > BLOCK or i + 1 == batch.num_rows:
                    sizes, digests, contents = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(first, len(rows)).select([*beside, "path"]).columns, pa.array(sizes, pa.int64()),
                         pa.array(digests), *([pa.array(contents, pa.binary())] if content else [])], schema.names)
                    first, held, rows = i + 1, 0, []

    return spread(files).mapInArrow(run, schema)
