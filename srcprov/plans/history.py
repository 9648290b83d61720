"""Ingest job and history analytics over file versions, change lists and the registry."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from srcprov.operators import diffs as diff_ops
from srcprov.operators import history as ops
from srcprov.operators import ingest, origins
from srcprov.sources.registry import load_repos as load_registry
from srcprov.sources.registry import repo_dim
from srcprov.session import materialize
from srcprov.sources.tables import Tables, read_if_there


def _fp(t: Tables, with_digest: bool = False) -> DataFrame:
    return ingest.fingerprints(t.file_versions, t.numstat_lines, repo_dim(t.repo_registry, strict=True), with_digest)


def _status(t: Tables) -> DataFrame:
    segments = diff_ops.segment_diffs(diff_ops.segment_heads(t.diff_lines))
    kept = diff_ops.interesting_patches(diff_ops.summarize_segments(segments), t.numstat_lines)
    return diff_ops.revision_status(t.diff_lines, kept)


def load_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Registry project sections with defaults."""
    return load_registry(Tables(spark, folder).repo_registry)


def ingest_history(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint table: one row per kept file version."""
    return _fp(Tables(spark, folder), with_digest=True)


def seen_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions already ingested per repository."""
    t = Tables(spark, folder)
    return ingest.seen_revisions(_fp(t), _status(t))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """History keys repeated inside a project."""
    return ingest.duplicate_keys(_fp(Tables(spark, folder)))


def best_repo(spark: SparkSession, folder: str) -> DataFrame:
    """The repository whose copy of each repeated key is kept."""
    t = Tables(spark, folder)
    return ingest.best_repo(_fp(t), repo_dim(t.repo_registry))


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint rows surviving cross-repository compaction."""
    t = Tables(spark, folder)
    return ingest.compact_history(_fp(t), repo_dim(t.repo_registry)).select(
        "repo_url", "revision", "filepath", "project", "sha256", "revision_type")


def tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions emptied by compaction that are not empty revisions."""
    t = Tables(spark, folder)
    fp = _fp(t)
    return ingest.tombstones(fp, ingest.compact_history(fp, repo_dim(t.repo_registry)), _status(t))


def revision_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories that hold each revision, and those whose copy survives compaction."""
    return ops.revision_fanout(Tables(spark, folder).file_versions, compact_history(spark, folder))


def line_origins(spark: SparkSession, folder: str) -> DataFrame:
    """The revision that brought in each line of every file's newest version."""
    return origins.line_origins(Tables(spark, folder).file_versions)


def missing_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of each project's main repository that its forks lack."""
    t = Tables(spark, folder)
    return ops.missing_patches(t.file_versions, diff_ops.patch_fingerprints(t.diff_lines, t.numstat_lines), t.repo_registry)


def new_revisions_against(spark: SparkSession, folder: str, store: DataFrame) -> DataFrame:
    """Revisions of the folder's history still to fingerprint, given what ``store`` holds."""
    t = Tables(spark, folder)
    cand = t.file_versions.select("repo_url", "revision", "project")
    return ingest.new_revisions(cand, store, repo_dim(t.repo_registry))


def _rows(spark: SparkSession, folder: str, stored: bool = False) -> DataFrame:
    """Narrow version rows; ``stored`` writes them once for jobs that read them in several branches,
    so the content column is scanned and hashed once."""
    rows = ingest.versions(Tables(spark, folder).file_versions)
    return materialize(rows) if stored else rows


def content_hash(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 and size of every stored file."""
    t = Tables(spark, folder)
    return ops.content_hash(t.file_versions, t.scan_files, t.snapshot_files)


def similarity_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every distinct content."""
    t = Tables(spark, folder)
    return ops.similarity_digest(t.file_versions, t.scan_files, t.snapshot_files)


def path_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Directory and base name of stored paths."""
    return ops.path_parts(Tables(spark, folder).file_versions)


def first_introduction(spark: SparkSession, folder: str) -> DataFrame:
    """First entry and spread of every content of a project."""
    return ops.first_introduction(_rows(spark, folder))


def repo_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Shared contents of repository pairs."""
    return ops.repo_overlap(_rows(spark, folder, stored=True))


def monthly_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revisions, versions and new contents per project."""
    return ops.monthly_churn(_rows(spark, folder, stored=True))


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Landing delay per repository."""
    return ops.ingest_lag(_rows(spark, folder))


def unregistered_repos(spark: SparkSession, folder: str) -> DataFrame:
    """History repositories missing from the registry or disabled."""
    t = Tables(spark, folder)
    return ops.unregistered_repos(_rows(spark, folder), t.repo_registry)


def cross_project_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Contents shared between projects."""
    return ops.cross_project_copies(_rows(spark, folder))


def hot_filenames(spark: SparkSession, folder: str) -> DataFrame:
    """Most shared file names per project."""
    return ops.hot_filenames(_rows(spark, folder))


def merge_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge rows re-carrying earlier contents."""
    return ops.merge_duplicates(_rows(spark, folder, stored=True))


def blob_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Blob id check of every file version."""
    t = Tables(spark, folder)
    segments = diff_ops.segment_diffs(diff_ops.segment_heads(t.diff_lines))
    return ops.blob_consistency(t.file_versions, diff_ops.summarize_segments(segments))


def quarantine_bad_blobs(spark: SparkSession, folder: str, out: str) -> None:
    """Store, whole, the file version rows whose blob id does not match their content.

    They are kept out of trust decisions until their source re-delivers them;
    the quarantine table holds the rows with the recomputed blob id.
    """
    t = Tables(spark, folder)
    check = blob_consistency(spark, folder).where(~F.col("blob_ok")).select("file_id", "computed_blob")
    # unpartitioned: the table is small, and stays readable when nothing is quarantined
    t.file_versions.dropDuplicates(["file_id"]).join(check, "file_id").write.mode("overwrite").parquet(out)


def same_name_distances(spark: SparkSession, folder: str) -> DataFrame:
    """All-pairs distances of same-named contents per project."""
    contents = materialize(ops.name_contents(Tables(spark, folder).file_versions))
    return ops.same_name_distances(contents)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Families of near copies per project and file name."""
    contents = materialize(ops.name_contents(Tables(spark, folder).file_versions))
    return ops.near_duplicate_groups(contents, ops.same_name_distances(contents, limit=ops.NEAR_COPY))


# ---- stored outputs -------------------------------------------------------

def _append_new(df: DataFrame, path: str, key: list[str], partition: list[str] | None = None) -> None:
    """Append rows whose key the table at ``path`` does not hold yet (idempotent re-runs)."""
    have = read_if_there(df.sparkSession, path)
    fresh = df if have is None else df.join(have.select(*key), key, "left_anti")
    w = fresh.write.mode("append")
    if partition:
        w = w.partitionBy(*partition)
    w.parquet(path)


def write_store(spark: SparkSession, folder: str, store: str) -> None:
    """Ingest into the store: fingerprints (by project), revision status, patches.

    Re-running over the same input adds no rows, also after a compaction: what
    that removed is listed in the store and stays out.
    """
    t = Tables(spark, folder)
    fp = _fp(t, with_digest=True)
    removed = read_if_there(spark, f"{store}/removed")
    if removed is not None:
        fp = fp.join(removed, ingest.KEY, "left_anti")
    _append_new(fp, f"{store}/fingerprints", ingest.KEY, ["project"])
    status = _status(t).where(F.col("status").isin("empty", "deleted"))
    _append_new(status, f"{store}/revision_status", ["repo_url", "revision"])
    _append_new(diff_ops.patch_fingerprints(t.diff_lines, t.numstat_lines), f"{store}/patches",
                ["repo_url", "revision", "path"])


def update_store(file_versions: DataFrame, numstat_lines: DataFrame, registry: DataFrame, store: str) -> DataFrame:
    """Bring a compacted history up to date and return its changes.

    ``<store>/versions`` keeps a narrow row of every file version that ever
    landed, so only new ones are read and hashed, and rows that compaction took
    out can return when they should.  ``<store>/history`` holds the compacted
    rows, one ``generation`` for each update that changed any; the greatest is
    the current one.  An update that is cut short is completed by the next.
    The result has a row for each history row ``added`` or ``removed``.
    """
    spark = file_versions.sparkSession
    landed = read_if_there(spark, f"{store}/versions")
    fresh = file_versions if landed is None else file_versions.join(landed.select("file_id"), "file_id", "left_anti")
    ingest.versions(fresh).write.mode("append").parquet(f"{store}/versions")

    repos = repo_dim(registry, strict=True)
    kept = materialize(ingest.first_seen(ingest.kept_rows(spark.read.parquet(f"{store}/versions"), numstat_lines, repos)))
    columns = [*ingest.KEY, "project", "sha256", "revision_type"]
    now = materialize(ingest.compact_history(
        ingest.fingerprint_columns(kept.withColumn("digest", F.lit(None).cast("string"))), repos).select(*columns))
    held = read_if_there(spark, f"{store}/history")
    last = held.agg(F.max("generation")).first()[0] if held is not None else 0
    before = held.where(F.col("generation") == last).select(*columns) if held is not None else now.limit(0)
    changes = materialize(now.join(before, columns, "left_anti").withColumn("change", F.lit("added")).unionAll(
        before.join(now, columns, "left_anti").withColumn("change", F.lit("removed"))))
    if not changes.isEmpty():
        now.withColumn("generation", F.lit(last + 1)).write.mode("append").partitionBy("generation").parquet(f"{store}/history")
    return changes.select(*ingest.KEY, "change", "sha256", "revision_type")


def compact_store(spark: SparkSession, store: str, registry: DataFrame) -> DataFrame:
    """Compact the stored fingerprints, rewriting only the project partitions that changed.

    Survivors of touched projects are staged under the store, then written
    over their partitions with dynamic partition overwrite; revisions that
    lost every row and are not empty are appended to the status table as
    deleted.  Returns the tombstones.
    """
    fp = spark.read.parquet(f"{store}/fingerprints")
    kept = ingest.compact_history(fp, repo_dim(registry))
    removed = fp.join(kept.select("repo_url", "revision", "filepath"), ["repo_url", "revision", "filepath"], "left_anti")
    # listed before the rows go, so a run that is cut short cannot bring them back
    _append_new(removed.select(*ingest.KEY), f"{store}/removed", ingest.KEY)
    touched = removed.select("project").distinct()
    stage = f"{store}/_staging/compact-{uuid.uuid4().hex}"
    kept.join(touched, "project", "left_semi").write.mode("overwrite").partitionBy("project").parquet(stage)
    status = read_if_there(spark, f"{store}/revision_status")
    if status is None:
        status = spark.createDataFrame([], "repo_url string, revision string, status string")
    dead = ingest.tombstones(fp, kept, status).withColumn("status", F.lit("deleted"))
    dead_path = f"{stage}-tombstones"
    dead.write.mode("overwrite").parquet(dead_path)
    # an untouched store stages nothing, so the staged rows are read with the known schema
    (spark.read.schema(kept.schema).parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("project").parquet(f"{store}/fingerprints"))
    _append_new(spark.read.schema(dead.schema).parquet(dead_path), f"{store}/revision_status", ["repo_url", "revision"])
    dead_rows = spark.read.schema(dead.schema).parquet(dead_path).checkpoint(eager=True) if _ckpt(spark) else None
    _remove(spark, stage)
    _remove(spark, dead_path)
    return dead_rows


def _ckpt(spark: SparkSession) -> bool:
    from srcprov.session import checkpoint_dir
    return bool(checkpoint_dir(spark))


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
