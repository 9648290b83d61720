"""Provenance store: fingerprint rows, revision bookkeeping and history compaction.

Content bytes are hashed where they are read; everything after that moves
narrow rows (ids, paths, hashes).  Bytes cross a shuffle only once, in the
per-content digest job.  Grouping keys that can be hot (one content at one
path in every fork and revision, such as a ``Makefile``) are only ever
aggregated with partial aggregation and joined back, never windowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from srcprov.functions import digest as dg
from srcprov.functions import paths
from srcprov.functions.hashing import sha256_hex
from srcprov.session import materialize
from srcprov.sources.numstat import changed_paths
from srcprov.sources.registry import priority_rank

KEY = ["repo_url", "revision", "filepath"]
HISTORY_KEY = ["project", "sha256", "filepath"]
SYMLINK = "120000"


def versions(file_versions: DataFrame) -> DataFrame:
    """One narrow row per file_id (copies dropped), content replaced by sha256 and size.

    Rows sharing a file_id are exact copies, so a plain ``distinct`` over the
    narrow columns drops them with a hash aggregate (no sort).
    """
    return file_versions.select(
        "file_id", "repo_url", "project", "revision", "commit_seq", "is_merge", "filepath", "file_mode", "blob_id",
        "committed_at", "ingested_at", sha256_hex(F.col("content")).alias("sha256"),
        F.octet_length("content").cast("bigint").alias("size"),
    ).distinct()


def with_rank(df: DataFrame, repos: DataFrame) -> DataFrame:
    """Attach registered flag and priority rank (missing priority ranks last)."""
    return df.join(repos.select("repo_url", "priority", "registered"), "repo_url", "left").withColumn(
        "registered", F.coalesce("registered", F.lit(False))).withColumn("rank", priority_rank(F.col("priority"))).drop(
        "priority")


def revision_owners(rows: DataFrame, repos: DataFrame) -> DataFrame:
    """Per (project, revision): the registered holder of lowest rank (tie: smaller URL)."""
    holders = with_rank(rows.select("project", "revision", "repo_url").distinct(), repos).where("registered")
    return holders.groupBy("project", "revision").agg(F.min(F.struct("rank", "repo_url")).alias("owner")).select(
        "project", "revision", F.col("owner.repo_url").alias("owner"))


def kept_rows(rows: DataFrame, numstat_lines: DataFrame, repos: DataFrame) -> DataFrame:
    """Rows to fingerprint, before merge de-duplication.

    Not symlinks, non-empty, listed as a text change of the revision, and,
    for a revision held by several registered repos of a project, only under
    its owner (unregistered holders keep theirs).
    """
    r = rows.where((F.col("file_mode") != SYMLINK) & (F.col("size") > 0))
    r = r.join(changed_paths(numstat_lines).withColumnRenamed("path", "filepath"), KEY, "left_semi")
    r = with_rank(r, repos).join(revision_owners(rows, repos), ["project", "revision"], "left")
    return r.where(~F.col("registered") | F.col("owner").isNull() | (F.col("repo_url") == F.col("owner"))).drop("owner")


def first_seen(rows: DataFrame) -> DataFrame:
    """Drop merge rows whose (project, filepath, sha256) appeared earlier in history order.

    Order is (is_merge, commit_seq, revision, repo_url); only the first row of
    a key can be a surviving merge row.  The first row per key comes from a
    partial aggregate, so a key held by every fork and revision costs no
    single-task window.  Merge rows are compared with it where it is one itself;
    all others stay, unless a part of their key is missing.  The rows are
    stored, since they are read more than once.
    """
    rows = materialize(rows)
    order = F.struct("is_merge", "commit_seq", "revision", "repo_url")
    merge = F.coalesce("is_merge", F.lit(True))
    first = rows.groupBy(*HISTORY_KEY).agg(F.min(order).alias("first")).where(F.coalesce("first.is_merge", F.lit(True)))
    merges = rows.where(merge).join(first, HISTORY_KEY).where(order == F.col("first")).drop("first")
    return merges.unionByName(rows.where(~merge).dropna(subset=HISTORY_KEY))


def fingerprints(file_versions: DataFrame, numstat_lines: DataFrame, repos: DataFrame,
                 with_digest: bool = True) -> DataFrame:
    """The fingerprint table: one row per kept file version of every revision.

    The narrow version rows (content replaced by its hash) and the kept rows
    are each stored once in the checkpoint folder: both feed several joins,
    and storing them keeps the wide content column to two reads, one to hash
    every row and one to digest each distinct kept content.  Jobs that only
    need keys and hashes (compaction, duplicate keys) pass
    ``with_digest=False`` and skip the digest job.
    """
    rows = materialize(versions(file_versions))
    kept = materialize(first_seen(kept_rows(rows, numstat_lines, repos)))
    if not with_digest:
        return fingerprint_columns(kept.withColumn("digest", F.lit(None).cast("string")))
    contents = file_versions.where((F.col("file_mode") != SYMLINK) & (F.octet_length("content") >= dg.MIN_SIZE)).select(
        sha256_hex(F.col("content")).alias("sha256"), "content").join(
        kept.select("sha256").distinct(), "sha256", "left_semi")
    digests = dg.content_digests(dg.distinct_contents(contents))
    return fingerprint_columns(kept.join(digests, "sha256", "left"))


def fingerprint_columns(kept: DataFrame) -> DataFrame:
    """Kept version rows with their digest, as the store holds them."""
    return kept.select(
        "repo_url", "revision", "filepath", paths.basename(F.col("filepath")).alias("filename"), "project", "sha256",
        "digest", F.when(F.col("is_merge"), "merge").otherwise("normal").alias("revision_type"), "blob_id")


def seen_revisions(fp: DataFrame, status: DataFrame) -> DataFrame:
    """(repo, revision) already ingested: fingerprinted, empty or deleted."""
    done = status.where(F.col("status").isin("empty", "deleted")).select("repo_url", "revision")
    return fp.select("repo_url", "revision").unionByName(done).distinct()


def new_revisions(candidates: DataFrame, store: DataFrame, repos: DataFrame) -> DataFrame:
    """Candidate (repo, revision, project) pairs still to fingerprint.

    Dropped when the store holds the same pair, or holds the revision under
    another registered repo of the same project with a rank at most the
    candidate's.  Unregistered holders never suppress; an unregistered
    candidate is only suppressed by its own pair.
    """
    cand = with_rank(candidates.select("repo_url", "revision", "project").distinct(), repos)
    held = with_rank(store.select("repo_url", "revision", "project").distinct(), repos)
    own = cand.join(held.select("repo_url", "revision"), ["repo_url", "revision"], "left_anti")
    h = held.where("registered").select("project", "revision", F.col("repo_url").alias("h_repo"), F.col("rank").alias("h_rank"))
    c = own.alias("c")
    cond = ((F.col("c.project") == h.project) & (F.col("c.revision") == h.revision) & F.col("c.registered")
            & (h.h_repo != F.col("c.repo_url")) & (h.h_rank <= F.col("c.rank")))
    return c.join(h, cond, "left_anti").select("repo_url", "revision", "project")


def duplicate_keys(fp: DataFrame) -> DataFrame:
    """History keys with more than one fingerprint row in a project, most frequent first."""
    return fp.groupBy(*HISTORY_KEY).agg(
        F.count("*").alias("n_rows"), F.count_distinct("repo_url").alias("n_repos"),
        F.count_if(F.col("revision_type") == "merge").alias("n_merge"),
    ).where(F.col("n_rows") > 1).orderBy(F.desc("n_rows"), *HISTORY_KEY)


def _picks(fp: DataFrame, repos: DataFrame) -> DataFrame:
    ranked = with_rank(fp, repos)
    multi = fp.groupBy(*HISTORY_KEY).agg(F.count_distinct("repo_url").alias("n_repos")).where(F.col("n_repos") > 1)
    cand = F.struct("rank", "repo_url")
    merge = F.col("revision_type") == "merge"
    picks = ranked.where("registered").groupBy(*HISTORY_KEY).agg(
        F.min(F.when(~merge, cand)).alias("nm"), F.min(F.when(merge, cand)).alias("mg"))
    best = (F.when(F.col("nm").isNull(), F.col("mg"))
            .when(F.col("mg").isNotNull() & (F.col("mg.rank") < F.col("nm.rank")), F.col("mg")).otherwise(F.col("nm")))
    return multi.join(picks, HISTORY_KEY, "left").select(*HISTORY_KEY, "nm", best.alias("best"))


def best_repo(fp: DataFrame, repos: DataFrame) -> DataFrame:
    """Per repeated history key: best non-merge repo and the repo whose copy is kept."""
    return _picks(fp, repos).select(*HISTORY_KEY, F.col("nm.repo_url").alias("nonmerge_best"),
                                    F.col("best.repo_url").alias("best"))


def compact_history(fp: DataFrame, repos: DataFrame) -> DataFrame:
    """Surviving fingerprint rows after removing redundant cross-repository copies.

    Per key held by several repos: non-merge rows of registered repos other
    than the best non-merge repo go; merge rows of registered repos holding a
    non-merge row go; remaining merge rows of registered repos other than the
    final best go.  Unregistered repos keep everything.  Idempotent.
    """
    picks = _picks(fp, repos)
    nm_holders = fp.where(F.col("revision_type") != "merge").select(*HISTORY_KEY, "repo_url").distinct().withColumn(
        "holds_nm", F.lit(True))
    j = with_rank(fp, repos).join(picks, HISTORY_KEY, "left").join(nm_holders, [*HISTORY_KEY, "repo_url"], "left")
    merge = F.col("revision_type") == "merge"
    touched = F.col("nm").isNotNull() | F.col("best").isNotNull()
    drop = F.col("registered") & touched & (
        (~merge & F.col("nm").isNotNull() & (F.col("repo_url") != F.col("nm.repo_url")))
        | (merge & F.coalesce("holds_nm", F.lit(False)))
        | (merge & F.col("best").isNotNull() & (F.col("repo_url") != F.col("best.repo_url"))))
    return j.where(~drop).select(*fp.columns)


def tombstones(fp: DataFrame, compacted: DataFrame, status: DataFrame) -> DataFrame:
    """Revisions that lost every fingerprint row and are not empty."""
    lost = fp.select("repo_url", "revision").distinct().join(
        compacted.select("repo_url", "revision"), ["repo_url", "revision"], "left_anti")
    return lost.join(status.where(F.col("status") == "empty"), ["repo_url", "revision"], "left_anti")
