"""Verify job: classify the files of unpacked source drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from srcprov.functions.lookup import with_keys
from srcprov.operators import diffs as diff_ops
from srcprov.operators import materials, origins
from srcprov.operators import verify as ops
from srcprov.session import materialize
from srcprov.sources.registry import parse_trusted as parse_settings
from srcprov.sources.registry import repo_dim
from srcprov.sources.tables import Tables


# The verdicts that need no similarity digest, as DuckDB SQL over the input tables:
# 'known', 'exact' (with its match), 'exactuntrusted', 'undetermined' for files under
# 256 bytes, and 'other' where only the digest can decide (undetermined, notexact, nomatch).
EXACT_VERDICTS_SQL = """
WITH s AS (SELECT list_transform(string_split(trusted, ':'), lambda e: string_split(e, '|')) AS parts
           FROM trust_settings),
tp AS (SELECT DISTINCT p[1] AS package, p[2] AS origin
       FROM (SELECT unnest(parts) AS p FROM s
             WHERE list_bool_and(list_transform(parts, lambda p: len(p) = 2 AND p[1] <> '' AND p[2] <> '')))),
kt AS (SELECT k.sha, bool_or(tp.package IS NOT NULL) AS trusted
       FROM (SELECT DISTINCT lower(sha256) AS sha, package, version FROM known_files) k
       LEFT JOIN (SELECT DISTINCT * FROM package_origins) o USING (package, version)
       LEFT JOIN tp ON tp.package = k.package AND tp.origin = o.origin GROUP BY k.sha),
reg AS (SELECT repo_url, min(priority) AS pr, bool_or(coalesce(trusted, false)) AS tr FROM repo_registry
        WHERE kind = 'project' AND repo_url IS NOT NULL GROUP BY repo_url),
u AS (SELECT DISTINCT ON (file_id) repo_url, revision, filepath, sha256(content) AS sha FROM file_versions
      WHERE file_mode <> '120000' AND octet_length(content) > 0),
h AS (SELECT u.*, coalesce(reg.tr, false) AS tr, coalesce(CAST(reg.pr AS BIGINT), 2147483648) AS rk
      FROM u LEFT JOIN reg USING (repo_url)),
ex AS (SELECT sha, bool_or(tr) AS trusted_hit,
              arg_min(repo_url, (rk, repo_url, revision, filepath)) FILTER (WHERE tr) AS m_repo,
              arg_min(revision, (rk, repo_url, revision, filepath)) FILTER (WHERE tr) AS m_rev,
              arg_min(filepath, (rk, repo_url, revision, filepath)) FILTER (WHERE tr) AS m_path
       FROM h GROUP BY sha),
f AS (SELECT scan_file_id, scan_id, path, sha256(content) AS sha, octet_length(content) AS size FROM scan_files
      WHERE NOT is_symlink AND octet_length(content) > 0),
v AS (SELECT f.*, CASE WHEN coalesce(kt.trusted, false) THEN 'known' WHEN coalesce(ex.trusted_hit, false) THEN 'exact'
                       WHEN ex.sha IS NOT NULL THEN 'exactuntrusted' WHEN f.size < 256 THEN 'undetermined'
                       ELSE 'other' END AS verdict, ex.m_repo, ex.m_rev, ex.m_path
      FROM f LEFT JOIN kt ON kt.sha = f.sha LEFT JOIN ex ON ex.sha = f.sha)
SELECT scan_file_id, scan_id, path, verdict,
       CASE WHEN verdict = 'exact' THEN m_repo END AS match_repo,
       CASE WHEN verdict = 'exact' THEN m_rev END AS match_revision,
       CASE WHEN verdict = 'exact' THEN m_path END AS match_path,
       CASE WHEN verdict = 'exact' THEN 0 END AS distance
FROM v
"""


class VerifyJob:
    """Inputs and shared intermediate frames of one folder's verification."""

    def __init__(self, spark: SparkSession, folder: str):
        self.t = Tables(spark, folder)
        self.repos = repo_dim(self.t.repo_registry)
        self.files = ops.scanned(self.t.scan_files)
        self._ups = None
        self._verdicts = None

    @property
    def ups(self) -> DataFrame:
        """Upstream versions that can matter to these drops, stored once.

        A version matters when its content equals a scanned file's, or when
        it can be a similarity candidate (trusted repository, at least 256
        bytes, a scanned file name).  Both the exact and the similarity
        stages read this narrow subset, so upstream content is hashed once.
        """
        if self._ups is None:
            self._ups = materialize(ops.relevant_upstream(ops.upstream(self.t.file_versions, self.repos), self.files))
        return self._ups

    @property
    def verdicts(self) -> DataFrame:
        if self._verdicts is None:
            t = self.t
            self._verdicts = materialize(ops.verify(
                self.files, t.known_files, t.package_origins, t.trust_settings, self.ups,
                ops.upstream_contents(t.file_versions, self.repos)))
        return self._verdicts

    def candidates(self) -> DataFrame:
        names = self.files.select("filename").distinct()
        return ops.with_digests(ops.candidate_versions(self.ups, names),
                                ops.upstream_contents(self.t.file_versions, self.repos).join(
                                    names, "filename", "left_semi").select("sha256", "content"))


def parse_trusted(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted (package, origin) pairs per setting; malformed settings reported."""
    return parse_settings(Tables(spark, folder).trust_settings)


def membership(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each scanned file is a known package content."""
    job = VerifyJob(spark, folder)
    return ops.membership(job.files, job.t.known_files)


def trust_files(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted and untrusted origins of every known content."""
    t = Tables(spark, folder)
    return ops.trust_files(t.known_files, t.package_origins, t.trust_settings)


def similarity_input(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned files that still need upstream matching."""
    job = VerifyJob(spark, folder)
    t = job.t
    return ops.similarity_input(job.files, ops.membership(job.files, t.known_files),
                                ops.trust_files(t.known_files, t.package_origins, t.trust_settings))


def unknown_files(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned files in no known package, ordered per drop by path."""
    job = VerifyJob(spark, folder)
    return ops.unknown_files(job.files, ops.membership(job.files, job.t.known_files))


def untrusted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Known scanned files without a trusted origin."""
    job = VerifyJob(spark, folder)
    t = job.t
    return ops.untrusted_files(job.files, ops.trust_files(t.known_files, t.package_origins, t.trust_settings))


def exact_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Identical upstream versions of each scanned file and the best one."""
    job = VerifyJob(spark, folder)
    return ops.exact_matches(job.files, ops.exact_summary(job.files, job.ups))


def near_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity candidates per scanned file."""
    job = VerifyJob(spark, folder)
    return ops.near_candidates(job.files, job.candidates())


def verify_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and match of every scanned file."""
    return VerifyJob(spark, folder).verdicts.drop("match_sha256")


def nearest_upstream(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest upstream version of each file without an exact trusted match."""
    return VerifyJob(spark, folder).verdicts.where(F.col("verdict") == "notexact").select(
        "scan_file_id", "match_repo", "match_revision", "match_path", "distance")


def verify_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per-drop class counts and drift score."""
    return ops.scorecard(VerifyJob(spark, folder).verdicts)


def files_by_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Every place a scanned content occurs."""
    return ops.files_by_hash(VerifyJob(spark, folder).files)


def package_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Package versions each drop's known files come from."""
    job = VerifyJob(spark, folder)
    t = job.t
    return ops.package_versions(job.files, t.known_files, t.package_origins, t.trust_settings)


def drop_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Exact and nearest matches per drop and upstream repository."""
    return ops.drop_provenance(VerifyJob(spark, folder).verdicts)


def drop_drift_by_package(spark: SparkSession, folder: str) -> DataFrame:
    """Which known package versions each drop changed most."""
    job = VerifyJob(spark, folder)
    return ops.drift_by_package(job.verdicts, job.t.known_files)


def verify_declared_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Contents of each drop against its delivery note."""
    job = VerifyJob(spark, folder)
    return ops.declared_packages(job.files, job.t.drop_packages, job.t.known_files)


def drop_base_revision(spark: SparkSession, folder: str) -> DataFrame:
    """The upstream revision each source drop most likely started from."""
    t = Tables(spark, folder)
    return ops.base_revisions(t.scan_files, t.file_versions, repo_dim(t.repo_registry))


def bill_of_materials(spark: SparkSession, folder: str) -> DataFrame:
    """Few package versions that explain the known files of each drop."""
    job = VerifyJob(spark, folder)
    return materials.bill_of_materials(job.files, job.t.known_files)


def missing_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Later upstream revisions of each scanned file that its drop lacks."""
    job = VerifyJob(spark, folder)
    ids = job.files.select("scan_file_id", "scan_id", "sha256")
    exact = ops.exact_matches(job.files, ops.exact_summary(job.files, job.ups)).join(ids, "scan_file_id").select(
        "scan_file_id", "scan_id", F.col("best_repo").alias("repo_url"), F.col("best_path").alias("path"), "sha256")
    near = job.verdicts.where("verdict = 'notexact'").select(  # never files with an identical version
        "scan_file_id", "scan_id", "match_repo", "match_path", "match_sha256")
    return origins.missing_updates(materialize(exact.union(near)), job.t.file_versions)


def _pairs_with_contents(job: VerifyJob):
    pairs = job.verdicts.where(F.col("verdict") == "notexact").select(
        "scan_file_id", "match_repo", "match_revision", "match_path")
    up = job.t.file_versions.select(F.col("repo_url").alias("match_repo"), F.col("revision").alias("match_revision"),
                                    F.col("filepath").alias("match_path"), "content")
    version = ["match_repo", "match_revision", "match_path"]
    up = with_keys(up, pairs.select(*version)).dropDuplicates(version)
    up_contents = pairs.join(up, version).select("scan_file_id", "content")
    scan_contents = job.t.scan_files.select("scan_file_id", "content")
    return pairs, scan_contents, up_contents


def line_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Lines added and removed between each scanned file and its nearest upstream version."""
    pairs, scan_contents, up_contents = _pairs_with_contents(VerifyJob(spark, folder))
    return ops.line_delta(pairs, scan_contents, up_contents)


def known_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each nearest-match difference is a patch recorded in some repository's history."""
    job = VerifyJob(spark, folder)
    pairs, scan_contents, up_contents = _pairs_with_contents(job)
    delta = ops.line_delta(pairs, scan_contents, up_contents)
    patches = diff_ops.net_fingerprints(job.t.diff_lines, job.t.numstat_lines)
    return ops.known_patches(pairs, delta, patches)


def write_reports(spark: SparkSession, folder: str, out: str) -> None:
    """Run the verification and store its three reports under ``out``.

    ``verdicts``: per-file verdicts, partitioned by drop; ``scorecard``: one
    row per drop; ``unknown``: files in no known package, partitioned by drop
    and ordered by path (range-partitioned on (scan_id, path, scan_file_id)
    and sorted inside each file, so a large drop is written by many tasks and
    its files read back in path order).
    """
    job = VerifyJob(spark, folder)
    verdicts = job.verdicts.drop("match_sha256")
    verdicts.write.mode("overwrite").partitionBy("scan_id").parquet(f"{out}/verdicts")
    ops.scorecard(verdicts).write.mode("overwrite").parquet(f"{out}/scorecard")
    order = ["scan_id", "path", "scan_file_id"]
    unknown = ops.unknown_files(job.files, ops.membership(job.files, job.t.known_files))
    (unknown.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("scan_id").parquet(f"{out}/unknown"))
