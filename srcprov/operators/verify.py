"""Verification of unpacked source drops against known packages and the upstream store.

Classes, first that applies: known (content of a trusted package origin),
exact (same bytes in a trusted upstream repository), exactuntrusted (same
bytes elsewhere upstream), undetermined (too small or no digest), notexact
(nearest same-named upstream version by digest distance), nomatch.

Upstream rows are reduced to one row per SHA-256 before meeting the scanned
files, so a popular content does not multiply join output; nearest-match
blocking on the file name is salted, so a hot name (``Makefile``) is spread
over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from srcprov.functions import digest as dg
from srcprov.functions import paths
from srcprov.functions.fingerprint import finish, multiset_parts
from srcprov.functions.hashing import sha256_hex
from srcprov.session import materialize
from srcprov.sources.registry import priority_rank, trusted_pairs

# Score of a file that is unmatched or undetermined.
UNMATCHED_SCORE = 400
# Contents of one file name that a task holds from either side of the nearest match.
SALT_ROWS = 4000


def scanned(scan_files: DataFrame) -> DataFrame:
    """Files to verify: not symlinks, non-empty; with sha256, size and file name."""
    return scan_files.where(~F.col("is_symlink") & (F.octet_length("content") > 0)).select(
        "scan_file_id", "scan_id", "path", paths.basename(F.col("path")).alias("filename"),
        sha256_hex(F.col("content")).alias("sha256"), F.octet_length("content").cast("bigint").alias("size"), "content")


def upstream(file_versions: DataFrame, repos: DataFrame) -> DataFrame:
    """Upstream versions (non-symlink, non-empty) with repo rank and trust."""
    fv = file_versions.where((F.col("file_mode") != "120000") & (F.octet_length("content") > 0)).select(
        "file_id", "repo_url", "revision", "filepath", paths.basename(F.col("filepath")).alias("filename"),
        sha256_hex(F.col("content")).alias("sha256"), F.octet_length("content").cast("bigint").alias("size"))
    return fv.join(repos.select("repo_url", "priority", "trusted"), "repo_url", "left").select(
        "repo_url", "revision", "filepath", "filename", "sha256", "size", "file_id",
        priority_rank(F.col("priority")).alias("rank"), F.coalesce("trusted", F.lit(False)).alias("trusted"))


def relevant_upstream(ups: DataFrame, files: DataFrame) -> DataFrame:
    """Upstream versions an exact or similarity match of ``files`` can use, one row per file_id.

    Same SHA-256 as a scanned file, or a possible similarity candidate:
    trusted repository, at least 256 bytes, file name of a scanned file.
    Rows sharing a file_id are exact copies; they are dropped last, so other
    versions never meet a shuffle when the scanned files' keys can be broadcast.
    """
    by_sha = files.select("sha256").distinct().withColumn("by_sha", F.lit(True))
    by_name = files.select("filename").distinct().withColumn("by_name", F.lit(True))
    candidate = F.coalesce("by_name", F.lit(False)) & F.col("trusted") & (F.col("size") >= dg.MIN_SIZE)
    return (ups.join(by_sha, "sha256", "left").join(by_name, "filename", "left")
            .where(F.coalesce("by_sha", F.lit(False)) | candidate).drop("by_sha", "by_name").distinct())


def membership(files: DataFrame, known_files: DataFrame) -> DataFrame:
    """found / n_packages of every scanned file among known contents."""
    known = known_files.select(F.lower("sha256").alias("sha256"), "package", "version").distinct()
    per_sha = known.groupBy("sha256").agg(F.count("*").alias("n_packages"))
    return files.join(per_sha, "sha256", "left").select(
        "scan_file_id", "scan_id", "sha256", F.col("n_packages").isNotNull().alias("found"),
        F.coalesce("n_packages", F.lit(0)).cast("bigint").alias("n_packages"))


def trust_files(known_files: DataFrame, package_origins: DataFrame, settings: DataFrame) -> DataFrame:
    """Per known content: trusted and untrusted origins, trusted if any origin is trusted."""
    pairs = trusted_pairs(settings).withColumn("tp", F.lit(True))
    known = known_files.select(F.lower("sha256").alias("sha256"), "package", "version").distinct()
    ko = known.join(package_origins.distinct(), ["package", "version"], "left").join(pairs, ["package", "origin"], "left")
    return ko.groupBy("sha256").agg(
        F.array_sort(F.collect_set(F.when(F.col("tp"), F.col("origin")))).alias("trusted_origins"),
        F.array_sort(F.collect_set(F.when(F.col("tp").isNull(), F.col("origin")))).alias("untrusted_origins"),
    ).select("sha256", (F.size("trusted_origins") > 0).alias("trusted"), "trusted_origins", "untrusted_origins")


def similarity_input(files: DataFrame, member: DataFrame, trust: DataFrame) -> DataFrame:
    """Scanned files still to match upstream: unknown, or known only from untrusted origins."""
    j = files.select("scan_file_id", "scan_id", "path", "sha256").join(
        member.select("scan_file_id", "found"), "scan_file_id").join(trust.select("sha256", "trusted"), "sha256", "left")
    reason = F.when(~F.col("found"), "unknown").when(~F.coalesce("trusted", F.lit(False)), "untrusted")
    return j.select("scan_file_id", "scan_id", "path", reason.alias("reason")).where(F.col("reason").isNotNull())


def exact_summary(files: DataFrame, ups: DataFrame) -> DataFrame:
    """Per scanned SHA-256: hit count, trusted hit, best trusted hit, best hit."""
    wanted = ups.join(files.select("sha256").distinct(), "sha256", "left_semi")
    hit = F.struct(F.col("rank"), F.col("repo_url"), F.col("revision"), F.col("filepath"))
    return wanted.groupBy("sha256").agg(
        F.count_distinct("repo_url", "revision", "filepath").alias("n_hits"),
        F.bool_or("trusted").alias("trusted_hit"),
        F.min(F.when(F.col("trusted"), hit)).alias("best_trusted"),
        F.min(hit).alias("best_any"))


def exact_matches(files: DataFrame, summary: DataFrame) -> DataFrame:
    """Per scanned file with an identical upstream content: hits and the best one."""
    best = F.coalesce("best_trusted", "best_any")
    return files.join(summary, "sha256").select(
        "scan_file_id", F.col("n_hits").cast("bigint").alias("n_hits"), "trusted_hit",
        best["repo_url"].alias("best_repo"), best["revision"].alias("best_revision"), best["filepath"].alias("best_path"))


def candidate_versions(ups: DataFrame, names: DataFrame) -> DataFrame:
    """Trusted upstream versions of at least 256 bytes whose file name is wanted, with digests."""
    cand = ups.where(F.col("trusted") & (F.col("size") >= dg.MIN_SIZE)).join(names, "filename", "left_semi")
    return cand


def with_digests(rows: DataFrame, contents: DataFrame) -> DataFrame:
    """Attach the digest of each row's sha256, computing it once per distinct content."""
    d = dg.content_digests(dg.distinct_contents(contents)).where(F.col("digest").isNotNull())
    return rows.join(d, "sha256")


def _blocked(left: DataFrame, right: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Cut both sides of each key into blocks of about SALT_ROWS rows, so that every pair of blocks is a join key.

    A row is copied once for each block of the other side; ``__l`` and ``__r`` number the blocks.
    """
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count("*") / SALT_ROWS).cast("int").alias(name))

    n = blocks(left, "__nl").join(blocks(right, "__nr"), key)

    def placed(df: DataFrame, own: str, other: str, content: str) -> DataFrame:
        return df.join(n, key).withColumn(f"__{own}", F.pmod(F.xxhash64(content), F.col(f"__n{own}")).cast("int")).withColumn(
            f"__{other}", F.explode(F.sequence(F.lit(0), F.col(f"__n{other}") - 1))).drop("__nl", "__nr")

    return placed(left, "l", "r", "q_sha"), placed(right, "r", "l", "sha256")


def nearest(needing: DataFrame, cand: DataFrame) -> DataFrame:
    """Nearest candidate version of each scanned file by distance, with total tie-breaks.

    ``needing`` = (scan_file_id, filename, sha256, d); ``cand`` = candidate
    versions with digest.  Scanned files that share a name and content (the
    same file in many drops) are one query; each candidate content is first
    reduced to its best version (lowest priority, then repo, revision, path).
    The blocks of both sides meet as matrices, which leave the least (distance,
    priority, candidate sha256) of each query and block, so no pair becomes a
    row; repository, revision and path come from the content's best version.
    """
    queries = needing.select("filename", F.col("sha256").alias("q_sha"), dg.digest_text(F.col("d")).alias("digest")).distinct()
    contents = materialize(cand.groupBy("filename", "sha256").agg(
        F.min(F.struct("rank", "repo_url", "revision", "filepath")).alias("bv"), F.min("digest").alias("digest")))
    lft, rgt = _blocked(queries, contents.select(
        "filename", "sha256", F.col("bv.rank").cast("bigint").alias("rank"), "digest"), "filename")
    best = dg.nearest_in_blocks(lft, rgt, ["filename", "__l", "__r"]).groupBy("filename", "q_sha").agg(
        F.min(F.struct("distance", "rank", "sha256")).alias("m")).select(
        "filename", F.col("q_sha").alias("sha256"), "m.distance", F.col("m.sha256").alias("match_sha256"))
    versions = contents.select("filename", F.col("sha256").alias("match_sha256"), "bv")
    return needing.join(best, ["filename", "sha256"]).join(versions, ["filename", "match_sha256"]).select(
        "scan_file_id", F.col("bv.repo_url").alias("match_repo"), F.col("bv.revision").alias("match_revision"),
        F.col("bv.filepath").alias("match_path"), F.col("distance").cast("int").alias("distance"), "match_sha256")


def near_candidates(files: DataFrame, cand: DataFrame) -> DataFrame:
    """Candidate counts per scanned file of at least 256 bytes (0 when none)."""
    per_name = cand.groupBy("filename").agg(
        F.count_distinct("repo_url", "revision", "filepath").alias("n_candidates"),
        F.count_distinct("sha256").alias("n_contents"))
    return files.where(F.col("size") >= dg.MIN_SIZE).join(per_name, "filename", "left").select(
        "scan_file_id", "filename", F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
        F.coalesce("n_contents", F.lit(0)).cast("bigint").alias("n_contents"))


def verify(files: DataFrame, known_files: DataFrame, package_origins: DataFrame, settings: DataFrame,
           ups: DataFrame, up_contents: DataFrame) -> DataFrame:
    """Per-file verdicts with match columns (see module docstring).

    ``up_contents`` is :func:`upstream_contents`: where the digest job finds
    the bytes of candidate upstream versions.
    """
    trust = trust_files(known_files, package_origins, settings)
    summary = exact_summary(files, ups)
    f = files.join(trust.select("sha256", F.col("trusted").alias("known_trusted")), "sha256", "left").join(
        summary, "sha256", "left")
    stage = (F.when(F.coalesce("known_trusted", F.lit(False)), "known")
             .when(F.coalesce("trusted_hit", F.lit(False)), "exact")
             .when(F.col("n_hits").isNotNull(), "exactuntrusted")
             .when(F.col("size") < dg.MIN_SIZE, "undetermined"))
    f = materialize(f.withColumn("stage", stage).drop("content"))
    # only contents that are still undecided are digested
    left = files.join(f.where(F.col("stage").isNull()).select("sha256"), "sha256", "left_semi")
    f = materialize(f.join(dg.content_digests(dg.distinct_contents(left)), "sha256", "left").withColumn(
        "stage", F.coalesce("stage", F.when(F.col("digest").isNull(), "undetermined"))))
    needing = f.where(F.col("stage").isNull()).select(
        "scan_file_id", "filename", "sha256", dg.digest_struct(F.col("digest")).alias("d"))
    names = needing.select("filename")
    cand = materialize(with_digests(candidate_versions(ups, names),
                                    up_contents.join(names, "filename", "left_semi").select("sha256", "content")))
    near = nearest(needing, cand)
    out = f.join(near, "scan_file_id", "left")
    verdict = F.coalesce("stage", F.when(F.col("distance").isNotNull(), "notexact").otherwise("nomatch"))
    is_exact = verdict == "exact"
    best = F.col("best_trusted")
    return out.select(
        "scan_file_id", "scan_id", "path", verdict.alias("verdict"),
        F.when(is_exact, best["repo_url"]).when(verdict == "notexact", F.col("match_repo")).alias("match_repo"),
        F.when(is_exact, best["revision"]).when(verdict == "notexact", F.col("match_revision")).alias("match_revision"),
        F.when(is_exact, best["filepath"]).when(verdict == "notexact", F.col("match_path")).alias("match_path"),
        F.when(is_exact, F.lit(0)).when(verdict == "notexact", F.col("distance")).cast("int").alias("distance"),
        "match_sha256",
    )


def upstream_contents(file_versions: DataFrame, repos: DataFrame) -> DataFrame:
    """(filename, sha256, content) of trusted upstream rows that can have a digest."""
    return file_versions.where((F.col("file_mode") != "120000") & (F.octet_length("content") >= dg.MIN_SIZE)).join(
        repos.where(F.col("trusted")).select("repo_url"), "repo_url", "left_semi").select(
        paths.basename(F.col("filepath")).alias("filename"), sha256_hex(F.col("content")).alias("sha256"), "content")


def scorecard(verdicts: DataFrame) -> DataFrame:
    """Per drop: files per class and the drift score."""
    v = F.col("verdict")
    counts = {f"n_{c}": F.count_if(v == c) for c in
              ["known", "exact", "exactuntrusted", "notexact", "undetermined", "nomatch"]}
    return verdicts.groupBy("scan_id").agg(
        F.count("*").alias("n_files"), *[e.alias(n) for n, e in counts.items()],
        F.coalesce(F.sum(F.when(v == "notexact", F.col("distance"))), F.lit(0)).alias("dsum"),
    ).select("scan_id", "n_files", *counts.keys(),
             (F.col("dsum") + UNMATCHED_SCORE * (F.col("n_nomatch") + F.col("n_undetermined"))).cast("bigint").alias("score"))


def unknown_files(files: DataFrame, member: DataFrame) -> DataFrame:
    """Scanned files in no known package, ordered by drop, path, id."""
    return files.select("scan_id", "path", "scan_file_id").join(
        member.where(~F.col("found")).select("scan_file_id"), "scan_file_id").select(
        "scan_id", "path", "scan_file_id").orderBy("scan_id", "path", "scan_file_id")


def untrusted_files(files: DataFrame, trust: DataFrame) -> DataFrame:
    """Known scanned files without a trusted origin, with the origins found."""
    return files.join(trust.where(~F.col("trusted")), "sha256").select(
        "scan_id", "path", "scan_file_id", F.col("untrusted_origins").alias("origins")).orderBy(
        "scan_id", "path", "scan_file_id")


def files_by_hash(files: DataFrame) -> DataFrame:
    """Every place a scanned content occurs."""
    return files.groupBy("sha256").agg(
        F.count("*").alias("n_files"), F.count_distinct("scan_id").alias("n_drops"),
        F.array_sort(F.collect_set("path")).alias("paths"))


def package_versions(files: DataFrame, known_files: DataFrame, package_origins: DataFrame, settings: DataFrame) -> DataFrame:
    """Package versions each drop's known files come from, with trust."""
    known = known_files.select(F.lower("sha256").alias("sha256"), "package", "version").distinct()
    trusted_pv = package_origins.join(trusted_pairs(settings), ["package", "origin"], "left_semi").select(
        "package", "version").distinct().withColumn("trusted", F.lit(True))
    return files.select("scan_id", "scan_file_id", "sha256").join(known, "sha256").groupBy(
        "scan_id", "package", "version").agg(F.count_distinct("scan_file_id").alias("n_files")).join(
        trusted_pv, ["package", "version"], "left").select(
        "scan_id", "package", "version", "n_files", F.coalesce("trusted", F.lit(False)).alias("trusted"))


def drop_provenance(verdicts: DataFrame) -> DataFrame:
    """Per drop and upstream repository: exact and nearest matches."""
    v = F.col("verdict")
    return verdicts.where(v.isin("exact", "notexact")).groupBy("scan_id", "match_repo").agg(
        F.count_if(v == "exact").alias("n_exact"), F.count_if(v == "notexact").alias("n_near"),
        F.avg(F.when(v == "notexact", F.col("distance").cast("double"))).alias("mean_distance"))


def drift_by_package(verdicts: DataFrame, known_files: DataFrame) -> DataFrame:
    """Per drop and known package version: its locally changed files, their mean distance, and the rank by it."""
    known = known_files.select(F.lower("sha256").alias("match_sha256"), "package", "version").distinct()
    means = verdicts.where(F.col("verdict") == "notexact").join(known, "match_sha256").groupBy(
        "scan_id", "package", "version").agg(F.count("*").alias("n_changed"), F.avg("distance").alias("mean_distance"))
    return means.withColumn("rank", F.rank().over(Window.partitionBy("scan_id").orderBy(F.desc("mean_distance"))))


def declared_packages(files: DataFrame, declared: DataFrame, known_files: DataFrame) -> DataFrame:
    """Each drop's contents against the packages its delivery note declares.

    ``declared`` = (scan_id, package, version); a null version stands for all
    versions of the package.  The status is the first that applies: declared,
    other_version, undeclared, unknown; contents of a declared version that the
    drop lacks are missing.
    """
    known = known_files.select(F.lower("sha256").alias("sha256"), "package", "version").distinct()
    found = files.groupBy("scan_id", "sha256").agg(
        F.count("*").alias("n_files"), F.array_sort(F.collect_set("path")).alias("paths"))
    notes = declared.groupBy("scan_id", "package").agg(
        F.bool_or(F.col("version").isNull()).alias("any_version"), F.collect_set("version").alias("versions"))
    match = F.when(F.col("any_version") | F.array_contains("versions", F.col("version")), 1).when(
        F.col("any_version").isNotNull(), 2).otherwise(3)
    best = found.select("scan_id", "sha256").join(known, "sha256").join(notes, ["scan_id", "package"], "left").groupBy(
        "scan_id", "sha256").agg(F.min(match).alias("best"))
    status = F.when(F.col("best") == 1, "declared").when(F.col("best") == 2, "other_version").when(
        F.col("best") == 3, "undeclared").otherwise("unknown")
    there = found.join(best, ["scan_id", "sha256"], "left").select("scan_id", "sha256", status.alias("status"), "n_files", "paths")
    missing = declared.join(known, ["package", "version"]).where(F.col("sha256") != F.sha2(F.lit(""), 256)).select(
        "scan_id", "sha256").distinct().join(found, ["scan_id", "sha256"], "left_anti")
    return there.unionByName(missing.select(
        "scan_id", "sha256", F.lit("missing").alias("status"), F.lit(0).cast("bigint").alias("n_files"),
        F.array().cast("array<string>").alias("paths")))


def base_revisions(scan_files: DataFrame, file_versions: DataFrame, repos: DataFrame) -> DataFrame:
    """Per drop and trusted repository: the revision whose tree shares most files with the drop.

    A version of a path stands in the repository's tree until the next version
    of that path, so it adds its matching drop files at its own revision and
    takes them away at the next one; the largest running total names the
    revision (the earliest of several).  Only paths that a drop holds are
    hashed, and no tree is ever written out.
    """
    there = ~F.col("is_symlink") & (F.octet_length("content") > 0) & F.col("path").contains("/")
    files = scan_files.where(there).select("scan_id", F.expr("substring(path, instr(path, '/') + 1)").alias("filepath"),
                                           sha256_hex(F.col("content")).alias("sha256"))
    files = materialize(files.groupBy("scan_id", "filepath", "sha256").agg(F.count("*").alias("n")))

    held = file_versions.join(repos.where("trusted").select("repo_url"), "repo_url", "left_semi")
    order = held.groupBy("repo_url", "revision").agg(F.min("commit_seq").alias("seq"))
    content = F.when(F.col("file_mode") != "120000", sha256_hex(F.col("content")))
    trees = held.join(files.select("filepath").distinct(), "filepath", "left_semi").select(
        "repo_url", "revision", "filepath", "file_id", content.alias("sha256")).groupBy("repo_url", "revision", "filepath").agg(
        F.max(F.struct("file_id", "sha256"))["sha256"].alias("sha256")).join(order, ["repo_url", "revision"]).withColumn(
        "at", F.struct("seq", "revision"))
    next_one = F.lead("at").over(Window.partitionBy("repo_url", "filepath").orderBy("at"))
    hits = materialize(trees.withColumn("until", next_one).join(files, ["filepath", "sha256"]).select(
        "scan_id", "repo_url", "at", "until", "n"))
    changes = hits.select("scan_id", "repo_url", "at", "n").unionAll(
        hits.where(F.col("until").isNotNull()).select("scan_id", "repo_url", "until", -F.col("n")))
    total = F.sum("n").over(Window.partitionBy("scan_id", "repo_url").orderBy("at"))
    best = changes.groupBy("scan_id", "repo_url", "at").agg(F.sum("n").alias("n")).select(
        "scan_id", "repo_url", F.struct((-total).alias("less"), F.col("at")).alias("b")).groupBy("scan_id", "repo_url").agg(
        F.min("b").alias("b"))
    return best.join(files.groupBy("scan_id").agg(F.sum("n").alias("n_files")), "scan_id").select(
        "scan_id", "repo_url", F.col("b.at.revision").alias("base_revision"), (-F.col("b.less")).alias("n_matched"), "n_files")


def _lines(df: DataFrame, id_col: str) -> DataFrame:
    """Lines of binary content, byte-exact; a trailing newline ends the last line."""
    text = F.decode(F.col("content"), "ISO-8859-1")
    parts = F.split(text, "\n", -1)
    parts = F.when(text.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return df.select(id_col, F.explode(parts).alias("piece")).select(
        id_col, F.encode(F.col("piece"), "ISO-8859-1").alias("line"))


def line_delta(pairs: DataFrame, scan_contents: DataFrame, up_contents: DataFrame) -> DataFrame:
    """Order-free line difference per scanned file and its nearest upstream version.

    ``scan_contents`` = (scan_file_id, content); ``up_contents`` =
    (scan_file_id, content) of the matched upstream version.
    """
    a = _lines(scan_contents.join(pairs.select("scan_file_id"), "scan_file_id", "left_semi"), "scan_file_id").groupBy(
        "scan_file_id", "line").agg(F.count("*").alias("na"))
    b = _lines(up_contents, "scan_file_id").groupBy("scan_file_id", "line").agg(F.count("*").alias("nb"))
    d = a.join(b, ["scan_file_id", "line"], "full").select(
        "scan_file_id", "line", (F.coalesce("na", F.lit(0)) - F.coalesce("nb", F.lit(0))).alias("delta"))
    return d.where(F.col("delta") != 0).select("scan_file_id", F.col("line").cast("string").alias("line"), "delta")


def delta_fingerprints(delta: DataFrame) -> DataFrame:
    """Signed-line multiset fingerprints of each file's delta, both directions.

    ``forward`` treats the upstream version as old and the scanned file as
    new; ``backward`` the reverse.  Comparable with the ``net_fp`` of
    recorded patches: lines count without their white space, and equal ones
    cancel out.
    """
    delta = delta.groupBy("scan_file_id", F.regexp_replace("line", r"\s", "").alias("body")).agg(
        F.sum("delta").alias("delta")).where("delta <> 0")
    body = F.col("body")
    w = F.abs(F.col("delta"))
    fwd = F.concat(F.when(F.col("delta") > 0, "+").otherwise("-"), body)
    bwd = F.concat(F.when(F.col("delta") > 0, "-").otherwise("+"), body)
    return delta.groupBy("scan_file_id").agg(*multiset_parts(fwd, w, prefix="f"), *multiset_parts(bwd, w, prefix="b")).select(
        "scan_file_id", finish("f").alias("forward"), finish("b").alias("backward"))


def known_patches(pairs: DataFrame, delta: DataFrame, patches: DataFrame) -> DataFrame:
    """Whether a file's difference from its nearest upstream is a recorded patch.

    Direction 1: the recorded patch turns the upstream version into the
    scanned file; direction 2: the reverse.  Direction 1 is preferred.
    """
    fp = delta_fingerprints(delta)
    rec = patches.groupBy("net_fp").agg(F.min(F.struct("repo_url", "revision", "path")).alias("p"))
    f1 = fp.join(rec.select(F.col("net_fp").alias("forward"), F.col("p").alias("p1")), "forward", "left")
    f2 = f1.join(rec.select(F.col("net_fp").alias("backward"), F.col("p").alias("p2")), "backward", "left")
    hit = F.coalesce("p1", "p2")
    out = pairs.select("scan_file_id", "match_repo", "match_revision", "match_path").join(f2, "scan_file_id", "left")
    return out.select(
        "scan_file_id", "match_repo", "match_revision", "match_path", hit.isNotNull().alias("patch_found"),
        F.when(F.col("p1").isNotNull(), 1).when(F.col("p2").isNotNull(), 2).alias("direction"),
        hit["repo_url"].alias("cherry_pick_repo"), hit["revision"].alias("cherry_pick_revision"),
        hit["path"].alias("cherry_pick_path"))
