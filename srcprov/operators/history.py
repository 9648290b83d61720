"""History analytics over stored file versions: spread, overlap, churn, lag, identity.

Every query hashes bytes where it reads them and works on narrow rows
after that; per-key results come from aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from srcprov.functions import digest as dg
from srcprov.functions import paths
from srcprov.functions.hashing import git_blob_id, sha256_hex
from srcprov.functions.iterate import CHANGED, fixpoint
from srcprov.functions.quantile import lower_median
from srcprov.session import materialize
from srcprov.operators.ingest import SYMLINK, versions
from srcprov.sources.registry import priority_rank

# Late arrival: landing more than this after the commit.
LATE_SECONDS = 30 * 86400
# Contents per task of one (project, file name) block in all-pairs distance.
PAIR_BLOCK = 2000
# Components are joined when the distance is at most this.
NEAR_COPY = 30
HOT_NAMES = 20


def live(rows: DataFrame) -> DataFrame:
    """Versions that are neither symlinks nor empty."""
    return rows.where((F.col("file_mode") != SYMLINK) & (F.col("size") > 0))


def content_hash(file_versions: DataFrame, scan_files: DataFrame, snapshot_files: DataFrame) -> DataFrame:
    """SHA-256 and size of every stored file of the three sources."""
    def one(df, source, ident):
        return df.select(F.lit(source).alias("source"), ident.alias("id"), sha256_hex(F.col("content")).alias("sha256"),
                         F.octet_length("content").cast("bigint").alias("size"))
    h = one(file_versions, "history", F.col("file_id").cast("string"))
    s = one(scan_files, "scan", F.col("scan_file_id").cast("string"))
    n = one(snapshot_files, "snapshot", F.concat_ws("\t", "repo_url", "tag", "path"))
    # repeated rows of a source are exact copies (equal id, equal bytes): a hash distinct drops them
    return h.unionByName(s).unionByName(n).distinct()


def similarity_digest(file_versions: DataFrame, scan_files: DataFrame, snapshot_files: DataFrame) -> DataFrame:
    """Digest of every distinct non-symlink content, computed once per content."""
    c = (file_versions.where(F.col("file_mode") != SYMLINK).select("content")
         .unionByName(scan_files.where(~F.col("is_symlink")).select("content"))
         .unionByName(snapshot_files.where(~F.col("is_symlink")).select("content")))
    c = c.select(sha256_hex(F.col("content")).alias("sha256"), "content")
    return dg.digests_with_size(dg.distinct_contents(c)).select(
        "sha256", "size", "digest", F.col("digest").isNotNull().alias("valid"))


def path_parts(file_versions: DataFrame) -> DataFrame:
    """Directory, base name and depth of every stored path."""
    p = F.col("filepath")
    return file_versions.select("project", "filepath").distinct().select(
        "project", "filepath", paths.dirname(p).alias("dirname"), paths.basename(p).alias("filename"),
        (F.length(p) - F.length(F.regexp_replace(p, "/", ""))).cast("bigint").alias("depth"))


def first_introduction(rows: DataFrame) -> DataFrame:
    """Where each distinct content of a project first entered history, and its spread."""
    r = live(rows)
    first = F.min(F.struct("committed_at", "commit_seq", "repo_url", "revision", "filepath"))
    return r.groupBy("project", "sha256").agg(
        first.alias("f"), F.count_distinct("repo_url").alias("n_repos"),
        F.count_distinct("revision").alias("n_revisions"), F.count_distinct("filepath").alias("n_paths"),
    ).select("project", "sha256", F.col("f.repo_url").alias("first_repo"), F.col("f.revision").alias("first_revision"),
             F.col("f.filepath").alias("first_path"), F.col("f.committed_at").alias("first_committed_at"),
             "n_repos", "n_revisions", "n_paths")


def repo_overlap(rows: DataFrame) -> DataFrame:
    """Shared and exclusive distinct contents of every repository pair of a project.

    Contents are first grouped by the exact set of repositories holding them,
    so pairs are expanded per distinct holder set, not per content.
    """
    held = live(rows).select("project", "repo_url", "sha256").distinct()
    sets = held.groupBy("project", "sha256").agg(F.array_sort(F.collect_set("repo_url")).alias("holders"))
    per_set = sets.groupBy("project", "holders").agg(F.count("*").alias("n"))
    a = per_set.select("project", "n", F.posexplode("holders").alias("i", "repo_a"), "holders")
    pairs = a.select("project", "n", "repo_a", F.explode(F.slice("holders", F.col("i") + 2, F.size("holders"))).alias("repo_b"))
    shared = pairs.groupBy("project", "repo_a", "repo_b").agg(F.sum("n").alias("shared"))
    sizes = held.groupBy("project", "repo_url").agg(F.count("*").alias("n"))
    out = shared.join(sizes.select("project", F.col("repo_url").alias("repo_a"), F.col("n").alias("na")),
                      ["project", "repo_a"]).join(
        sizes.select("project", F.col("repo_url").alias("repo_b"), F.col("n").alias("nb")), ["project", "repo_b"])
    only_a = F.col("na") - F.col("shared")
    only_b = F.col("nb") - F.col("shared")
    return out.select("project", "repo_a", "repo_b", F.col("shared").cast("bigint").alias("shared"),
                      only_a.cast("bigint").alias("only_a"), only_b.cast("bigint").alias("only_b"),
                      (F.col("shared") / (F.col("shared") + only_a + only_b)).alias("jaccard"))


def monthly_churn(rows: DataFrame) -> DataFrame:
    """Revisions, versions and never-seen contents per project and month."""
    r = live(rows).withColumn("month", F.trunc(F.to_date("committed_at"), "month"))
    base = r.groupBy("project", "month").agg(
        F.count_distinct("revision").alias("n_revisions"),
        F.count_distinct("repo_url", "revision", "filepath").alias("n_versions"))
    first = r.groupBy("project", "sha256").agg(F.min("committed_at").alias("t")).select(
        "project", F.trunc(F.to_date("t"), "month").alias("month"))
    new = first.groupBy("project", "month").agg(F.count("*").alias("n_new"))
    return base.join(new, ["project", "month"], "left").select(
        "project", "month", "n_revisions", "n_versions", F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"))


def ingest_lag(rows: DataFrame) -> DataFrame:
    """Landing delay per repository: max, lower median, late count."""
    # the times carry no zone; their plain difference does not depend on the session's
    wait = F.col("ingested_at") - F.col("committed_at")
    seconds = sum(F.extract(F.lit(unit), wait) * n for unit, n in
                  (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    lag = rows.select("repo_url", F.floor(seconds).cast("bigint").alias("lag"))
    stats = lag.groupBy("repo_url").agg(F.count("*").alias("n_rows"), F.max("lag").alias("max_lag_s"),
                                        F.count_if(F.col("lag") > LATE_SECONDS).alias("n_late"))
    med = lower_median(lag, ["repo_url"], "lag").withColumnRenamed("lag", "p50_lag_s")
    return stats.join(med, "repo_url").select("repo_url", "n_rows", "max_lag_s", "n_late", "p50_lag_s")


def unregistered_repos(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """History repositories missing from the registry or only registered disabled."""
    reg = registry.where(F.col("kind") == "project").groupBy("repo_url").agg(
        F.bool_or(F.coalesce("enabled", F.lit(False))).alias("on"))
    per = rows.groupBy("repo_url").agg(F.count("*").alias("n_rows"), F.count_distinct("revision").alias("n_revisions"))
    j = per.join(reg, "repo_url", "left")
    status = F.when(F.col("on").isNull(), "unregistered").when(~F.col("on"), "disabled")
    return j.select("repo_url", status.alias("status"), "n_rows", "n_revisions").where(F.col("status").isNotNull())


def cross_project_copies(rows: DataFrame) -> DataFrame:
    """Contents found in the history of at least two projects."""
    return live(rows).groupBy("sha256").agg(
        F.array_sort(F.collect_set("project")).alias("projects"), F.count_distinct("filepath").alias("n_paths"),
        F.min("committed_at").alias("first_committed_at")).where(F.size("projects") >= 2)


def hot_filenames(rows: DataFrame, top: int = HOT_NAMES) -> DataFrame:
    """The most shared file names per project: versions and distinct contents."""
    per = rows.withColumn("filename", paths.basename(F.col("filepath"))).groupBy("project", "filename").agg(
        F.count("*").alias("n_versions"), F.count_distinct("sha256").alias("n_contents"))
    w = Window.partitionBy("project").orderBy(F.desc("n_versions"), "filename")
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)


def revision_fanout(file_versions: DataFrame, compacted: DataFrame) -> DataFrame:
    """Per revision: repositories holding it, those with rows left after compaction, and these rows."""
    held = file_versions.groupBy("revision").agg(F.count_distinct("repo_url").alias("n_repos"))
    left = compacted.groupBy("revision").agg(F.count_distinct("repo_url").alias("n_surviving"), F.count("*").alias("n_rows"))
    return held.join(left, "revision", "left").select(
        "revision", "n_repos", F.coalesce("n_surviving", F.lit(0)).cast("bigint").alias("n_surviving"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def missing_patches(file_versions: DataFrame, patches: DataFrame, registry: DataFrame) -> DataFrame:
    """Changes of a project's main repository that a fork with the same file never got.

    The main repository has the lowest priority number.  A fork lacks a change
    when it held the file earlier and has, for that path, neither the revision,
    nor the resulting blob, nor an equal patch, at any time.  Each of these is an
    anti join on a key that includes the revision, blob or patch, so a path that
    every revision touches is spread.  Repeated rows change none of them, and each
    join reads only the rows of main repositories or of forks.
    """
    repos = registry.where((F.col("kind") == "project") & F.col("repo_url").isNotNull()).groupBy(
        "project", "repo_url").agg(F.min(priority_rank(F.col("priority"))).alias("rank"))
    main = repos.groupBy("project").agg(F.min(F.struct("rank", "repo_url"))["repo_url"].alias("main_repo"))
    forks = materialize(repos.join(main, "project").where("repo_url <> main_repo").select(
        "project", "main_repo", F.col("repo_url").alias("fork")))
    rows = materialize(file_versions.select("repo_url", "revision", F.col("filepath").alias("path"), "commit_seq", "blob_id"))
    patches = materialize(patches.select("repo_url", "revision", "path", "patch_fp"))

    def of(role: str, some: DataFrame) -> DataFrame:
        return some.withColumnRenamed("repo_url", role).join(forks.select(role), role, "left_semi")

    key = ["main_repo", "revision", "path"]
    of_main, recorded = (of("main_repo", some) for some in (rows, patches))
    of_fork, taken = (of("fork", some) for some in (rows, patches))
    changes = of_main.groupBy(*key).agg(F.max("commit_seq").alias("at")).join(recorded, key, "left_semi")
    held = of_fork.groupBy("fork", "path").agg(F.min("commit_seq").alias("since")).join(forks, "fork")
    open_ = changes.join(held, ["main_repo", "path"]).where("since < at").select("project", "fork", *key)

    open_ = materialize(open_.join(of_fork, ["fork", "path", "revision"], "left_anti"))
    same_blob = open_.join(of_main.select(*key, "blob_id"), key).join(of_fork, ["fork", "path", "blob_id"], "left_semi")
    same_patch = open_.join(recorded, key).join(taken, ["fork", "path", "patch_fp"], "left_semi")
    out = ["project", "fork", *key]
    return open_.join(same_blob.select(*out).unionAll(same_patch.select(*out)), out, "left_anti").select(
        "project", "fork", "main_repo", "revision", "path")


def merge_duplicates(rows: DataFrame) -> DataFrame:
    """Merge rows whose content at the same path appeared earlier in the project's history."""
    order = F.struct("is_merge", "commit_seq", "revision", "repo_url", "file_id")
    first = rows.groupBy("project", "filepath", "sha256").agg(F.min(order).alias("f"))
    j = rows.where("is_merge").join(first, ["project", "filepath", "sha256"])
    return j.where(order != F.col("f")).select(
        "file_id", "project", "filepath", F.col("f.repo_url").alias("first_repo"),
        F.col("f.revision").alias("first_revision"))


def blob_consistency(file_versions: DataFrame, segments_summary: DataFrame) -> DataFrame:
    """Recomputed git blob id of every version and whether its diff names that blob."""
    v = file_versions.select("file_id", "repo_url", "revision", "filepath", "blob_id",
                             git_blob_id(F.col("content")).alias("computed_blob")).distinct()
    seen = segments_summary.select("repo_url", "revision", F.col("path").alias("filepath"),
                                   F.col("post_blob").alias("blob_id")).distinct().withColumn("in_diff", F.lit(True))
    return v.join(seen, ["repo_url", "revision", "filepath", "blob_id"], "left").select(
        "file_id", "computed_blob", (F.col("computed_blob") == F.col("blob_id")).alias("blob_ok"),
        F.coalesce("in_diff", F.lit(False)).alias("in_diff"))


def name_contents(file_versions: DataFrame) -> DataFrame:
    """Distinct (project, filename, sha256) with a digest, over non-symlink versions."""
    fv = file_versions.where((F.col("file_mode") != SYMLINK) & (F.octet_length("content") >= dg.MIN_SIZE))
    rows = fv.select("project", paths.basename(F.col("filepath")).alias("filename"),
                     sha256_hex(F.col("content")).alias("sha256"), "content")
    d = dg.content_digests(dg.distinct_contents(rows)).where(F.col("digest").isNotNull())
    return rows.select("project", "filename", "sha256").distinct().join(d, "sha256")


def same_name_distances(contents: DataFrame, block: int = PAIR_BLOCK, limit: int | None = None) -> DataFrame:
    """All pairs of distinct same-named contents of a project, with their distance.

    The output is quadratic per name by definition; to spread it, each
    (project, filename) block is cut into ``nb`` sub-blocks of about
    ``block`` contents, and every sub-block pair (k1 <= k2) is its own join
    key, so a hot name is many tasks.  A content of sub-block b joins as the
    lower side of (b, b..nb-1) and as the upper side of (0..b, b), so each
    cross-block pair meets exactly once and each sub-block meets itself once.
    With a ``limit``, only pairs at most that far apart become rows.
    """
    digest = dg.digest_struct(F.col("digest")) if limit is None else F.col("digest")
    c = contents.select("project", "filename", "sha256", digest.alias("d"))
    size = c.groupBy("project", "filename").agg(F.ceil(F.count("*") / block).cast("int").alias("nb"), F.count("*").alias("n"))
    size = size.where("n > 1").drop("n")
    c = c.join(size, ["project", "filename"]).withColumn("blk", F.pmod(F.xxhash64("sha256"), F.col("nb")).cast("int"))
    lower = c.select("project", "filename", F.col("sha256").alias("s1"), F.col("d").alias("d1"),
                     F.col("blk").alias("k1"), F.explode(F.sequence("blk", F.col("nb") - 1)).alias("k2"))
    upper = c.select("project", "filename", F.col("sha256").alias("s2"), F.col("d").alias("d2"),
                     F.col("blk").alias("k2"), F.explode(F.sequence(F.lit(0), "blk")).alias("k1"))
    if limit is None:
        pairs = lower.join(upper, ["project", "filename", "k1", "k2"]).withColumn(
            "distance", dg.struct_distance(F.col("d1"), F.col("d2")))
    else:
        pairs = dg.near_in_blocks(lower.withColumnRenamed("d1", "digest"), upper.withColumnRenamed("d2", "digest"), limit)
    a_first = F.col("s1") < F.col("s2")
    pairs = pairs.where((F.col("k1") < F.col("k2")) | a_first)
    return pairs.select(
        "project", "filename",
        F.when(a_first, F.col("s1")).otherwise(F.col("s2")).alias("sha_a"),
        F.when(a_first, F.col("s2")).otherwise(F.col("s1")).alias("sha_b"),
        "distance")


def near_duplicate_groups(contents: DataFrame, distances: DataFrame, limit: int = NEAR_COPY) -> DataFrame:
    """Connected components of same-named contents within ``limit`` of each other.

    Parent-pointer components with hooking and shortcutting (FastSV, Zhang,
    Azad and Hu, 2020): every node points at a parent no larger than itself;
    each round hooks nodes and their parents onto the least grandparent seen
    across an edge, and shortcuts each node to its grandparent.  A chain of
    near copies is resolved in about log2(length) rounds.  When no parent
    changes, every node points at the least sha256 of its component.  Nodes
    and edges are stored once, so no round recomputes digests or distances;
    hot roots are met by partial aggregation and AQE's skew-join split.
    """
    key = ["project", "filename"]
    nodes = materialize(contents.select(*key, "sha256").distinct())
    e = distances.where(F.col("distance") <= limit)
    # both directions from one row, so the all-pairs distances are evaluated once
    ways = F.array(F.struct(F.col("sha_a").alias("u"), F.col("sha_b").alias("v")),
                   F.struct(F.col("sha_b").alias("u"), F.col("sha_a").alias("v")))
    edges = materialize(e.select(*key, F.inline(ways)))
    parents = nodes.select(*key, F.col("sha256").alias("node"), F.col("sha256").alias("parent"))

    def step(f: DataFrame) -> DataFrame:
        # every parent is itself a node, so the inner join keeps every node
        gf = f.join(f.select(*key, F.col("node").alias("parent"), F.col("parent").alias("gp")), [*key, "parent"])
        seen = edges.join(gf.select(*key, F.col("node").alias("v"), "gp"), [*key, "v"]).groupBy(
            *key, F.col("u").alias("node")).agg(F.min("gp").alias("mn"))
        with_seen = gf.join(seen, [*key, "node"], "left")
        hooks = with_seen.where(F.col("mn").isNotNull()).groupBy(*key, F.col("parent").alias("node")).agg(
            F.min("mn").alias("hk"))
        nxt = with_seen.join(hooks, [*key, "node"], "left").select(
            *key, "node", "parent",
            F.least("parent", "gp", F.coalesce("mn", "parent"), F.coalesce("hk", "parent")).alias("new"))
        return nxt.select(*key, "node", F.col("new").alias("parent"), (F.col("new") < F.col("parent")).alias(CHANGED))

    final = fixpoint(parents, step).select(*key, F.col("node").alias("sha256"), F.col("parent").alias("label"))
    sizes = final.groupBy(*key, "label").agg(F.count("*").alias("group_size"))
    return final.join(sizes, [*key, "label"]).select(*key, "sha256", F.col("label").alias("group_id"), "group_size")


