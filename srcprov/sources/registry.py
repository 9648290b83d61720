"""Repository registry and trusted-source settings.

The registry is a small dimension table (one row per configuration section).
Joins against it are left to Spark's size-based planning: the scan's file
size is known, so it is broadcast while it stays under the broadcast
threshold and shuffled like any other table beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank given to a missing priority: after every real number.
NO_PRIORITY = 1 << 31


def priority_rank(col: Column) -> Column:
    """Priority as a sortable number; missing ranks last (two missing are equal)."""
    return F.coalesce(col.cast("bigint"), F.lit(NO_PRIORITY))


def _with_defaults(sections: DataFrame, project: Column, repo_url: Column) -> DataFrame:
    return sections.select(
        "section", project.alias("project"), repo_url.alias("repo_url"), "priority",
        F.coalesce("enabled", F.lit(False)).alias("enabled"),
        F.coalesce("trusted", F.lit(False)).alias("trusted"),
        F.coalesce("ignore_dirs", F.array().cast("array<string>")).alias("ignore_dirs"),
    )


def load_repos(registry: DataFrame) -> DataFrame:
    """One row per ``project`` section with defaults applied.

    ``enabled``/``trusted`` default to false, ``ignore_dirs`` to an empty list,
    a missing priority stays null (ranked last by :func:`priority_rank`).
    A project section without ``repo_url`` or ``project`` fails the job.
    """
    proj = registry.where(F.col("kind") == "project")
    bad = F.col("repo_url").isNull() | F.col("project").isNull()
    msg = F.concat(F.lit("registry project section without repo_url or project: "),
                   F.coalesce(F.col("section"), F.lit("?")))
    # the check is a filter, so it runs however the result is consumed (a count prunes every column)
    checked = proj.where(F.when(bad, F.raise_error(msg)).otherwise(F.lit(True)))
    return _with_defaults(checked, F.col("project"), F.col("repo_url"))


def repo_dim(registry: DataFrame, strict: bool = False) -> DataFrame:
    """One row per registered repo_url (a URL may sit in several sections).

    priority = lowest number (null only if every section lacks one),
    trusted/enabled = any section says so, ignore_dirs = union of entries.
    With ``strict`` a project section without repo_url or project fails the
    job (the ingest requires a clean registry); otherwise a section without
    repo_url, which can match no repository, is skipped, and a section
    without a project name still registers its URL.
    """
    if strict:
        sections = load_repos(registry)
    else:
        sections = _with_defaults(registry.where((F.col("kind") == "project") & F.col("repo_url").isNotNull()),
                                  F.col("project"), F.col("repo_url"))
    return (
        sections
        .groupBy("repo_url")
        .agg(
            F.min("priority").alias("priority"),
            F.bool_or("trusted").alias("trusted"),
            F.bool_or("enabled").alias("enabled"),
            F.array_distinct(F.flatten(F.collect_list("ignore_dirs"))).alias("ignore_dirs"),
            F.min("project").alias("reg_project"),
        )
        .withColumn("registered", F.lit(True))
    )


def parse_trusted(settings: DataFrame) -> DataFrame:
    """Split each ``package|origin:package|origin`` setting into pairs.

    A setting with an empty value or any entry that is not exactly two
    non-empty ``|``-separated parts is rejected whole: one row with null
    package/origin and ``error = 'malformed'``.  Valid settings give one row
    per distinct (package, origin) with a null error.
    """
    parts = F.transform(F.split(F.col("trusted"), ":"), lambda e: F.split(e, r"\|"))
    ok = (F.coalesce(F.col("trusted"), F.lit("")) != "") & F.forall(
        parts, lambda p: (F.size(p) == 2) & (p[0] != "") & (p[1] != ""))
    marked = settings.select("setting_id", parts.alias("parts"), ok.alias("ok"))
    good = (
        marked.where("ok")
        .select("setting_id", F.explode("parts").alias("p"))
        .select("setting_id", F.col("p")[0].alias("package"), F.col("p")[1].alias("origin"))
        .distinct()
        .withColumn("error", F.lit(None).cast("string"))
    )
    bad = marked.where(~F.col("ok")).select(
        "setting_id",
        F.lit(None).cast("string").alias("package"),
        F.lit(None).cast("string").alias("origin"),
        F.lit("malformed").alias("error"),
    )
    return good.unionByName(bad)


def trusted_pairs(settings: DataFrame) -> DataFrame:
    """Distinct accepted (package, origin) pairs over all settings."""
    return parse_trusted(settings).where(F.col("error").isNull()).select("package", "origin").distinct()
