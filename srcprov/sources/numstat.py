"""Change lists: ``ADDED<TAB>DELETED<TAB>path`` lines per (repo, revision)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# decimal counts, then the path verbatim (it may hold tabs and blanks)
TEXT_LINE = r"^([0-9]+)\t([0-9]+)\t((?s).+)$"
BINARY_LINE = r"^-\t-\t((?s).+)$"


def read_numstat(numstat_lines: DataFrame) -> DataFrame:
    """Text-file changes: one row per well-formed decimal line.

    Binary lines (``-`` counts) and malformed lines give no row; repeated
    lines each give a row.
    """
    line = F.col("line")
    return numstat_lines.where(line.rlike(TEXT_LINE)).select(
        "repo_url",
        "revision",
        "line_no",
        F.regexp_extract(line, TEXT_LINE, 1).cast("bigint").alias("added"),
        F.regexp_extract(line, TEXT_LINE, 2).cast("bigint").alias("deleted"),
        F.regexp_extract(line, TEXT_LINE, 3).alias("path"),
    )


def changed_paths(numstat_lines: DataFrame) -> DataFrame:
    """Distinct (repo_url, revision, path) of text changes, for semi joins."""
    return read_numstat(numstat_lines).select("repo_url", "revision", "path").distinct()


def changed_files(numstat_lines: DataFrame) -> DataFrame:
    """Per (repo, revision): changed files, distinct text files and text share."""
    line = F.col("line")
    is_text = line.rlike(TEXT_LINE)
    is_change = is_text | line.rlike(BINARY_LINE)
    return (
        numstat_lines.groupBy("repo_url", "revision")
        .agg(
            F.count_if(is_change).alias("n_changed"),
            F.count_distinct(F.when(is_text, F.regexp_extract(line, TEXT_LINE, 3))).alias("n_text"),
        )
        .withColumn("text_share", F.when(F.col("n_changed") > 0,
                                         F.col("n_text").cast("double") / F.col("n_changed")))
    )
