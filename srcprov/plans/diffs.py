"""Diff-log jobs: segments, flags, statuses and patch fingerprints of revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from srcprov.operators import diffs as ops
from srcprov.sources import numstat
from srcprov.sources.tables import Tables


def read_numstat(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed text-file change-list lines."""
    return numstat.read_numstat(Tables(spark, folder).numstat_lines)


def changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Changed and text files per revision."""
    return numstat.changed_files(Tables(spark, folder).numstat_lines)


def merge_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Merge or normal, per revision of the diff log."""
    return ops.merge_flags(Tables(spark, folder).diff_lines)


def segment_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """Diff lines tagged with their segment number."""
    return ops.segment_diffs(Tables(spark, folder).diff_lines).select("repo_url", "revision", "line_no", "seg", "line")


def summarize_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per-segment path, blob and flags."""
    return ops.summarize_segments(ops.segment_diffs(ops.segment_heads(Tables(spark, folder).diff_lines)))


def interesting_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Segments worth fingerprinting."""
    t = Tables(spark, folder)
    return ops.interesting_patches(ops.summarize_segments(ops.segment_diffs(ops.segment_heads(t.diff_lines))), t.numstat_lines)


def revision_status(spark: SparkSession, folder: str) -> DataFrame:
    """content / deleted / empty per revision."""
    t = Tables(spark, folder)
    kept = ops.interesting_patches(ops.summarize_segments(ops.segment_diffs(ops.segment_heads(t.diff_lines))), t.numstat_lines)
    return ops.revision_status(t.diff_lines, kept)


def patch_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Patch fingerprints of every kept (revision, file)."""
    t = Tables(spark, folder)
    return ops.patch_fingerprints(t.diff_lines, t.numstat_lines)
