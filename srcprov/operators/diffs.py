"""Revision diff logs: segments, per-segment flags, merge flags, patch fingerprints.

A diff log is ``git show`` text per (repo, revision), one row per line with
``line_no`` giving order.  Segment numbers are a running count of
``diff --git`` markers, computed with the chunked scan of
:mod:`srcprov.functions.ordered` so a huge revision is not one task; every
per-segment fact is then a plain aggregate.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from srcprov.functions.fingerprint import finish, multiset_parts
from srcprov.functions.ordered import running_sums
from srcprov.session import materialize
from srcprov.sources.numstat import changed_paths

MARKER = "diff --git a/"
REV = ["repo_url", "revision"]
#: How the lines begin that say what a segment does to its file; the changed lines themselves begin otherwise.
HEADS = [MARKER, "index ", "deleted file mode", "new file mode", "+++ b/", "@@", "Binary files"]


def _is_head(line: Column) -> Column:
    return reduce(or_, (line.startswith(h) for h in HEADS))


def _is_body(line: Column) -> Column:
    return ((line.startswith("+") | line.startswith("-"))
            & ~line.startswith("+++ ") & ~line.startswith("--- "))


def segment_heads(diff_lines: DataFrame) -> DataFrame:
    """The lines that :func:`summarize_segments` looks at.

    Segments have the same numbers and summaries without the others, which are
    most of a diff log and need not be sorted for them.
    """
    return diff_lines.where(_is_head(F.col("line")))


def segment_diffs(diff_lines: DataFrame) -> DataFrame:
    """Every line inside a segment, with its segment number (1, 2, ...)."""
    counted = running_sums(diff_lines, REV, "line_no", {
        "seg": F.col("line").startswith(MARKER).cast("int"),
        "body_idx": _is_body(F.col("line")).cast("int"),
    }, rows=diff_lines.count())
    return counted.where(F.col("seg") > 0)


def _marker_path(line: Column) -> Column:
    """New path of a ``diff --git a/P b/Q`` line.

    When both halves are equal (no rename) the split is taken at the middle,
    so a ' b/' inside the path does not confuse it; otherwise at the last ' b/'.
    """
    rest = F.substring(line, F.lit(len(MARKER) + 1), F.length(line))
    n = F.length(rest)
    half = F.floor((n - 3) / 2).cast("int")
    left = F.substring(rest, F.lit(1), half)
    mid = F.substring(rest, half + 1, F.lit(3))
    right = F.substring(rest, half + 4, n)
    symmetric = (n >= 3) & ((n - 3) % 2 == 0) & (mid == " b/") & (left == right)
    return F.when(symmetric, right).otherwise(F.regexp_extract(line, r"(?s)^diff --git a/(.*) b/(.*)$", 2))


SUMMARY = ["path", "post_blob", "is_delete", "is_new", "is_symlink", "has_plus", "has_hunk", "is_binary", "mode_only"]


def summarize_segments(segments: DataFrame) -> DataFrame:
    """One row per segment: path, post-image blob and change flags."""
    return segment_facts(segments).select(*REV, "seg", *SUMMARY)


def segment_facts(segments: DataFrame) -> DataFrame:
    """:func:`summarize_segments` plus ``first_body``, the revision-wide index of the segment's first body line."""
    line = F.col("line")
    idx = line.startswith("index ")
    agg = segments.groupBy(*REV, "seg").agg(
        F.min_by(F.when(line.startswith(MARKER), line), F.when(line.startswith(MARKER), F.col("line_no"))).alias("marker"),
        F.min_by(F.when(idx, line), F.when(idx, F.col("line_no"))).alias("index_line"),
        F.bool_or(line.startswith("deleted file mode")).alias("is_delete"),
        F.bool_or(line.startswith("new file mode")).alias("is_new"),
        F.bool_or(line.startswith("new file mode 120000") | (idx & line.endswith(" 120000"))).alias("is_symlink"),
        F.bool_or(line.startswith("+++ b/")).alias("has_plus"),
        F.bool_or(line.startswith("@@")).alias("has_hunk"),
        F.bool_or(line.startswith("Binary files")).alias("is_binary"),
        F.bool_or(idx).alias("has_index"),
        F.min(F.when(_is_body(line), F.col("body_idx"))).alias("first_body"),
    )
    post = F.regexp_extract(F.col("index_line"), r"^index [^ ]*\.\.([^ ]+)", 1)
    return agg.select(
        *REV, "seg", _marker_path(F.col("marker")).alias("path"),
        F.when(post != "", post).alias("post_blob"),
        "is_delete", "is_new", "is_symlink", "has_plus", "has_hunk", "is_binary", (~F.col("has_index")).alias("mode_only"),
        "first_body")


def merge_flags(diff_lines: DataFrame) -> DataFrame:
    """'merge' when a ``Merge:`` header line comes before the first segment."""
    line = F.col("line")
    agg = diff_lines.groupBy(*REV).agg(
        F.min(F.when(line.startswith("Merge:"), F.col("line_no"))).alias("merge_at"),
        F.min(F.when(line.startswith("diff --git"), F.col("line_no"))).alias("diff_at"))
    is_merge = F.col("merge_at").isNotNull() & (F.col("diff_at").isNull() | (F.col("merge_at") < F.col("diff_at")))
    return agg.select(*REV, F.when(is_merge, "merge").otherwise("normal").alias("revision_type"))


def interesting_patches(summary: DataFrame, numstat_lines: DataFrame) -> DataFrame:
    """Segments worth fingerprinting: text changes to listed files, no delete/symlink/mode-only."""
    return kept_segments(summary, numstat_lines).select(*REV, "seg", "path", "post_blob")


def kept_segments(facts: DataFrame, numstat_lines: DataFrame) -> DataFrame:
    """Segments worth fingerprinting, with every column of ``facts``."""
    keep = facts.where(~F.col("is_delete") & ~F.col("is_symlink") & F.col("has_plus"))
    return keep.join(changed_paths(numstat_lines), [*REV, "path"], "left_semi")


def revision_status(diff_lines: DataFrame, kept: DataFrame) -> DataFrame:
    """content / deleted / empty for every (repo, revision) of the diff log."""
    has_index = diff_lines.groupBy(*REV).agg(F.bool_or(F.col("line").startswith("index ")).alias("has_index"))
    content = kept.select(*REV).distinct().withColumn("has_content", F.lit(True))
    return has_index.join(content, REV, "left").select(
        *REV, F.when(F.col("has_content"), "content").when(F.col("has_index"), "deleted").otherwise("empty").alias("status"))


def net_fingerprints(diff_lines: DataFrame, numstat_lines: DataFrame) -> DataFrame:
    """What every kept segment changes in the end, as one fingerprint of lines with their net counts.

    A line that a patch only moves is removed and added again, which cancels
    out, as it does in the order-free difference of two files.  Segments that
    change nothing but order or white space give no row.
    """
    line = F.col("line")
    kept = kept_segments(summarize_segments(segment_diffs(segment_heads(diff_lines))), numstat_lines).select(*REV, "seg", "path")
    segs = segment_diffs(diff_lines.where(line.startswith(MARKER) | _is_body(line)))
    text = F.regexp_replace("line", r"\s", "")
    net = segs.where(_is_body(F.col("line"))).groupBy(*REV, "seg", F.substr(text, F.lit(2)).alias("body")).agg(
        F.sum(F.when(text.startswith("+"), 1).otherwise(-1)).alias("delta")).where("delta <> 0")
    signed = F.concat(F.when(F.col("delta") > 0, "+").otherwise("-"), F.col("body"))
    return kept.join(net.groupBy(*REV, "seg").agg(*multiset_parts(signed, F.abs("delta"))), [*REV, "seg"]).select(
        *REV, "path", finish().alias("net_fp"))


def patch_fingerprints(diff_lines: DataFrame, numstat_lines: DataFrame) -> DataFrame:
    """Ordered and order-free fingerprints of every kept segment's body lines.

    Body lines start '+' or '-' (not '+++ '/'--- ') and are compared with
    all white space removed.  ``patch_fp`` hashes (position, line) pairs,
    ``line_fp`` the lines alone; both are sums of hashes, so one partial
    aggregate per segment computes both and nothing is collected per
    segment.  Of the kept segments of one file in a revision only the first
    counts, so it is picked (one narrow row each, stored once) before its
    lines are read; the diff log is scanned once for that, with only the sign
    of each body line, and once for the body lines.
    """
    line = F.col("line")
    signs = diff_lines.where(_is_head(line) | _is_body(line)).withColumn(
        "line", F.when(_is_body(line), F.left(line, F.lit(1))).otherwise(line))
    facts = segment_facts(segment_diffs(signs))
    first = kept_segments(facts, numstat_lines).groupBy(*REV, "path").agg(F.min(F.struct("seg", "first_body")).alias("first"))
    kept = materialize(first.select(*REV, "path", "first.*"))
    segs = segment_diffs(diff_lines.where(line.startswith(MARKER) | _is_body(line)))
    lines = segs.where(_is_body(F.col("line"))).join(kept, [*REV, "seg"]).select(
        *REV, "seg", "path", F.regexp_replace("line", r"\s", "").alias("text"),
        (F.col("body_idx") - F.col("first_body")).alias("pos"))
    parts = lines.groupBy(*REV, "seg", "path").agg(
        *multiset_parts(F.concat_ws("#", F.col("pos").cast("string"), F.col("text")), prefix="o"),
        *multiset_parts(F.col("text"), prefix="u"))
    # a kept segment without body lines gets the fingerprint of the empty patch
    bare = kept.where(F.col("first_body").isNull()).select(*REV, "seg", "path")
    return parts.unionByName(bare, allowMissingColumns=True).select(
        *REV, "path", finish("o").alias("patch_fp"), finish("u").alias("line_fp"))
