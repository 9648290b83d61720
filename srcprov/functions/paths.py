"""Path expressions: base name, directory, source-file extensions, normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source-file extensions (lower case) counted by snapshot comparison.
SOURCE_EXTENSIONS = [
    ".c", ".cc", ".cpp", ".cxx", ".c++", ".h", ".hh", ".hpp", ".hxx", ".l", ".qml", ".s", ".txx",
    ".y", ".dts", ".dtsi", ".cs", ".groovy", ".java", ".jsp", ".scala", ".as", ".js", ".php", ".py",
]


def basename(path: Column) -> Column:
    """Text after the last '/', the whole path when there is none."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def dirname(path: Column) -> Column:
    """Text before the last '/', '' when there is none."""
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def source_extension(path: Column) -> Column:
    """Lower-case listed extension of the file name, or null.

    None of the listed extensions holds a dot after its first character, so
    the longest listed suffix that matches is the text from the last dot.
    """
    ext = F.lower(F.regexp_extract(basename(path), r"(\.[^.]*)$", 1))
    return F.when(ext.isin(SOURCE_EXTENSIONS), ext)


def normalize(path: Column) -> Column:
    """Clean an absolute path: drop '.' and empty parts, '..' removes one part.

    A fold over the '/'-separated parts with Catalyst higher-order functions;
    '..' never climbs above '/'.
    """
    parts = F.split(path, "/")
    stack = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda acc, p: F.when((p == "") | (p == "."), acc)
        .when(p == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(p))),
    )
    return F.concat(F.lit("/"), F.array_join(stack, "/"))


def after_move(up: Column, parts: Column, then_up: Column, then_parts: Column) -> tuple[Column, Column]:
    """Two relative moves as one: levels to climb, and the parts of the path added below that.

    The second move first climbs over what the first one added.
    """
    kept = F.size(parts) - then_up
    return up + F.greatest(-kept, F.lit(0)), F.concat(F.slice(parts, 1, F.greatest(kept, F.lit(0))), then_parts)


def join_cwd(cwd: Column, arg: Column) -> Column:
    """Absolute form of a path argument: relative ones are joined to ``cwd``."""
    return F.when(arg.startswith("/"), arg).otherwise(F.concat(cwd, F.lit("/"), arg))


def under(path: Column, base: Column) -> Column:
    """``path`` is ``base`` or lies below it (directory-aware prefix test)."""
    return (path == base) | path.startswith(F.concat(base, F.lit("/")))
