"""Exact content identities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(content: Column) -> Column:
    """Lower-case hex SHA-256 of the bytes."""
    return F.sha2(content, 256)


def git_blob_id(content: Column) -> Column:
    """Git blob id: SHA-1 of ``'blob ' + decimal length + NUL + bytes``."""
    header = F.concat(F.lit("blob "), F.octet_length(content).cast("string"))
    return F.sha1(F.concat(F.encode(header, "UTF-8"), F.unhex(F.lit("00")), content))
