"""Order-free and ordered fingerprints of line collections as plain aggregates.

A multiset hash is the sum of per-element 64-bit hashes; it is distributive,
so it aggregates map-side like ``sum`` and never collects a group's lines
into one list.  Two independent hashes are summed in 32-bit halves (no
overflow under ANSI arithmetic) and the four sums are hashed once more into
a 40-hex-digit value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK32 = 0xFFFFFFFF


def _halves(h: Column) -> tuple[Column, Column]:
    return h.bitwiseAND(F.lit(MASK32)), F.shiftrightunsigned(h, 32)


def multiset_parts(element: Column, weight: Column | None = None, prefix: str = "") -> list[Column]:
    """Aggregate expressions whose values identify the multiset of ``element``.

    Named ``<prefix>__n`` and ``<prefix>__h0..3``, so several multisets can
    share one aggregate; :func:`finish` with the same prefix reads them.
    """
    w = F.lit(1) if weight is None else weight
    h1 = F.xxhash64(element)
    h2 = F.xxhash64(F.lit("srcprov-second-hash"), element)
    parts = [*_halves(h1), *_halves(h2)]
    return [F.sum(w.cast("bigint")).alias(f"{prefix}__n")] + [F.sum(p * w).alias(f"{prefix}__h{i}")
                                                                for i, p in enumerate(parts)]


def finish(prefix: str = "") -> Column:
    """Hex fingerprint from the aggregated parts of :func:`multiset_parts`.

    Missing parts (a group with no element, met through an outer join) count
    as zero, which is the fingerprint of the empty multiset.
    """
    cols = [F.coalesce(F.col(f"{prefix}__n"), F.lit(0))] + [
        F.coalesce(F.col(f"{prefix}__h{i}"), F.lit(0)) for i in range(4)]
    return F.sha1(F.concat_ws(":", *[c.cast("string") for c in cols]))
