"""Fixpoint loops over DataFrames with lineage cut in the shared checkpoint folder.

Used where the answer is a closure (rename chains, process trees, connected
components).  Each round is a join of the state against the edge table; the
step marks the rows it changed, so the Spark driver only asks whether the stored
round holds a marked row (a scan of the checkpoint, no extra join).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from srcprov.session import checkpoint_dir

CHANGED = "__changed"


def fixpoint(state: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step`` until a round changes nothing.

    ``step(cur)`` returns the next state with a boolean column ``__changed``
    that is true on rows that differ from ``cur`` (new or updated rows); it must
    move towards an end, since there is no limit of rounds.
    Every round's state is checkpointed (reliable, shared folder), so lineage
    and plan size stay constant however many rounds the data needs.
    """
    checkpoint_dir(state.sparkSession)
    cur = state.checkpoint(eager=True)
    while True:
        nxt = step(cur).checkpoint(eager=True)
        if nxt.where(CHANGED).isEmpty():
            return nxt.drop(CHANGED)
        cur = nxt.drop(CHANGED)
