"""The tree of shared beginnings against a tree of Python tuples."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from srcprov.llm import conversation_tree
from srcprov.llm.conversation_tree import prefix_tree


def plain_tree(turns, more=()):
    """The same rows from turns (conv_id, turn, role, text), with every beginning as a tuple."""
    told = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in turns:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: [t[2:] for t in sorted(v)] for c, v in told.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, v in told.items():
        ends[tuple(v)].append(c)
        for d in range(len(v) + 1):
            members[tuple(v[:d])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", k[-1][1])) if k else 0
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(m) - 1) * words
    return sorted(((min(m), len(k), min(members[k[:-1]]) if k else None, len(m), children[k], leaves[k], saved[k],
                    sha256(",".join(map(str, sorted(ends[k]))).encode()).hexdigest()) for k, m in members.items()), key=str)


def turns_of(spark, rows):
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")


@pytest.mark.parametrize("chunk,listed", [(1 << 16, 512), (5, 2)])
def test_tree_equals_plain_one(spark, monkeypatch, chunk, listed):
    """Invented conversations: families that part at any depth, one of 200 turns, ties, nulls and repeated turns."""
    monkeypatch.setattr(conversation_tree, "CHUNK", chunk)
    monkeypatch.setattr(conversation_tree, "LISTED", listed)
    rng = random.Random(6)
    rows = [(1000, None, None, "opening words"), (1000, 3, "user", None), (1000, 3, "user", None), (1000, 3, "bot", "x\ty\x1fz"),
            (None, 1, "user", "no conversation"), (-7, 1, "user", "t0 word"), (-7, -2, "", "")]
    for conv in range(60):
        length = 200 if conv == 11 else rng.choice([1, 3, 8, 9, 16, 17, 70])
        part = rng.randint(0, length) if conv % 5 else length
        rows += [(conv, t, "user", f"t{t} " + "word " * (t % 4) + (f"own {conv}" if t >= part else "")) for t in range(length)]
    rng.shuffle(rows)
    found = prefix_tree(turns_of(spark, rows), spark.createDataFrame([(5,), (77_000,), (None,)], "conv_id bigint"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_tree(rows, [5, 77_000])


def test_tables_without_turns(spark):
    none = turns_of(spark, [])
    assert prefix_tree(none).count() == 0
    assert [tuple(r)[:4] for r in prefix_tree(none, spark.range(3, 6).toDF("conv_id")).collect()] == [(3, 0, None, 3)]
