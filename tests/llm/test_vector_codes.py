"""Vector codes against k-means that compares every part with every entry."""

from hashlib import sha256

import numpy as np
import pytest

from srcprov.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks of rows (id, vector), in Python integers."""
    rows = sorted(rows)
    cut = [[[int(x) for x in np.floor(np.array(p, np.float64) * 256)] for p in np.split(np.array(v), parts)] for _, v in rows]
    books = [[c[k] for c in cut[:entries]] for k in range(parts)]
    for last in range(rounds + 1):
        found = [[min((sum((x - y) ** 2 for x, y in zip(c[k], e)), i) for i, e in enumerate(books[k])) for k in range(parts)]
                 for c in cut]
        if last == rounds:
            return {i: (bytes(j for _, j in f), sum(d for d, _ in f)) for (i, _), f in zip(rows, found)}, books
        for k in range(parts):
            for i in range(len(books[k])):
                mine = [c[k] for c, f in zip(cut, found) if f[k][1] == i]
                if mine:
                    books[k][i] = [sum(column) // len(mine) for column in zip(*mine)]


@pytest.mark.parametrize("parts,entries,rounds", [(16, 64, 2), (4, 5, 3), (2, 1, 1), (8, 256, 4)])
def test_codes_equal_plain_k_means(spark, parts, entries, rounds):
    rng = np.random.default_rng(parts)
    centres = rng.normal(size=(9, 32)) * 0.3
    vectors = np.round(centres[rng.integers(0, 9, 300)] + rng.normal(size=(300, 32)) * 0.02, 2)  # rounded, so that ties occur
    rows = [(int(i) * 7 % 1009, [float(x) for x in v]) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([(i, v, i % 3) for i, v in rows], "vec_id bigint, embedding array<double>, label int")
    found, books = vector_codes.compress_vectors(frame.repartition(5), parts, entries, rounds)
    want, plain = plain_codes(rows, parts, entries, rounds)
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.collect()} == want
    assert books.tolist() == plain


def test_balls_skip_nothing_that_is_nearer():
    rng = np.random.default_rng(1)
    for spread in (1, 30, 4000, 1 << 23):
        points, entries = rng.integers(-spread, spread + 1, (500, 4)), rng.integers(-spread, spread + 1, (40, 4))
        entries[7] = entries[3]
        want = vector_codes.nearest(points, entries)
        plain = ((points[:, None] - entries[None]) ** 2).sum(2)
        assert (want[0] == plain.argmin(1)).all() and (want[1] == plain.min(1)).all()
        for before in (want[0], rng.integers(0, 40, 500)):
            found = vector_codes.nearest_from(points, entries, before)
            assert (found[0] == want[0]).all() and (found[1] == want[1]).all()


def test_report_of_odd_vectors(spark):
    """Vectors made up for the test: missing, broken and far-off ones, repeated ids and labels without a name."""
    good = [0.5 / (k + 1) for k in range(16)]
    rows = [(1, good, None, 5), (2, [-x for x in good], None, 5), (2, good, 1, 5), (None, [1e30] * 16, 2, 5), (3, None, 1, 5),
            (4, [float("nan"), *good[1:]], 1, 5), (5, [None, *good[1:]], 1, 5), (6, [float("inf"), *good[1:]], 1, 5), (7, [], 1, 5),
            (8, good * 2, 1, 5)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, code int")
    found = vector_codes.code_report(frame).collect()
    assert sorted(r.vec_id or 0 for r in found) == [0, 1, 2, 2]
    assert len({r.codebooks_sha256 for r in found}) == 1 and all(len(r.code) == 32 for r in found)
    empty = vector_codes.code_report(frame.limit(0))
    assert empty.count() == 0 and empty.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]


def test_report_adds_up_labels_and_names_its_codebooks(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=16)], [None, 1, 2][i % 3]) for i in range(200)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    want, books = plain_codes([r[:2] for r in rows], 16, 64, 2)
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    total = [sum(want[i][1] for i in range(k, 200, 3)) for k in range(3)]
    assert sorted(map(tuple, vector_codes.code_report(frame).collect())) == [
        (i, want[i][0].hex(), want[i][1], total[i % 3], digest) for i in range(200)]
