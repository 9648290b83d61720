"""Conservation laws between the verify and compare jobs and their summaries."""

import collections

import pytest

from srcprov.plans import verify
from srcprov.sources.tables import Tables

CLASSES = ["known", "exact", "exactuntrusted", "notexact", "undetermined", "nomatch"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_verify_classes_partition_the_drop_and_score_adds_up(spark, name):
    from helpers import DATA
    folder = f"{DATA}/{name}"
    verdicts = verify.verify_drop(spark, folder).collect()
    scan = Tables(spark, folder).scan_files
    files = scan.where("not is_symlink and octet_length(content) > 0").count()
    assert len(verdicts) == files == len({v.scan_file_id for v in verdicts})
    per = collections.defaultdict(lambda: collections.Counter())
    score = collections.Counter()
    for v in verdicts:
        assert v.verdict in CLASSES
        per[v.scan_id][v.verdict] += 1
        assert (v.distance is None) == (v.verdict not in ("exact", "notexact"))
        assert (v.match_repo is None) == (v.verdict not in ("exact", "notexact"))
        if v.verdict == "exact":
            assert v.distance == 0
        score[v.scan_id] += {"notexact": v.distance or 0, "nomatch": 400, "undetermined": 400}.get(v.verdict, 0)
    for r in verify.verify_scorecard(spark, folder).collect():
        assert r.n_files == sum(per[r.scan_id].values())
        assert [getattr(r, f"n_{c}") for c in CLASSES] == [per[r.scan_id][c] for c in CLASSES]
        assert r.score == score[r.scan_id]
    near = {r.scan_file_id: r.distance for r in verify.nearest_upstream(spark, folder).collect()}
    assert near == {v.scan_file_id: v.distance for v in verdicts if v.verdict == "notexact"}
    prov = {(r.scan_id, r.match_repo): (r.n_exact, r.n_near) for r in verify.drop_provenance(spark, folder).collect()}
    want = collections.Counter()
    for v in verdicts:
        if v.verdict in ("exact", "notexact"):
            want[(v.scan_id, v.match_repo, v.verdict)] += 1
    assert prov == {k: (want[(*k, "exact")], want[(*k, "notexact")]) for k in {(a, b) for a, b, _ in want}}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_verdicts_without_digest_match_sql(spark, name):
    from helpers import DATA
    from helpers import duck_rows
    folder = f"{DATA}/{name}"
    want = {r[0]: r for r in duck_rows(folder, verify.EXACT_VERDICTS_SQL)}
    got = {r.scan_file_id: tuple(r) for r in verify.verify_drop(spark, folder).collect()}
    assert set(got) == set(want)
    for k, row in got.items():
        if want[k][3] == "other":
            assert row[3] in ("undetermined", "notexact", "nomatch")
        else:
            assert row == want[k]
