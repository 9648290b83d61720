"""Stored outputs: store ingest and compaction, reports, manifests, quarantine."""

import os

from pyspark.sql import functions as F

from helpers import rows_of
from srcprov.plans import history, verify
from srcprov.sources.tables import Tables


def _keys(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_store_ingest_is_idempotent_and_compaction_rewrites_touched_projects(spark, tiny, tmp_path):
    store = str(tmp_path / "store")
    history.write_store(spark, tiny, store)
    fp1 = spark.read.parquet(f"{store}/fingerprints")
    n1 = (fp1.count(), spark.read.parquet(f"{store}/patches").count(),
          spark.read.parquet(f"{store}/revision_status").count())
    history.write_store(spark, tiny, store)
    n2 = (spark.read.parquet(f"{store}/fingerprints").count(), spark.read.parquet(f"{store}/patches").count(),
          spark.read.parquet(f"{store}/revision_status").count())
    assert n1 == n2
    assert all(d.startswith("project=") for d in os.listdir(f"{store}/fingerprints") if not d.startswith(("_", ".")))

    key = ["repo_url", "revision", "filepath"]
    want = _keys(history.compact_history(spark, tiny), key)
    removed = fp1.join(history.compact_history(spark, tiny).select(*key), key, "left_anti")
    touched = {r.project for r in removed.select("project").distinct().collect()}
    before = {d: sorted(os.listdir(f"{store}/fingerprints/{d}")) for d in os.listdir(f"{store}/fingerprints")
              if d.startswith("project=")}
    dead = history.compact_store(spark, store, Tables(spark, tiny).repo_registry)
    assert _keys(spark.read.parquet(f"{store}/fingerprints"), key) == want
    after = {d: sorted(os.listdir(f"{store}/fingerprints/{d}")) for d in before}
    for d in before:
        if d.split("=", 1)[1] not in touched:
            assert after[d] == before[d]  # untouched partitions are not rewritten
    assert _keys(dead, ["repo_url", "revision"]) == _keys(history.tombstones(spark, tiny), ["repo_url", "revision"])
    status = spark.read.parquet(f"{store}/revision_status")
    assert status.where(F.col("status") == "deleted").join(dead, ["repo_url", "revision"], "left_semi").count() \
        == dead.count()
    # compaction is idempotent on the store as well
    history.compact_store(spark, store, Tables(spark, tiny).repo_registry)
    assert _keys(spark.read.parquet(f"{store}/fingerprints"), key) == want


def test_verify_reports(spark, tiny, tmp_path):
    out = str(tmp_path / "reports")
    verify.write_reports(spark, tiny, out)
    assert rows_of(spark.read.parquet(f"{out}/scorecard").select(
        "scan_id", "n_files", "n_known", "n_exact", "n_exactuntrusted", "n_notexact", "n_undetermined", "n_nomatch",
        "score")) == rows_of(verify.verify_scorecard(spark, tiny))
    unknown = spark.read.parquet(f"{out}/unknown")
    assert rows_of(unknown.select("scan_id", "path", "scan_file_id")) == rows_of(verify.unknown_files(spark, tiny))
    assert spark.read.parquet(f"{out}/verdicts").count() == verify.verify_drop(spark, tiny).count()


def test_quarantine_holds_exactly_the_bad_blobs(spark, tiny, tmp_path):
    folder = str(tmp_path / "tables")
    fv = Tables(spark, tiny).file_versions
    ids = sorted(r.file_id for r in fv.select("file_id").distinct().limit(2).collect())
    # made up for the test: two rows get a blob id that does not match their content
    broken = fv.withColumn("blob_id", F.when(F.col("file_id").isin(ids), F.lit("0" * 40)).otherwise(F.col("blob_id")))
    broken.write.parquet(f"{folder}/file_versions.parquet")
    Tables(spark, tiny).diff_lines.write.parquet(f"{folder}/diff_lines.parquet")
    out = str(tmp_path / "quarantine")
    history.quarantine_bad_blobs(spark, folder, out)
    got = spark.read.parquet(out)
    assert sorted(r.file_id for r in got.select("file_id").collect()) == ids
    assert {r.blob_id for r in got.collect()} == {"0" * 40}
    history.quarantine_bad_blobs(spark, tiny, str(tmp_path / "none"))
    assert spark.read.parquet(str(tmp_path / "none")).count() == 0
