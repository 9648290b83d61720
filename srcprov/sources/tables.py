"""Explicit schemas of the input tables and a reader bound to one folder.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Schemas are
declared, never inferred, so a malformed file fails at the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "repo_registry": "section string, kind string, project string, repo_url string, priority int, "
    "enabled boolean, trusted boolean, ignore_dirs array<string>",
    "trust_settings": "setting_id bigint, trusted string",
    "package_origins": "package string, version string, origin string",
    "known_files": "sha256 string, package string, version string",
    "file_versions": "file_id bigint, repo_url string, project string, revision string, commit_seq bigint, "
    "is_merge boolean, filepath string, file_mode string, blob_id string, content binary, "
    "committed_at timestamp_ntz, ingested_at timestamp_ntz",
    "diff_lines": "repo_url string, revision string, line_no bigint, line string",
    "numstat_lines": "repo_url string, revision string, line_no bigint, line string",
    "scan_files": "scan_file_id bigint, scan_id bigint, path string, content binary, is_symlink boolean",
    "drop_packages": "scan_id bigint, package string, version string",
    "snapshot_files": "repo_url string, tag string, path string, content binary, is_symlink boolean",
    "tag_pairs": "pair_id bigint, repo_a string, tag_a string, repo_b string, tag_b string",
    "trace_runs": "trace_id bigint, project string, base_path string, recorded_at timestamp_ntz",
    "trace_lines": "trace_id bigint, line_no bigint, line string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been written there yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        # a partitioned write without rows leaves a folder without any file to take a schema from
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).file_versions``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
