"""Session helpers: sensible defaults for the jobs and the checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "srcprov") -> SparkSession:
    """A session with adaptive execution on and UTC time.

    On a cluster, pass the cluster's master and a shuffle partition count that
    keeps shuffle blocks near 128 MB; AQE coalesces small partitions and
    splits skewed join partitions at run time.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there.  A folder that the context already
    uses is kept.  Without any setting a local session gets a fresh folder under
    the system's temporary directory; a cluster must name a shared one.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="srcprov-ckpt-")
    context.setCheckpointDir(current)
    return context.getCheckpointDir()


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used for narrow intermediate results that several later branches read:
    the plan is cut at that point (no re-expansion, no recomputation), and
    the stored copy survives the loss of executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
