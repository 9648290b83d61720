"""Bills of materials: few package versions that explain the known files of a source drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from srcprov.functions.iterate import CHANGED, fixpoint


def bill_of_materials(files: DataFrame, known_files: DataFrame) -> DataFrame:
    """Package versions in the order in which each explains most contents still unexplained.

    Choosing one at a time would take a round per package.  A package version
    that explains more than every other one it shares open contents with will
    be chosen with just those contents, whatever is chosen elsewhere before, so
    each round settles all such versions of all drops at once.  What a choice
    explains never rises from one to the next, which gives the order back.
    Ties go to the smaller package, then version.
    """
    package = ["scan_id", "package", "version"]
    known = known_files.select(F.lower("sha256").alias("sha256"), "package", "version").distinct()
    listed = files.select("scan_id", "sha256").distinct().join(known, "sha256").select(
        *package, "sha256", F.lit(None).cast("bigint").alias("n_new"))

    def settle(state: DataFrame) -> DataFrame:
        # rows with n_new are choices, the others contents that are still open
        still = state.where("n_new IS NULL").drop("n_new")
        gains = still.groupBy(*package).agg(F.count("*").alias("gain"))
        ranked = still.join(gains, package).withColumn("rank", F.struct(-F.col("gain"), "package", "version"))
        first = ranked.groupBy("scan_id", "sha256").agg(F.min("rank").alias("first"))
        chosen = ranked.join(first, ["scan_id", "sha256"]).groupBy(*package).agg(
            F.bool_and(F.col("rank") == F.col("first")).alias("wins"), F.count("*").alias("n_new")).where("wins")
        explained = still.join(chosen, package, "left_semi").select("scan_id", "sha256")
        return state.where("n_new IS NOT NULL").withColumn(CHANGED, F.lit(False)).unionByName(
            chosen.select(*package, F.lit(None).cast("string").alias("sha256"), "n_new", F.lit(True).alias(CHANGED))).unionByName(
            still.join(explained, ["scan_id", "sha256"], "left_anti").select(
                *package, "sha256", F.lit(None).cast("bigint").alias("n_new"), F.lit(False).alias(CHANGED)))

    chosen = fixpoint(listed, settle)
    order = Window.partitionBy("scan_id").orderBy(F.desc("n_new"), "package", "version")
    return chosen.join(listed.groupBy(*package).agg(F.count("*").alias("n_listed")), package).select(
        "scan_id", F.row_number().over(order).alias("step"), "package", "version", "n_new", "n_listed")
