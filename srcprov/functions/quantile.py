"""Exact order statistics per group without sending a group to one task.

A coarse histogram (partial aggregation) finds the bucket holding the wanted
rank; only that bucket's distinct values are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(df: DataFrame, keys: list[str], value: str, bucket_width: int = 4096) -> DataFrame:
    """Per group, the value at rank ceil(n/2) in ascending order."""
    v = F.col(value)
    b = df.select(*keys, v.alias("__v"), F.floor(v / bucket_width).alias("__b"))
    hist = b.groupBy(*keys, "__b").agg(F.count("*").alias("__c"))
    w = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    totals = hist.groupBy(*keys).agg(F.sum("__c").alias("__n"))
    cum = hist.join(totals, keys).select(*keys, "__b", "__c", "__n", F.sum("__c").over(w).alias("__cum"))
    target = cum.withColumn("__k", F.ceil(F.col("__n") / 2)).where(
        (F.col("__cum") >= F.col("__k")) & (F.col("__cum") - F.col("__c") < F.col("__k"))).select(
        *keys, "__b", (F.col("__k") - (F.col("__cum") - F.col("__c"))).alias("__r"))
    inside = b.join(target, [*keys, "__b"]).groupBy(*keys, "__v", "__r").agg(F.count("*").alias("__vc"))
    w2 = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.select(*keys, "__v", "__r", "__vc", F.sum("__vc").over(w2).alias("__vcum"))
    return ranked.where((F.col("__vcum") >= F.col("__r")) & (F.col("__vcum") - F.col("__vc") < F.col("__r"))).select(
        *keys, F.col("__v").alias(value))
