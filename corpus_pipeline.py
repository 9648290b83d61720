"""A training corpus from raw documents, in five stages.

Toxic documents go; of equal texts and of each group of near copies one document
stays; languages are brought to their target shares of tokens by repeating
documents; what remains is encoded.  Each stage reads what the stage before it
stored and works on all of it; the stages up to the last keep the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from srcprov.llm import bpe, exact_copies, mixing, shingle_join, toxicity
from srcprov.llm.rows import documents, keep_rows, stored, text_sha256, whole_rows


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less likely toxic than not, judged by their text.

    The classifier learns from the labels of the documents themselves.  Null
    and empty texts stay; without labels everything stays.
    """
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(whole_rows(docs), model).where("score < 0.5").select("doc_id.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id; a null text counts as empty."""
    found = exact_copies.exact_copies(docs)
    # of rows with one id and text at most one is marked; the others stand for the same document
    return keep_rows(docs, found.groupBy("doc_id", "text_sha256").agg(
        F.max("kept").alias("kept"), F.count("*").alias("times")).where("kept").drop("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the least id; texts without words stay."""
    # an id may be missing or stand for several texts, so the text's hash belongs to it
    found = shingle_join.near_copies(docs.select(
        F.struct("doc_id", text_sha256(F.col("text")).alias("text_sha256")).alias("doc_id"), "text"))
    return keep_rows(docs, found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy(
        "doc_id.doc_id", "doc_id.text_sha256").agg(F.count("*").alias("times")))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated as often as the target shares of languages ask for, and each at least once."""
    mixed = mixing.mix(docs, mixing.TARGETS, "lang", least=1.0, rows=whole_rows(docs))
    return mixed.select("doc_id", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))).select("doc_id.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, as little-endian 32-bit integers."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)).select(
        "doc_id", "n_tokens", "ids")


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("mixing", mix_languages), ("encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
