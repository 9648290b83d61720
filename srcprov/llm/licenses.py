"""Licence notices in texts, found by ordered signature rules.

Documents without any anchor word are done after one scan.  In the others each
anchor word gets a window of words around it; every rule whose keyword is in the
window is matched there, and a detection that lies inside another one of at
least its priority is dropped.  Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from srcprov.llm.license_rules import ANCHORS, Rule, keyword, rules
from srcprov.llm.rows import documents, id_and_text

#: Characters between words: ASCII ones other than digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Notices that are counted and placed wherever they stand: words, label.
PHRASES = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]
#: Words on each side of an anchor word that its window holds; no rule matches more.
REACH = 24


def spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def places(words: Column, phrase: str) -> Column:
    """First word (from 0) of every place where ``phrase`` stands in a text of single-spaced words."""
    pieces = F.split(words, f"(?<= ){phrase}(?= )", -1)
    length = phrase.count(" ")
    start = F.aggregate(
        F.slice(pieces, 1, F.size(pieces) - 1),
        F.struct(F.lit(-1).cast("bigint").alias("at"), F.array().cast("array<bigint>").alias("all")),
        lambda acc, piece: F.struct(
            (acc["at"] + spaces(piece) + length).cast("bigint").alias("at"),
            F.concat(acc["all"], F.array((acc["at"] + spaces(piece)).cast("bigint"))).alias("all")),
        lambda acc: acc["all"])
    return F.when(F.contains(words, F.lit(f" {phrase} ")), start).otherwise(F.array().cast("array<bigint>"))


def labelled(starts: Column, label: str) -> Column:
    return F.transform(starts, lambda i: F.struct(F.lit(label).alias("label"), i.alias("word")))


def windows(words: Column) -> Column:
    """The surroundings of every anchor word: ``text``, and ``at``, the place of the space before the anchor."""
    each = F.split(words, " ")
    anchors = F.filter(F.transform(each, lambda w, i: F.when(w.isin(*ANCHORS), i)), lambda i: i.isNotNull())

    def around(i: Column) -> Column:
        low = F.greatest(i - REACH, F.lit(1))
        before = F.array_join(F.slice(each, low + 1, i - low), " ")
        return F.struct(
            F.concat(F.lit(" "), F.array_join(F.slice(each, low + 1, F.lit(2 * REACH + 1)), " "), F.lit(" ")).alias("text"),
            (F.length(before) + F.when(i > low, 2).otherwise(1)).alias("at"))

    return F.transform(anchors, around)


def detections(window: Column) -> Column:
    """What the rules find across the anchor word of one window.

    A rule may match several times in a window; each match is placed by the
    text before it, and those that miss the anchor belong to another window.
    """
    text = window["text"]

    def matches(rule: Rule) -> Column:
        pattern = f" (?:{rule.pattern})(?= )"
        return F.when(F.contains(text, F.lit(keyword(rule.pattern))) & text.rlike(pattern), F.struct(
            F.lit(rule.label).alias("label"), F.lit(rule.priority).alias("priority"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("pieces")))

    def placed(m: Column) -> Column:
        def start(i: Column) -> Column:
            before = F.concat(F.slice(m["pieces"], F.lit(1), i + 1), F.slice(m["found"], F.lit(1), i))
            return F.length(F.array_join(before, "")) + 1

        return F.transform(m["found"], lambda f, i: F.struct(
            start(i).alias("start"), F.length(f).alias("size"), m["priority"].alias("priority"), m["label"].alias("label")))

    hits = F.flatten(F.transform(F.filter(F.array(*map(matches, rules())), lambda m: m.isNotNull()), placed))
    return F.filter(hits, lambda d: (d["start"] <= window["at"]) & (d["start"] + d["size"] > window["at"] + 1))


def outermost(hits: Column) -> Column:
    """Detections that no more precise, or equally precise and longer, one covers."""
    def rank(d: Column) -> Column:
        return F.struct(d["priority"], d["size"])

    return F.filter(hits, lambda d: ~F.exists(hits, lambda o: (o["start"] <= d["start"]) & (
        o["start"] + o["size"] >= d["start"] + d["size"]) & (rank(o) > rank(d))))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every whole text.

    Returns ``doc_id``, ``n_words``, ``phrases`` (array of label and first
    word, for each place where one of ``PHRASES`` stands), ``labels`` (sorted
    distinct labels of phrases and rules) and ``score`` (0 to 1: how precisely
    the best notice names its licence).  Null and empty texts have no words
    and no labels; repeated rows give a row each; an empty table gives an
    empty result.
    """
    words = id_and_text(docs).select("doc_id", F.concat(F.lit(" "), F.regexp_replace("text", GAP, " "), F.lit(" ")).alias("w"))
    # a text that begins or ends with a gap has two spaces there
    words = words.select("doc_id", F.regexp_replace("w", "^  +|  +$", " ").alias("w"))
    anchored = F.col("w").rlike(f"(?i) (?:{'|'.join(ANCHORS)}) ")
    words = words.select("doc_id", F.greatest(spaces(F.col("w")) - 1, F.lit(0)).cast("bigint").alias("n_words"),
                         F.when(anchored, F.translate("w", UPPER, LOWER)).otherwise("").alias("w"))
    phrases = F.concat(*[labelled(places(F.col("w"), phrase), label) for phrase, label in PHRASES])
    hits = words.select("doc_id", "n_words", phrases.alias("phrases"), F.transform(windows(F.col("w")), detections).alias("hits"))
    hits = hits.withColumn("hits", F.flatten(F.transform("hits", outermost)))
    return hits.select(
        "doc_id", "n_words", "phrases",
        F.array_sort(F.array_distinct(F.concat(F.col("phrases.label"), F.col("hits.label")))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(
            F.coalesce(F.array_max("hits.priority") / 100, F.lit(0.0))).cast("double").alias("score"))


def corpus_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence summary of every row of ``documents``: counts, places and labels in columns."""
    base = F.col("phrases")
    return scan_licenses(documents(spark, folder)).select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
