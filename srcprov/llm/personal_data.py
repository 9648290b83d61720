"""Personal data in texts, by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, payment cards and
international phone numbers.  Looser patterns propose further spans of the same
and other kinds.  Three labelers vote on every span: the form of the span, a
gazetteer, and the words before it.  Expectation-maximisation estimates, for each kind,
how reliable the labelers are without any hand-made labels; the resulting soft
labels train a span classifier, which decides on the proposals.  Only DataFrame
operations touch the texts; the driver sees counts of vote and feature patterns,
whose number is fixed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from math import exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from srcprov.llm.rows import documents, id_and_text

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
#: Characters before a span that the context labeler reads.
CONTEXT = 40
ROUNDS = 50
#: Matches whose places are summed up in one go.
GROUP = 128


class Kind(NamedTuple):
    """How spans of one kind are found and judged; ``needs`` is a character that every one holds."""

    name: str
    pattern: str
    needs: str | None = None
    valid: str | None = None
    form: str = "(?!)"
    gazetteer: str = "(?!)"
    context: str = "(?!)"


LOCAL = "A-Za-z0-9._%+-"
#: Always reported where ``valid`` holds.  A match may only start where the run of its first
#: characters does, which changes no match and keeps long runs linear.
FIXED = [
    Kind("email", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         form=r"\.[A-Za-z]{2,24}$", gazetteer=r"(?i)\.(?:com|org|net|edu|gov|info|de|fr|es|uk|eu|io)$",
         context=r"(?i)e-?mail|contact|write to|reach"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".",
         valid=r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?){3}$",
         form=r"^[1-9]", gazetteer=r"^(?:10|127|172|192)\.", context=r"(?i)\bip\b|address|server|host|login|from"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", None, form=r"^[3-6]", gazetteer=r"^(?:4|5[1-5]|3[47]|6011)",
         context=r"(?i)card|visa|master|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", form=r"^\+[1-9]", gazetteer=r"^\+(?:1|33|34|44|49)\b",
         context=r"(?i)phone|call|tel|mobile|fax"),
]
#: Reported only where the classifier accepts them.
PROPOSED = [
    Kind("phone_local", r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", None,
         form=r"^\([0-9]{3}\) [0-9]{3}-", gazetteer=r"^\(?(?:212|213|312|415|617|646|718|800)\b",
         context=r"(?i)phone|call|tel|mobile|fax"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", form=r"^(?!000|666|9)",
         context=r"(?i)\bssn\b|social security|national id"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", None,
         form=r"^[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4} ?[0-9]", gazetteer=r"^(?:DE|FR|ES|GB|IT|NL|BE|AT|CH)",
         context=r"(?i)iban|account|bank|konto|cuenta|compte"),
    Kind("email_spelled", r"(?i)(?<![a-z0-9])[a-z0-9._-]{1,64} ?[\[(]at[\])] ?[a-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]{2,63}){1,4}",
         None, form=r"(?i)[\[(]dot[\])]|\.[a-z]{2,6}$", gazetteer=r"(?i)(?:com|org|net|edu|de|fr|es)$",
         context=r"(?i)e-?mail|contact|write to|reach"),
]
FEATURES = ("size", "mix", "edge")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is named."""
    return F.transform(F.array(value), use)[0]


def find(text: Column, kind: Kind) -> Column:
    """Matches of a kind's pattern, leftmost first and without overlaps: ``start``, ``end``, ``found``.

    A match starts after all text before it.  That sum runs within groups of
    ``GROUP`` matches and then over the groups, so that no list of matches is copied for
    each match and a text with very many of them takes linear time.
    """
    none = F.array().cast("array<struct<start:bigint,end:bigint,found:string>>")
    matches, pieces = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    zero = F.lit(0).cast("bigint")

    def span(start: Column, end: Column, found: Column) -> Column:
        return F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"), found.alias("found"))

    def add(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["piece"])
        end = start + F.length(pair["found"])
        return F.struct(end.cast("bigint").alias("at"), F.concat(acc["all"], F.array(span(start, end, pair["found"]))).alias("all"))

    def grouped(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(GROUP)), lambda first: F.aggregate(
            F.slice(pairs, first, F.lit(GROUP)), F.struct(zero.alias("at"), none.alias("all")),
            lambda acc, pair: F.when(pair["found"].isNull(), acc).otherwise(add(acc, pair))))

    def joined(groups: Column) -> Column:
        before = F.aggregate(
            groups, F.struct(zero.alias("at"), F.array().cast("array<bigint>").alias("all")),
            lambda acc, g: F.struct((acc["at"] + g["at"]).alias("at"), F.concat(acc["all"], F.array(acc["at"])).alias("all")),
            lambda acc: acc["all"])
        return F.flatten(F.zip_with(groups, before, lambda g, at: F.transform(
            g["all"], lambda s: span(s["start"] + at, s["end"] + at, s["found"]))))

    placed = let(let(F.arrays_zip(pieces.alias("piece"), matches.alias("found")), grouped), joined)
    there = text.rlike(kind.pattern)
    return F.when(F.contains(text, F.lit(kind.needs)) & there if kind.needs else there, placed).otherwise(none)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a number of up to 20 digits passes the Luhn check."""
    padded = F.lpad(number, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    terms = [F.substring(doubled if i % 2 else padded, i, 1).cast("int") for i in range(1, 21)]
    return sum(terms[1:], terms[0]) % 10 == 0


def valid(kind: Kind, found: Column) -> Column:
    if kind.name == "card":
        return F.when(F.length(digits(found)).between(13, 19), luhn(digits(found))).otherwise(False)
    if kind.name == "phone":
        return F.length(digits(found)).between(9, 15)
    return found.rlike(kind.valid) if kind.valid else F.lit(True)


def judged(text: Column, kind: Kind, span: Column) -> Column:
    """A span with its votes and features."""
    found, start = span["found"], span["start"]
    before = F.substring(text, F.greatest(start - CONTEXT + 1, F.lit(1)).cast("int"), F.least(start, F.lit(CONTEXT)).cast("int"))
    next_to = F.concat(F.substring(before, -1, 1), F.substring(text, (span["end"] + 1).cast("int"), F.lit(1)))
    return F.struct(
        F.lit(kind.name).alias("kind"), start.alias("start"), span["end"].alias("end"),
        F.concat(*[F.when(f, "1").otherwise("0") for f in (
            found.rlike(kind.form), found.rlike(kind.gazetteer), before.rlike(kind.context))]).alias("votes"),
        F.least(F.floor(F.length(found) / 4), F.lit(9)).cast("string").alias("size"),
        F.concat(*[F.when(found.rlike(p), "1").otherwise("0") for p in ("[0-9]", "[A-Za-z]", "[ ()-]")]).alias("mix"),
        F.when(next_to.rlike(r"[^\s.,;:()]"), "tight").otherwise("free").alias("edge"))


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (spans of the fixed kinds) and ``more`` (proposals that touch none of them)."""
    text = F.col("text")
    # every span holds a digit, an @ or a bracket: texts without any are done after one look
    worth = id_and_text(docs).withColumn("text", F.when(text.rlike(r"[0-9@\[(]"), text).otherwise(""))
    raw = worth.select("doc_id", "text", *[find(text, k).alias(k.name) for k in [*FIXED, *PROPOSED]])

    def spans(kind: Kind) -> Column:
        return F.transform(F.filter(F.col(kind.name), lambda s: valid(kind, s["found"])), lambda s: judged(text, kind, s))

    both = raw.select("doc_id", F.concat(*map(spans, FIXED)).alias("base"), F.concat(*map(spans, PROPOSED)).alias("more"))
    return both.withColumn("more", F.filter("more", lambda m: ~F.exists(
        "base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))))


def reliabilities(counts: dict[tuple[str, str], float]) -> dict[tuple[str, str], float]:
    """Probability that a span is personal data, for each kind and vote pattern.

    Two classes; within a class each labeler votes on its own.  Starts from a
    belief in the majority; pseudo-counts keep a labeler that never votes from
    counting, and few spans from moving the estimates far.
    """
    belief = {p: 0.1 + 0.8 * (p[1].count("1") / len(p[1])) for p in counts}
    for kind in {k for k, _ in counts}:
        own = {p: n for p, n in counts.items() if p[0] == kind}
        for _ in range(ROUNDS):
            yes, no = sum(n * belief[p] for p, n in own.items()), sum(n * (1 - belief[p]) for p, n in own.items())
            odds = {p: log((yes + 1) / (no + 1)) for p in own}
            for j in range(len(next(iter(own))[1])):
                hit = (8 + sum(n * belief[p] for p, n in own.items() if p[1][j] == "1")) / (yes + 10)
                false = (2 + sum(n * (1 - belief[p]) for p, n in own.items() if p[1][j] == "1")) / (no + 10)
                for p in own:
                    odds[p] += log(hit / false) if p[1][j] == "1" else log((1 - hit) / (1 - false))
            belief |= {p: 1 / (1 + exp(-max(-30.0, min(30.0, o)))) for p, o in odds.items()}
    return belief


def train(spans: DataFrame) -> dict[str, float]:
    """Weights of the span classifier, by ``kind|feature|value``; ``kind`` alone is the prior.

    One aggregate counts how often each combination of kind, votes and features
    occurs; the number of combinations is fixed, whatever the input.
    """
    seen = spans.select(F.explode(F.concat("base", "more")).alias("s")).groupBy(
        *[F.col(f"s.{c}").alias(c) for c in ("kind", "votes", *FEATURES)]).count().collect()
    votes: dict = defaultdict(float)
    for r in seen:
        votes[r.kind, r.votes] += r["count"]
    belief = reliabilities(votes)
    soft: dict = defaultdict(lambda: [1.0, 1.0])
    for r in seen:
        for key in (r.kind, f"{r.kind}|votes|{r.votes}", *(f"{r.kind}|{f}|{r[f]}" for f in FEATURES)):
            soft[key][0] += r["count"] * belief[r.kind, r.votes]
            soft[key][1] += r["count"] * (1 - belief[r.kind, r.votes])
    prior = {k: log(a / b) for k, (a, b) in soft.items() if "|" not in k}
    return prior | {k: log(a / b) - prior[k.split("|")[0]] for k, (a, b) in soft.items() if "|" in k}


def accepted(weights: dict[str, float], span: Column) -> Column:
    """Whether the classifier takes a span for personal data."""
    table = F.create_map(*[F.lit(x) for pair in sorted(weights.items()) for x in pair]) if weights else F.create_map(
        F.lit(""), F.lit(0.0))
    terms = [F.coalesce(table[F.concat_ws("|", span["kind"], F.lit(f), span[f])], F.lit(0.0)) for f in ("votes", *FEATURES)]
    return sum(terms, F.coalesce(table[span["kind"]], F.lit(0.0))) > 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc_id``, ``base`` and ``added``: arrays of kind, start and end
    (characters from 0, end exclusive), ordered by kind, then start.  ``base``
    has every valid match of the fixed patterns, ``added`` what the classifier
    accepts besides.  Null and empty texts have no spans; repeated rows give a
    row each; an empty table gives an empty result and trains no weights.
    """
    spans = candidates(docs)
    weights = train(spans)

    def places(column: Column) -> Column:
        return F.transform(column, lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(SPANS)

    return spans.select("doc_id", places(F.col("base")).alias("base"),
                        places(F.filter("more", lambda m: accepted(weights, m))).alias("added"))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def corpus_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every row of ``documents``."""
    found = find_personal_data(documents(spark, folder))
    return found.select("doc_id", *[counted(k.name) for k in FIXED], F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.concat("base", "added")).alias("spans"))


def counted(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
