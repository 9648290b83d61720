"""Operators on single texts: encoding, personal data, licences, classifiers and mixing."""

import os
import random
import re
import struct
import time
import tracemalloc

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from srcprov.llm import bpe, license_rules, licenses, mixing, personal_data, quality, toxicity
from srcprov.llm.rows import documents, map_text, whole_rows

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


def test_encoding_equals_the_tokenizer_library(odd_docs, no_docs):
    library = Tokenizer.from_file(VOCABULARY)
    own = bpe.WordEncoder(open(VOCABULARY, encoding="utf-8").read())
    rng = random.Random(3)
    letters = "abcdeéÉßΣσ '’.,!<|>0123½Ⅷ́İ \n\t\x1c\x85漢字🎉࢏Ɤ"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["x<|endoftext|>Y <|startoftext|>", "it's THE o'clock's", "ab" * 3000]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids, decoded = own.encode(text)
        assert ids == struct.pack(f"<{len(want.ids)}I", *want.ids)
        assert decoded == library.decode(want.ids, skip_special_tokens=False)
    found = bpe.encode_documents(odd_docs, VOCABULARY).collect()
    assert len(found) == odd_docs.count() and all(r.n_tokens == 0 for r in found if r.doc_id in (3, 4, 5))
    assert bpe.encode_documents(no_docs, VOCABULARY).count() == 0


#: Personal data made up for the tests.
PERSONAL = ["a@b.com_x@y.z 1.2.3.4.5.6.7.8 001.2.3.256 0.0.0.0 +1 (222) 333-4444+5 5555555555", "a" * 50_000, "1 " * 20_000,
            "é🎉 a@b.c 4111 1111 1111 1111-", "+" * 3000, "phone: call (415) 555-1234; ssn 123-45-6789", None, ""]


def test_short_and_long_words_merge_alike():
    """Merging by plain search and by the tree give the same ids."""
    own = bpe.WordEncoder(open(VOCABULARY, encoding="utf-8").read())
    rng = random.Random(4)
    words = [bytes(rng.choices(b"etaoinshrdlu", k=n)) for n in (*range(1, 90), *[9] * 300)]
    short = [own.merge(w) for w in words]
    with pytest.MonkeyPatch.context() as m:
        m.setattr(bpe, "SHORT", 0)
        assert [own.merge(w) for w in words] == short


def test_words_of_a_large_corpus_are_merged_once(monkeypatch):
    """Fifty thousand made-up words come up again before they are forgotten."""
    own = bpe.WordEncoder(open(VOCABULARY, encoding="utf-8").read())
    text = " ".join("".join(chr(97 + int(d)) for d in str(i)) for i in range(100_000, 150_000))
    first = own.encode(text)
    monkeypatch.setattr(own, "merge", None)
    assert own.encode(text) == first


def test_training_memory_follows_the_ngrams_that_count():
    """A few made-up texts need little more than the table of weights (34 MB) and the counts (34 MB)."""
    sample = [(f"made up text number {k} " + "rude" * (k % 2), k % 2) for k in range(50)]
    tracemalloc.start()
    toxicity.train(sample)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 130e6


def test_personal_data_equals_plain_patterns(spark, no_docs):
    rng = random.Random(5)
    texts = PERSONAL + ["".join(rng.choice("a@.-+1 2()5%🎉") for _ in range(60)) for _ in range(1500)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for r in found:
        text = texts[r.doc_id] or ""
        want = []
        for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+){3}"),
                              ("card", r"[0-9]([ -]?[0-9])+"), ("phone", r"\+[0-9][ ().0-9-]+[0-9]")):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                luhn = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
                if {"email": True, "ip": max(map(int, re.findall("[0-9]+", m[0])), default=0) < 256,
                        "card": 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                    want.append((kind, m.start(), m.end()))
        assert [tuple(s) for s in r.base] == want
    assert {s.kind for s in found[5].added} == {"phone_local", "national_id"}
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_texts_full_of_numbers_take_linear_time(spark):
    """A made-up table of figures; cards stand among its first and last numbers."""
    card = "4111 1111 1111 1111"
    text = f"x {card}, " + "12, " * 400_000 + card
    began = time.monotonic()
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert [(s.kind, s.start, s.end) for s in found.base] == [("card", 2, 21), ("card", len(text) - 19, len(text))]
    assert time.monotonic() - began < 90


def test_toxicity_scores_do_not_depend_on_the_order_of_rows(labelled):
    models = [toxicity.fit_toxicity(docs, labelled[1]) for docs in (labelled[0], labelled[0].repartition(7))]
    assert models[0][1] == models[1][1] and (models[0][0] == models[1][0]).all()


def test_reliabilities_follow_agreeing_labelers():
    belief = personal_data.reliabilities({("x", "110"): 40, ("x", "111"): 40, ("x", "000"): 100, ("x", "001"): 20})
    assert belief["x", "111"] > 0.9 and belief["x", "110"] > 0.9 and belief["x", "000"] < 0.1


def test_licences(spark, odd_docs, no_docs):
    texts = {"Under the MIT License, under the mit license!": (["mit"], [0, 4]), "cc by nc cc-by-nc": (["cc-by-nc"], [0, 3]),
             "GNU General Public License v3.0 or later": (["gpl-3.0-or-later"], []), "SPDX-License-Identifier: Apache-2.0": (["apache-2.0"], []),
             "a license of sorts": ([], []), "": ([], []), "license " * 2000: ([], [])}
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for r, (labels, places) in zip(sorted(found), texts.values()):
        assert (r.labels, [p.word for p in r.phrases]) == (labels, places)
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(labels)
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count() and licenses.scan_licenses(no_docs).count() == 0


def test_licences_named_twice_in_a_window(spark):
    texts = {"GNU Lesser General Public License or the GNU General Public License": ["gpl", "lgpl"],
             "cc by sa for pictures, cc by for words": ["cc-by", "cc-by-sa"], "the MIT license, then the MIT license": ["mit"]}
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [r.labels for r in sorted(found)] == list(texts.values())


def test_short_forms_of_licences_hold_an_anchor(spark):
    short = {w for r in license_rules.rules() for w in re.findall(r"\b[al]?gplv\d", r.pattern)}
    assert short <= set(license_rules.ANCHORS)
    found = licenses.scan_licenses(spark.createDataFrame([(1, "released as GPLv1")], "doc_id bigint, text string")).first()
    assert found.labels == ["gpl-1.0"]


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    return documents(spark, sf001), spark.read.parquet(f"{sf001}/labels.parquet")


def test_toxicity_on_held_out_labels(spark, sf001, labelled):
    seen = toxicity.corpus_toxicity(spark, sf001).join(labelled[1], "doc_id").where("held_out and toxic is not null")
    assert seen.where("toxic = predicted").count() >= 0.9 * seen.count()


def test_toxic_texts_are_found_in_each_language():
    """Texts made up of random syllables; toxic ones open some words with a sign of their language, rare in one of them."""
    rng = random.Random(7)
    signs = {"rémi": ("ré", "xo", "pa", "lu"), "größ": ("ge", "ßa", "un", "ke"), "scum": ("th", "er", "on", "in")}

    def text(sign, parts, toxic):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(80)]
        return " ".join(sign + w if toxic and k % 20 == 0 else w for k, w in enumerate(words))

    def texts(sizes):
        return [(sign, text(sign, parts, toxic), toxic) for (sign, parts), n in zip(signs.items(), sizes)
                for toxic in (0, 1) for _ in range(n * (1 if toxic else 6))]

    table, intercept = toxicity.train([(t, toxic) for _, t, toxic in texts((6, 7, 60))])
    for sign in signs:
        seen = [(toxic, intercept + toxicity.score(table, t) > 0) for s, t, toxic in texts((20, 20, 20)) if s == sign]
        assert sum(found for toxic, found in seen if toxic) >= 15, sign
        assert sum(found for toxic, found in seen if not toxic) <= 6, sign


def test_quality_on_held_out_labels(spark, sf001, labelled):
    seen = quality.corpus_quality(spark, sf001).join(labelled[1], "doc_id").where("held_out and quality is not null")
    assert seen.where((F.col("quality") == 1) == F.col("kept")).count() >= 0.9 * seen.count()


def test_classifiers_without_labels_or_texts(odd_docs, no_docs, labelled):
    none = labelled[1].limit(0)
    model = toxicity.fit_toxicity(odd_docs, none)
    assert toxicity.score_toxicity(odd_docs, model).where("score >= 0.5").count() == 0
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    ratings = none.withColumnRenamed("quality", "grade")
    assert quality.grade_texts(odd_docs, ratings).where("tail[0] < tail[1]").count() == 0


def test_mixture_meets_its_targets(labelled, odd_docs, no_docs):
    found = mixing.mix(labelled[0], mixing.TARGETS, "lang").cache()
    sums = found.agg(*[F.sum(F.col("rate") * F.col("tokens") * F.col("domains")[k]) for k in range(4)]).first()
    assert [round(s / sum(sums), 2) for s in sums] == list(mixing.TARGETS.values())
    assert found.where("rate < 0 or copies < floor(rate) or copies > ceil(rate)").count() == 0
    assert mixing.mix(odd_docs, mixing.TARGETS, "lang").count() == odd_docs.count()
    assert mixing.mix(no_docs, mixing.TARGETS, "lang").count() == 0


def test_rare_domains_reach_their_targets(spark, caplog):
    members = spark.createDataFrame([(9_998, [1.0, 0.0]), (2, [0.0, 1.0])], "tokens bigint, domains array<double>").coalesce(1)
    rare, common = [r.rate * r.tokens for r in members.withColumn(
        "rate", mixing.rate(mixing.fit_rates(members, [0.9, 0.1]), 0.0)).orderBy("tokens").collect()]
    assert abs(rare / (rare + common) - 0.1) < 0.005 and not caplog.records
    mixing.fit_rates(members.where("tokens > 2"), [0.9, 0.1])
    assert "not reached" in caplog.text


def test_packed_rows_send_each_text_once(spark):
    docs = spark.createDataFrame([(1, "one", "en"), (2, None, "de"), (None, "three", None)], "doc_id bigint, text string, lang string")
    rows = whole_rows(docs)
    assert rows.columns == ["doc_id"]
    found = map_text(rows, lambda texts: {"size": [len(t) for t in texts]}, "size int")
    assert sorted(((tuple(r.doc_id), r.size) for r in found.collect()), key=str) == [
        ((1, "one", "en"), 3), ((2, None, "de"), 0), ((None, "three", None), 5)]
