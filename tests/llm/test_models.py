"""Language identification and the quality classifier: held-out accuracy and odd rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from adlens.llm import language_id, quality_model
from tests.llm.made_up import documents, odd_texts, words

ALPHABETS = {"aa": "aeioulmn", "bb": "aeoukrtz", "cc": "бвгдежик"}


def test_languages_of_held_out_texts(spark):
    texts, langs = odd_texts(), {}
    for k in range(240):
        lang = sorted(ALPHABETS)[k % 3]
        langs[len(texts)] = lang
        texts.append(" ".join(words(k, 40, ALPHABETS[lang])))
    docs = documents(spark, texts, langs)
    identify = language_id.fitted(docs.where("doc_id % 5 <> 0"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in docs.select("doc_id", identify(F.col("text")).alias("f")).select("doc_id", "f.*").collect()}
    assert len(got) == len(texts)
    assert all(got[k][0] == lang for k, lang in langs.items() if k % 5 == 0)
    assert [got[k] for k in range(3)] == [("und", 0.0)] * 3
    assert all(0 <= score <= 1 for _, score in got.values())


def test_nothing_to_learn_languages_from(spark):
    docs = documents(spark, ["some text", None])
    found = docs.select(language_id.fitted(docs)(F.col("text"))["lang_pred"].alias("l")).collect()
    assert [r.l for r in found] == ["und", "und"]


def test_quality_of_held_out_texts(spark):
    draw, texts = random.Random(2), odd_texts()
    first = len(texts)
    for k in range(300):
        own = words(k, 50)
        texts.append(" ".join(own) if k % 4 else " ".join(w + draw.choice(["##", "$$"]) for w in own))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k + first, int(k % 4 > 0)) for k in range(300)] + [(1, None)], "doc_id long, quality int")
    score = quality_model.fitted(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", score(F.col("text")).alias("s")).collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    right = [(got[k + first] >= 0.3) == (k % 4 > 0) for k in range(300)]
    assert sum(right) >= 295
    kept = quality_model.keep_good(docs, docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(s >= 0.3 for s in got.values())


def test_no_labels_still_give_scores(spark):
    docs = documents(spark, ["some text", ""])
    score = quality_model.fitted(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(0 <= r.s <= 1 for r in docs.select(score(F.col("text")).alias("s")).collect())


def _ranked(texts):
    """The most frequent n-grams of some texts, most frequent first, counted plainly."""
    seen = Counter()
    for text in texts:
        line = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
        seen.update(line[k:k + n] for n in (1, 2, 3) for k in range(len(line) - n + 1))
    del seen[" "]
    order = lambda gram: (-seen[gram], sum(ord(c) << 21 * k for k, c in enumerate(reversed(gram))))
    return sorted(seen, key=order)[:language_id.PROFILE_NGRAMS]


def test_languages_equal_a_plain_comparison_of_ranks(spark):
    texts = [" ".join(words(k, 30, sorted(ALPHABETS.values())[k % 3])) for k in range(60)] + ["q", "aeio, гд!"]
    langs = {k: sorted(ALPHABETS)[k % 3] for k in range(45)}
    docs = documents(spark, texts, langs)
    profile = {lang: _ranked([texts[k] for k in langs if langs[k] == lang]) for lang in ALPHABETS}
    identify, most = language_id.fitted(docs), language_id.PROFILE_NGRAMS
    for r in docs.select("doc_id", identify(F.col("text")).alias("f")).select("doc_id", "f.*").collect():
        own = _ranked([texts[r.doc_id]])
        apart = {lang: sum(abs(p.index(g) - k) if g in p else most for k, g in enumerate(own)) for lang, p in profile.items()}
        nearest = min(sorted(apart), key=apart.get)
        assert (r.lang_pred, round(r.score, 9)) == (nearest, round(1 - apart[nearest] / (most * len(own)), 9))
