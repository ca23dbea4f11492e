import random
from collections import Counter

import numpy as np
import pytest

from adlens.llm import mixing, sharding, token_totals


def test_permutation_is_a_bijection_that_depends_on_the_seed():
    for n in (1, 2, 3, 1000, 4097):
        at = sharding.permuted(np.arange(n), n)
        assert sorted(at) == list(range(n))
    assert list(sharding.permuted(np.arange(1000), 1000)) != list(sharding.permuted(np.arange(1000), 1000, seed=1))


def test_places_are_even_gapless_and_repeatable(spark):
    rows = [(k if k % 50 else None, "same" if k % 3 else str(k), "x") for k in range(1003)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    place = lambda d: sorted((r.place.shard, r.place.slot, r.doc_id or -1, r.text) for r in sharding.with_places(d, ["doc_id", "text"], 7).collect())
    placed = place(df)
    assert [x[:2] for x in placed] == sorted((k % 7, k // 7) for k in range(1003))
    assert place(df.repartition(5)) == placed
    assert place(df.limit(0)) == []


def _quotas(targets, seats):
    won = dict.fromkeys(targets, 0)
    for _ in range(seats):
        best = max(targets, key=lambda s: (targets[s] / (2 * won[s] + 1), -sorted(targets).index(s)))
        won[best] += 1
    return won


def test_quotas_go_to_the_highest_quotients_in_every_shard(spark):
    targets = {"a": 700.0, "b": 55.0, "c": 31.0, "d": 0.0, "e": 214.0}
    df = spark.createDataFrame([(s, 1000, t) for s, t in targets.items()], "source string, source_size long, target double")
    for r in mixing.word_quotas(df, shards=4).collect():
        assert r.filled == [_quotas(targets, seats)[r.source] for seats in (250, 500, 750, 1000)]


def test_mix_meets_capped_targets(spark):
    sizes = {"a": 10, "b": 4000, "c": 900, None: 2500}
    rows = [(k + 1000 * i, s, n // 10) for i, (s, n) in enumerate(sizes.items()) for k in range(10)] + [(9999, "a", 0)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert len(got) == len(rows)
    # a and c are full at twice their size; b and null share what is left by weight 1 to 3.
    left = 1.5 * 7410 - 20 - 1800
    targets = {"a": 20, "b": left / 4, "c": 1800, None: 5000}
    targets["b"] = 1.5 * 7410 - 6820 if left * 3 / 4 > 5000 else left / 4
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert sum(r.taken for r in own) == pytest.approx(target, abs=2)
    assert all(r.taken <= 2 * r.size and r.taken == sum(p.words for p in r.parts) for r in got)


def test_tiny_sources_meet_their_targets_beside_a_very_large_one(spark):
    sizes = {"a": 10**10, "b": 7, "c": 1, "d": 13_000}
    rows = [(k + 1000 * i, s, n // parts) for i, (s, n) in enumerate(sizes.items()) for parts in [100 if n > 100 else 1] for k in range(parts)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        target = 2 * size if source != "a" else 1.5 * sum(sizes.values()) - 2 * (7 + 1 + 13_000)
        assert own[0].target == pytest.approx(target)
        assert sum(r.taken for r in own) == pytest.approx(target, abs=1, rel=0)
    assert all(r.taken == sum(p.words for p in r.parts) for r in got)
    assert all(0 <= p.first_word and p.first_word + p.words <= r.size for r in got for p in r.parts)


def test_mixed_documents_keep_their_columns(spark):
    rows = [(k, "some words here" if k % 4 else None, "s" if k % 3 else None, "x") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, times string")
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    assert 200 <= out.count() <= 250  # 1.5 times the 150 documents with words
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


CHANGES = "source string, lang string, tokenizer string, change string, tokens long, tokens_before long"


def test_totals_follow_changes_and_ignore_repeated_batches(spark, scratch):
    store = f"{scratch}/totals"
    assert token_totals.totals(spark, store).count() == 0
    batches = {"one": [("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, None, "v1", "insert", None, None),
                       ("b", "en", "v1", "insert", 3, None)],
               "two.b": [("a", "en", "v1", "delete", 10, None), ("a", "en", "v1", "revise", 8, 5), ("b", "en", "v1", "delete", 3, None)]}
    for name in ("one", "two.b", "one", "two.b"):
        token_totals.commit(spark.createDataFrame(batches[name], CHANGES), store, name)
    got = {(r.source, r.docs, r.tokens) for r in token_totals.totals(spark, store).collect()}
    assert got == {("a", 1, 8), (None, 1, 0)}
    with pytest.raises(Exception, match="unknown change"):
        token_totals.commit(spark.createDataFrame([("a", "en", "v1", "other", 1, None)], CHANGES), store, "three")
    assert {(r.source, r.docs, r.tokens) for r in token_totals.totals(spark, store).collect()} == got


def test_token_counts_match_the_library(spark):
    df = spark.createDataFrame([("It's 12 small words.",), ("",), (None,)], "text string")
    assert [r.n for r in df.select(token_totals.token_count(df["text"]).alias("n")).collect()] == [6, 0, 0]


def test_totals_equal_a_recount_whenever_batches_are_folded(spark, scratch):
    draw, store, docs = random.Random(4), f"{scratch}/totals", {}
    for batch in range(6):
        changes = []
        for k in range(40):
            doc = draw.randrange(60)
            if doc not in docs:
                docs[doc] = (draw.choice(["a", "b", None]), draw.randrange(9))
                changes.append((docs[doc][0], "en", "v1", "insert", docs[doc][1], None))
            elif draw.random() < 0.5:
                source, tokens = docs.pop(doc)
                changes.append((source, "en", "v1", "delete", tokens, None))
            else:
                source, before = docs[doc]
                docs[doc] = (source, draw.randrange(9))
                changes.append((source, "en", "v1", "revise", docs[doc][1], before))
        for _ in range(2):
            token_totals.commit(spark.createDataFrame(changes, CHANGES), store, f"day {batch}")
        if batch in (2, 4):
            token_totals.fold(spark, store)
        n, tokens = Counter(s for s, _ in docs.values()), Counter()
        for source, count in docs.values():
            tokens[source] += count
        assert {r.source: (r.docs, r.tokens) for r in token_totals.totals(spark, store).collect()} == {s: (n[s], tokens[s]) for s in n}
    assert len(token_totals._parts(spark, store)[1]) == 2  # the fold and the batch after it
    with pytest.raises(ValueError, match="slash"):
        token_totals.commit(spark.createDataFrame([], CHANGES), store, "2026/06")
