import random
import re

import numpy as np

from adlens.llm import ngram_join
from tests.llm.made_up import documents, odd_texts, words


def _shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(found[k:k + 5]) for k in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} - {()}


def _components(texts):
    sets, label = [_shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return {k: (len(s), c) for k, (s, c) in enumerate(zip(sets, label))}


def test_classes_match_all_pairs(spark):
    draw = random.Random(4)
    common, texts = words(99, 50), odd_texts()
    for family in range(12):
        base = words(family, draw.choice([5, 8, 60, 300]))
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 60))):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy + draw.choice([[], common])).replace("a", draw.choice("aA")))
    got = ngram_join.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _components(texts)
    kept = ngram_join.keep_one_of_each(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, (_, c) in _components(texts).items() if k == c)


def test_a_text_without_an_id_links_others(spark):
    base = words(5, 200)
    changed = lambda first: " ".join("changed" if k % 40 == first else w for k, w in enumerate(base))
    between, ends = " ".join(base), [changed(10), changed(30)]
    assert set(_components(ends).values()) == {(196, 0), (196, 1)}
    assert {c for _, c in _components([*ends, between]).values()} == {0}
    rows = [(1, ends[0]), (2, ends[1]), (None, between), (None, between), (None, "another text that links with nothing")]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 1), (0, 1), (1, 1), (2, 1)]


def test_tree_walk_finds_the_same_members_as_set_comparison():
    draw = np.random.default_rng(1)
    for _ in range(200):
        query = np.unique(draw.integers(60, size=40))
        members = [np.unique(np.concatenate([draw.permutation(query)[:draw.integers(1, len(query) + 1)],
                                             draw.integers(60, size=draw.integers(6))])) for _ in range(12)]
        members.sort(key=lambda m: m.tolist())
        expected = {k for k, m in enumerate(members)
                    if 100 * len(np.intersect1d(m, query)) >= 75 * len(np.union1d(m, query))}
        assert set(ngram_join.matches(query, members)) == expected


def test_empty_and_wordless_tables(spark):
    assert ngram_join.near_duplicates(documents(spark, [])).count() == 0
    assert [(r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents(spark, [None])).collect()] == [(0, 0)]
