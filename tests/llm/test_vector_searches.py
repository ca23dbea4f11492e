import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import ball_tree_search, hard_negatives, vector_blocks

SCHEMA = "vec_id long, embedding array<float>, label int"


def _rows():
    """Made-up vectors with close copies, exact copies, repeated rows, one very common label and odd ones."""
    draw = random.Random(3)
    rows = []
    for k in range(300):
        base = rows[draw.randrange(len(rows))][1] if k % 3 == 1 else [draw.gauss(0, 1) for _ in range(6)]
        rows.append((k, [x + draw.gauss(0, 0.05) for x in base] if k % 3 == 1 else base, draw.choice([0, 0, 1, 2])))
    rows += [(400 + k, rows[10][1], k % 3) for k in range(30)] + [rows[20], rows[20], rows[50]]
    return rows + [(500, None, 1), (510, [], 1), (520, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (530, [math.nan] * 6, 1), (540, [math.inf] + [0.0] * 5, 1),
                   (550, [0.0] * 6, 1), (560, [1.0, 2.0], 1), (570, [1.0, 2.5], 2), (None, rows[0][1], 1), (580, rows[0][1], None)]


def _usable(rows):
    return [(i, [math.floor(256 * x) for x in np.array(v, np.float32).astype(float)], lab) for i, v, lab in rows
            if i is not None and v and None not in v and all(map(math.isfinite, v))]


def _ranked(rows, n, allowed=lambda label: True):
    """(score, id) of the rows other than row n, best first."""
    own = rows[n]
    return sorted(((sum(a * b for a, b in zip(own[1], v)), i) for m, (i, v, lab) in enumerate(rows)
                   if m != n and len(v) == len(own[1]) and allowed(lab)), key=lambda x: (-x[0], x[1]))


@pytest.fixture
def small_shards(monkeypatch):
    for module, name, value in ((vector_blocks, "SHARD", 50), (vector_blocks, "TURN", 16), (ball_tree_search, "LEAF", 4), (hard_negatives, "AT_ONCE", 3)):
        monkeypatch.setattr(module, name, value)


def test_top_k_equals_a_full_scan(spark, small_shards):
    rows = _usable(_rows())
    expected = Counter((i, r, m, s) for n, (i, _, _) in enumerate(rows) if i % 5 == 0
                       for r, (s, m) in enumerate(_ranked(rows, n)[:5], 1))
    got = ball_tree_search.top_k(spark.createDataFrame(_rows(), SCHEMA), F.col("vec_id") % 5 == 0).collect()
    assert Counter((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == expected


def test_balls_far_from_a_query_stay_closed():
    draw = np.random.default_rng(1)
    points = np.floor(256 * (np.repeat(draw.normal(size=(40, 8)), 200, axis=0) + draw.normal(size=(8000, 8)) / 50))
    tree = ball_tree_search.BallTree(points)
    opened, leaf_products = [], vector_blocks.products
    vector_blocks.products = lambda a, b: opened.append(len(b)) or leaf_products(a, b)
    try:
        at, scores = tree.best(points[7], tree.bounds(points[7:8])[0], 5, -2**63, np.arange(8000)[tree.order], -1)
    finally:
        vector_blocks.products = leaf_products
    assert scores.tolist() == sorted((points @ points[7]).astype(int).tolist(), reverse=True)[:5]
    assert sum(opened) < 2000


def test_hard_negatives_equal_a_full_scan(spark, small_shards):
    rows = [r for r in _usable(_rows()) if r[2] is not None]
    expected = Counter()
    for n, (anchor, _, label) in enumerate(rows):
        if anchor % 5 == 0:
            others = _ranked(rows, n, lambda lab: lab != label)
            for p, positive in _ranked(rows, n, lambda lab: lab == label)[:5]:
                band = [(s, m) for s, m in others if 30 * p <= 100 * s <= 90 * p][:10]
                expected.update((anchor, positive, r, m, p, s) for r, (s, m) in enumerate(band, 1))
    got = hard_negatives.hard_negatives(spark.createDataFrame(_rows(), SCHEMA), F.col("vec_id") % 5 == 0).collect()
    assert Counter((r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in got) == expected


def test_scores_beyond_double_precision_are_exact():
    draw = np.random.default_rng(2)
    a, b = np.floor(draw.normal(size=(5, 4)) * 2.0**28), np.floor(draw.normal(size=(7, 4)) * 2.0**28)
    exact = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
    assert vector_blocks.products(a, b).tolist() == exact
    huge = np.full((1, 4), 1e300)
    assert vector_blocks.products(huge, np.concatenate([huge, -huge])).tolist() == [[2**63 - 1024, -2**63]]


def test_no_vectors_and_no_queries(spark):
    empty, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, [1.0], 1)], SCHEMA)
    for vectors in (empty, some):
        assert ball_tree_search.top_k(vectors, F.col("vec_id") == 5).count() == 0
        assert hard_negatives.hard_negatives(vectors, F.col("vec_id") == 5).count() == 0


def test_vectors_too_long_for_double_precision_are_found(spark):
    rows = [(1, [1e300, 0.0], 1), (2, [0.0, 0.0], 1), (3, [1e300, 1e300], 2), (4, [1.0, 1.0], 2)]
    got = ball_tree_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), F.col("vec_id") == 1, 2).collect()
    assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"])] == [(3, 2**63 - 1024), (4, 2**63 - 1024)]
