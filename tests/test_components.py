import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.operators import members
from adlens.operators.components import RoundLimitExceeded, connected_components
from adlens.operators.identity import identity_components, identity_edges, unified_profiles
from adlens.sources.members import parse_member_lines
from tests.rows import log_rows


def _labels(df):
    return {r.id: r.component for r in df.collect()}


def _union_find(edges, vertices=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v in vertices:
        find(v)
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: min(u for u in parent if find(u) == find(v)) for v in parent}


def test_ring_and_path_are_two_components(spark):
    # Made-up graph: a ring of even ids, a path of odd ids, a person without links.
    v = spark.createDataFrame([(i, f"name{i}", 20 + i) for i in range(40, 53)], "id bigint, name string, age int")
    ring = [(40, 44), (44, 48), (48, 52), (52, 42), (42, 40)]
    path = [(51, 49), (49, 47), (47, 45)]
    e = spark.createDataFrame(ring + path, "src_id bigint, dst_id bigint")
    got = _labels(members.member_components(v, e))
    assert got == {40: 40, 42: 40, 44: 40, 48: 40, 52: 40, 45: 45, 47: 45, 49: 45, 51: 45, 41: 41, 43: 43, 46: 46, 50: 50}


def test_links_to_persons_without_a_line_join_components_but_not_attributes(spark):
    # Made-up person lines; the last one has no age, and no line names person 300.
    lines = spark.createDataFrame([("100 ida 41",), ("200\tned 42",), ("250 zoe",)], "value string")
    v = parse_member_lines(lines)
    e = spark.createDataFrame([(100, 300), (300, 200), (250, 250)], "src_id bigint, dst_id bigint")
    labels = members.member_components(v, e)
    assert _labels(labels) == {100: 100, 200: 100, 300: 100, 250: 250}
    assert sorted(r.id for r in members.component_attrs(v, labels).collect()) == [100, 200]


def test_member_line_rules(spark):
    lines = spark.createDataFrame([("1  ann 3",), ("2 bo 4 extra",), ("x a 1",), ("4 d 1.5",), ("",),
                                   ("5 e +6  ",), ("9223372036854775808 f 1",), ("6 g 7",), ("6 g 7",)],
                                  "value string")
    got = sorted(tuple(r) for r in parse_member_lines(lines).collect())
    assert got == [(2, "bo", 4), (5, "e", 6), (6, "g", 7), (6, "g", 7)]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40),
       st.lists(st.integers(0, 40), max_size=5))
def test_components_equal_union_find(spark, edges, isolated):
    e = spark.createDataFrame(edges or [(0, 0)], "src bigint, dst bigint")
    v = spark.createDataFrame([(i,) for i in isolated] or [(0,)], "id bigint")
    expected = _union_find(edges or [(0, 0)], isolated or [0])
    assert _labels(connected_components(e, vertices=v)) == expected


def test_long_chain_converges(spark):
    n = 300
    perm = list(range(n))
    random.Random(1).shuffle(perm)
    e = spark.createDataFrame([(perm[i], perm[i + 1]) for i in range(n - 1)], "src bigint, dst bigint")
    assert set(_labels(connected_components(e)).values()) == {0}


def test_round_limit_raises_instead_of_returning_partial_labels(spark):
    e = spark.createDataFrame([(i, i + 1) for i in range(64)], "src bigint, dst bigint")
    with pytest.raises(RoundLimitExceeded):
        connected_components(e, max_rounds=1)


def test_hash_colliding_ids_stay_apart(spark):
    log = log_rows(spark, {"imei": "Aa", "mac": "m1"}, {"imei": "BB", "mac": "m2"})
    got = _labels(identity_components(log))
    assert got == {"IM: Aa": "IM: Aa", "MC: m1": "IM: Aa", "IM: BB": "IM: BB", "MC: m2": "IM: BB"}


def test_edges_are_stars_from_the_first_id(spark):
    log = log_rows(spark, {"imei": "1", "mac": "2", "idfa": "3"}, {"imei": "1", "mac": "2", "idfa": "3"}, {})
    got = sorted(tuple(r) for r in identity_edges(log).collect())
    assert got == [("IM: 1", "ID: 3"), ("IM: 1", "IM: 1"), ("IM: 1", "MC: 2")]


def test_unified_profile_keeps_total_weight_and_lists_ids(spark):
    app_dict = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    log = log_rows(spark, {"imei": "1", "mac": "2", "client": 1},
                   {"mac": "2", "openudid": "3", "client": 2},
                   {"idfa": "9", "client": 3})
    out = {(r.component, r.tag): r.weight for r in unified_profiles(log, app_dict, stop).collect()}
    assert out[("IM: 1", "D00010001")] == 1 and out[("IM: 1", "D00010002")] == 1
    assert out[("IM: 1", "OD: 3")] == 0 and out[("ID: 9", "ID: 9")] == 0
    # Each row emits channel, platform, network and carrier tags.
    assert sum(out.values()) == 3 * 4
