import datetime
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.operators.identity import person_key_history
from adlens.operators.merges import label_periods, labels_at, merge_forest
from tests.rows import log_rows
from tests.test_components import _union_find


def _check_all_times(spark, links):
    forest = merge_forest(spark.createDataFrame(links, "src long, dst long, at int"))
    rows = {r.id: r for r in forest.collect()}
    expected, labels = {}, {}
    for t in range(max(at for *_, at in links) + 1):
        expected[t] = _union_find([(a, b) for a, b, at in links if at <= t])
        labels |= {v: labels.get(v, t) for v in expected[t].values()}

        def label(v):
            while rows[v].since is not None and rows[v].since <= t:
                v = rows[v].parent
            return v

        assert {v: label(v) for v, r in rows.items() if r.first <= t} == expected[t]
    periods = label_periods(forest).collect()
    assert {p.label for p in periods} == set(labels)
    for t, whole in expected.items():
        now = [p for p in periods if p.valid_from <= t and (p.valid_to is None or t < p.valid_to)]
        assert sorted((p.label, p.current) for p in now) == sorted((v, whole[v]) for v, t0 in labels.items() if t0 <= t)
    return forest, expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25), st.integers(0, 6)), min_size=1, max_size=40))
def test_the_forest_gives_the_components_of_every_time(spark, links):
    _check_all_times(spark, links)


def test_a_long_chain_linked_in_random_order(spark):
    order = random.Random(3)
    times, names = order.sample(range(60), 60), order.sample(range(61), 61)
    forest, expected = _check_all_times(spark, [(names[k], names[k + 1], t) for k, t in enumerate(times)])
    assert {r.id: r.component for r in labels_at(forest, 30).collect()} == expected[30]


def test_old_person_keys_lead_to_the_current_person(spark):
    # Made-up ids: m5 and m3 are two persons, joined on the 4th; a smaller id turns up on the 6th.
    log = log_rows(spark, {"mac": "5", "idfa": "x", "requestdate": "2026-06-01 08:00:00"}, {"mac": "3", "requestdate": "2026-06-02 08:00:00"},
                   {"mac": "3", "idfa": "x", "requestdate": "2026-06-04"}, {"mac": "9", "openudid": "0", "requestdate": "none"},
                   {"androidid": "1", "mac": "3", "requestdate": "2026-06-06 23:00:00"})
    day = lambda d: d and datetime.date(2026, 6, d)
    got = sorted(((r.person_key, r.current_key, r.valid_from, r.valid_to) for r in person_key_history(log).collect()), key=str)
    assert got == [("AD: 1", "AD: 1", day(6), None), ("ID: x", "AD: 1", day(6), None), ("ID: x", "ID: x", day(1), day(6)),
                   ("MC: 3", "AD: 1", day(6), None), ("MC: 3", "ID: x", day(4), day(6)), ("MC: 3", "MC: 3", day(2), day(4))]
