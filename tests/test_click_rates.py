import math
import random

from adlens.operators.click_rates import click_rates
from tests.rows import log_rows


def _ads(spark, day_rows, seed=7):
    """Made-up ads: the slot type decides how often an impression is followed by a click."""
    rng, rates = random.Random(seed), {1: 0.05, 2: 0.2, 3: 0.6}
    rows, clicked = [], {}
    for day, n in day_rows:
        for k in range(n):
            slot, session = rng.choice([1, 2, 3]), f"{day}-{k}"
            ad = {"sessionid": session, "iseffective": 1, "adspacetype": slot, "advertisersid": rng.randrange(5), "imei": str(k),
                  "requestdate": f"2026-06-0{day} {rng.randrange(24):02d}:00:00"}
            rows.append(ad | {"requestmode": 2})
            clicked[session] = rng.random() < rates[slot]
            if clicked[session]:
                rows.append(ad | {"requestmode": 3})
    return rows, clicked


def test_rates_of_later_days_beat_the_mean_rate(spark):
    rows, clicked = _ads(spark, [(1, 900), (2, 900), (3, 600)])
    got = {r.sessionid: r.click_rate for r in click_rates(log_rows(spark, *rows), "2026-06-03").collect()}
    assert got.keys() == {s for s in clicked if s.startswith("3-")}
    past = [c for s, c in clicked.items() if s not in got]
    mean = sum(past) / len(past)
    loss = lambda rate: -sum(math.log(max(rate(s) if clicked[s] else 1 - rate(s), 1e-9)) for s in got) / len(got)
    assert loss(got.get) < 0.9 * loss(lambda s: mean)
    assert abs(sum(got.values()) / len(got) - mean) < 0.05


def test_later_rows_change_no_score(spark):
    rows, _ = _ads(spark, [(1, 200), (2, 50)])
    later, _ = _ads(spark, [(2, 300)], seed=8)
    more = [r | {"sessionid": "x" + r["sessionid"]} for r in later]
    first = {r.sessionid: r.click_rate for r in click_rates(log_rows(spark, *rows), "2026-06-02").collect()}
    second = {r.sessionid: r.click_rate for r in click_rates(log_rows(spark, *rows, *more), "2026-06-02").collect()}
    assert all(abs(second[s] - rate) < 1e-9 for s, rate in first.items())


def test_a_past_without_clicks_or_impressions(spark):
    shown = {"requestmode": 2, "iseffective": 1, "imei": None, "networkmannername": None}
    log = log_rows(spark, shown | {"requestdate": "2026-06-01 01:00:00"}, shown | {"requestdate": "2026-06-02 01:00:00"}, shown | {"requestdate": "2026-06-03"})
    assert [r.click_rate for r in click_rates(log, "2026-06-02").collect()] == [0.0]
    assert [r.click_rate for r in click_rates(log, "2026-06-01").collect()] == [None, None]
