"""Approximate jobs against exact answers computed by DuckDB over the same tables."""

import math

import pytest

from adlens.operators.sql_fragments import PRIMARY_ID, measure_conditions
from adlens.operators.tagging_sql import KEYWORD_COUNTS
from adlens.plans import jobs
from tests.compare import duck_rows
from tests.conftest import tables

FOLDERS = ["sf0.01", "odd", "sf0.1"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_region_users_within_five_percent(spark, folder):
    d = tables(folder)
    _, exact = duck_rows(f"""SELECT coalesce(provincename, ''), coalesce(cityname, ''), count(DISTINCT {PRIMARY_ID})
                             FROM adlog WHERE {PRIMARY_ID} IS NOT NULL GROUP BY 1, 2""", d)
    got = {(r.provincename, r.cityname): r.users for r in jobs.region_unique_users_approx(spark, d).collect()}
    assert len(got) == len(exact)
    for p, c, n in exact:
        assert abs(got[(p, c)] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_app_users_within_five_percent(spark, folder):
    d = tables(folder)
    _, exact = duck_rows(f"""SELECT coalesce(appid, ''), count(DISTINCT {PRIMARY_ID}) FROM adlog
                             WHERE {PRIMARY_ID} IS NOT NULL GROUP BY 1""", d)
    got = {r.appid: r.users for r in jobs.app_unique_users_approx(spark, d).collect()}
    assert len(got) == len(exact)
    for a, n in exact:
        assert abs(got[a] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantile_ranks_within_one_percent(spark, folder):
    d = tables(folder)
    wins = measure_conditions("core")["wins"]
    _, rows = duck_rows(f"SELECT adplatformproviderid, winprice FROM adlog WHERE {wins} AND isfinite(winprice)", d)
    prices: dict = {}
    for pid, price in rows:
        prices.setdefault(pid, []).append(price)
    got = {r.adplatformproviderid: r for r in jobs.winprice_quantiles_approx(spark, d).collect()}
    assert set(got) == set(prices)
    for pid, values in prices.items():
        values.sort()
        n = len(values)
        assert got[pid].prices == n
        for q, est in ((0.5, got[pid].p50), (0.9, got[pid].p90), (0.99, got[pid].p99)):
            exact_rank = math.ceil(q * n)
            lo = sum(1 for v in values if v < est) + 1
            hi = sum(1 for v in values if v <= est)
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_cover_the_threshold(spark, folder):
    d = tables(folder)
    _, exact = duck_rows(KEYWORD_COUNTS, d)
    total = sum(n for _, n in exact)
    got = {r.tag: r.emissions for r in jobs.keyword_heavy_hitters_approx(spark, d).collect()}
    for tag, n in exact:
        if n >= 0.001 * total:
            assert abs(got[tag] - n) <= 0.01 * n
        if n < 0.0005 * total:
            assert tag not in got


def test_repartitioning_changes_nothing(spark):
    from adlens.operators import kpi, tagging
    from adlens.plans import inputs as I
    d = tables("odd")
    log = I.log(spark, d)
    a = sorted(map(tuple, kpi.region_kpis(log).collect()))
    b = sorted(map(tuple, kpi.region_kpis(log.repartition(3, "sessionid")).collect()))
    assert a == b
    side = (I.app_dict(spark, d), I.stopwords(spark, d), I.geo_cache(spark, d))
    t1 = sorted(map(tuple, tagging.user_tag_weights(log, *side).collect()))
    t2 = sorted(map(tuple, tagging.user_tag_weights(log.repartition(5), *side).collect()))
    assert t1 == t2


def test_large_groups_use_the_sketch_within_bounds(spark):
    from adlens.operators.stats import unique_users
    from tests.rows import log_rows
    # Made-up users: 3000 in one province (some seen twice), 7 in another.
    rows = [{"provincename": "big", "cityname": "c", "imei": f"86{i:08d}"} for i in range(3000)]
    rows += [{"provincename": "big", "cityname": "c", "imei": f"86{i:08d}"} for i in range(500)]
    rows += [{"provincename": "small", "cityname": "c", "mac": f"m{i}"} for i in range(7)]
    got = {r.provincename: r.users for r in unique_users(log_rows(spark, *rows), ["provincename", "cityname"]).collect()}
    assert got["small"] == 7.0
    assert abs(got["big"] - 3000) <= 0.05 * 3000
