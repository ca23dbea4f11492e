import datetime

import pytest

from adlens.operators import audience, clicks, clicks_sql
from adlens.plans import jobs
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import tables
from tests.rows import log_rows

CASES = [
    (jobs.click_last_impression, clicks_sql.LAST_IMPRESSIONS, 0),
    (jobs.advertiser_person_reach, clicks_sql.PERSON_REACH, 0),
    (jobs.audience_lookalike, clicks_sql.LOOKALIKES, 1e-9),
    (jobs.audience_tag_index, clicks_sql.TAG_INDEX, 1e-9),
    (jobs.advertiser_reach_any_days, clicks_sql.WEEKLY_REACH, 0.05),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,rel", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_oracle_sql(spark, folder, job, sql, rel):
    got = job(spark, tables(folder))
    if rel < 0.01:
        return assert_same_rows(got, sql, tables(folder), rel or 1e-9)
    expected = {r[:-1]: r[-1] for r in duck_rows(sql, tables(folder))[1]}
    found = {tuple(r)[:-1]: r[-1] for r in got.collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - n) <= rel * n for k, n in expected.items())


def _ads(spark, *events):
    """Made-up log rows (kind, imei, advertiser, time); kind is impression or click."""
    mode = {"impression": 2, "click": 3}
    return log_rows(spark, *[{"sessionid": str(n), "requestmode": mode[kind], "iseffective": 1, "imei": imei, "advertisersid": adv, "requestdate": time}
                             for n, (kind, imei, adv, time) in enumerate(events)])


def test_clicks_find_the_last_impression_across_hours_and_ties(spark):
    log = _ads(spark, ("impression", "a", 1, "2026-06-01 09:10:00"), ("impression", "a", 1, "2026-06-01 09:10:00"),
               ("click", "a", 1, "2026-06-03 10:00:00"), ("impression", "a", 1, "2026-06-03 10:00:00"), ("impression", "a", 1, "2026-06-03 10:00:01"),
               ("click", "a", 1, "2026-06-03 10:59:59"), ("click", "a", 2, "2026-06-03 11:00:00"), ("click", "b", 1, "2026-06-03 11:00:00"),
               ("click", "a", 1, "2026-06-01 09:09:59"), ("click", "a", 1, "2026/06/03"), ("click", "", 1, "2026-06-03 11:00:00"))
    found = {r.sessionid: (r.shown_at and r.shown_at.strftime("%d %H:%M:%S"), r.impressions_before) for r in clicks.last_impressions(log).collect()}
    assert found == {"2": ("03 10:00:00", 3), "5": ("03 10:00:01", 4), "6": (None, 0), "7": (None, 0), "8": (None, 0)}


def test_a_placeholder_id_makes_no_pairs(spark):
    hours = [f"2026-06-{d:02d} {h:02d}:30:00" for d in (1, 2) for h in range(24)]
    log = _ads(spark, *[(kind, "000000000000000", 1, t) for t in hours for kind in ("impression", "click") for _ in range(20)])
    found = clicks.last_impressions(log)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.impressions_before for r in found.collect()) == [20 * k for k in range(1, 49) for _ in range(20)]


def test_proportional_profiles_score_alike(spark):
    profile = {"seed": (3, 1, 0), "same": (3, 1, 0), "tenfold": (30, 10, 0), "other": (0, 0, 5), "third": (7, 0, 1)}
    rows = spark.createDataFrame([(u, f"t{k}", w) for u, ws in profile.items() for k, w in enumerate(ws) if w], "user_key string, tag string, weight long")
    seeds = spark.createDataFrame([("seed",)], "user_key string")
    score = {r.user_key: r.score for r in audience.lookalikes(rows, seeds).collect()}
    assert score == {"same": 1.0, "tenfold": 1.0, "other": 0.0, "third": pytest.approx(21 / (50 * 10) ** 0.5)}
    assert audience.lookalikes(rows, seeds.limit(0)).count() == 0
    index = {r.tag: r.tag_index for r in audience.tag_index(rows, seeds).collect()}
    assert index == {"t0": 125.0, "t1": pytest.approx(500 / 3), "t2": 0.0}
    assert {r.tag_index for r in audience.tag_index(rows, seeds.limit(0)).collect()} == {None}


def test_stored_summaries_answer_any_range(spark, scratch):
    log = _ads(spark, *[("impression", str(n), 1, f"2026-06-0{d} 08:00:00") for d in (1, 2, 3) for n in range(10 * d)])
    jobs.sinks.write_snapshot(clicks.daily_reach(log), scratch)
    day = lambda d: datetime.date(2026, 6, d)
    ranges = spark.createDataFrame([(day(1), day(2)), (day(1), day(3)), (day(3), day(9)), (day(4), day(5))], "first_day date, last_day date")
    found = jobs.advertiser_reach_any_days(spark, "no such folder", ranges, scratch).collect()
    assert sorted((r.last_day.day, round(r.users)) for r in found) == [(2, 20), (3, 30), (9, 30)]
