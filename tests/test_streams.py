"""Streaming jobs: final results equal the batch answers, and a restart from the
checkpoint neither loses nor repeats rows."""

import os

import pytest

from adlens.operators import clicks_sql, identity_sql, kpi_sql, tagging_sql
from adlens.plans import inputs as I
from adlens.plans import jobs
from adlens.streaming import clicks as click_streams
from adlens.streaming import jobs as streams
from tests.compare import assert_same_rows
from tests.conftest import tables
from tests.rows import log_rows


@pytest.mark.parametrize("job,sql", [
    (jobs.report_kpis_stream, kpi_sql.REGION_KPIS),
    (jobs.report_hourly_kpis_stream, kpi_sql.HOURLY_KPIS),
    (jobs.profile_stream_upsert, tagging_sql.DAILY_USER_TAG_WEIGHTS),
    (jobs.identity_components_incremental, identity_sql.INCREMENTAL_COMPONENTS),
    (jobs.click_impressions_stream, clicks_sql.IMPRESSIONS_WITHIN_A_DAY),
], ids=["region", "hourly", "profiles", "incremental_components", "click_impressions"])
def test_stream_result_matches_oracle_sql(spark, job, sql):
    folder = tables("odd")
    assert_same_rows(job(spark, folder), sql, folder)


def _land_in_parts(spark, folder: str, dest: str, parts: int) -> list[str]:
    """Split the log into ``parts`` files landing one after another."""
    log = I.log(spark, folder)
    pieces = log.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, piece in enumerate(pieces):
        staging = os.path.join(dest, f"staging-{i}")
        piece.coalesce(1).write.parquet(staging)
        name = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        paths.append(os.path.join(staging, name))
    return paths


def test_region_stream_resumes_without_double_counting(spark, scratch):
    folder = tables("odd")
    files = _land_in_parts(spark, folder, scratch, 3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    os.link(files[0], os.path.join(landing, "part-0.parquet"))
    streams.region_kpis_stream(spark, landing, table, ckpt, files_per_batch=1)
    # The job stops here; two more files land before it is started again.
    os.link(files[1], os.path.join(landing, "part-1.parquet"))
    os.link(files[2], os.path.join(landing, "part-2.parquet"))
    result = streams.region_kpis_stream(spark, landing, table, ckpt, files_per_batch=1)
    assert_same_rows(result, kpi_sql.REGION_KPIS, folder)
    # A third start with nothing new changes nothing.
    again = streams.region_kpis_stream(spark, landing, table, ckpt, files_per_batch=1)
    assert_same_rows(again, kpi_sql.REGION_KPIS, folder)


def test_profile_stream_resumes_without_double_counting(spark, scratch):
    folder = tables("odd")
    files = _land_in_parts(spark, folder, scratch, 2)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    side = dict(app_dict=I.app_dict(spark, folder), stopwords=I.stopwords(spark, folder),
                geo_cache=I.geo_cache(spark, folder))
    os.link(files[0], os.path.join(landing, "part-0.parquet"))
    streams.profile_stream(spark, landing, table, ckpt, **side)
    os.link(files[1], os.path.join(landing, "part-1.parquet"))
    result = streams.profile_stream(spark, landing, table, ckpt, **side)
    assert_same_rows(result, tagging_sql.DAILY_USER_TAG_WEIGHTS, folder)


def test_incremental_components_take_up_new_days_and_late_rows(spark, scratch):
    from pyspark.sql import functions as F

    from adlens.operators.identity import identity_components, incremental_components, request_batch
    log = I.log(spark, tables("odd")).withColumn("_late", F.crc32("sessionid") % 7 == 0)
    days = sorted(r[0] for r in log.select(request_batch()).distinct().collect() if r[0] is not None)
    state = os.path.join(scratch, "state")
    # Some days are there at first, without their late rows; the rest arrives before the second run.
    early = log.where(request_batch().isin(days[1:-2]) & ~F.col("_late")).drop("_late")
    incremental_components(early, state)
    whole = log.drop("_late")
    result = incremental_components(whole, state)
    assert_same_rows(result, identity_sql.INCREMENTAL_COMPONENTS, tables("odd"))
    labels = {r.id: r.component for r in identity_components(whole).collect()}
    assert {r.id: r.component for r in result.collect()} == labels
    # Nothing new: nothing is stored, the labels stay.
    stored = sorted(os.listdir(f"{state}/merges"))
    assert incremental_components(whole, state).count() == len(labels)
    assert sorted(os.listdir(f"{state}/merges")) == stored


@pytest.mark.parametrize("at_once", [4, 31])
def test_labels_after_every_batch_equal_components_of_the_rows_so_far(spark, scratch, at_once):
    from pyspark.sql import functions as F

    from adlens.functions.ids import all_user_ids
    from adlens.operators.identity import incremental_components, request_batch, stored_merges
    from tests.test_components import _union_find
    log = I.log(spark, tables("sf0.001"))
    state = os.path.join(scratch, "state")
    incremental_components(log, state, batches_at_once=at_once)
    rows = log.select(request_batch().alias("b"), all_user_ids().alias("ids")).where(F.size("ids") > 0).collect()
    labels = sorted({r.b for r in rows if r.b is not None}) + ([None] if any(r.b is None for r in rows) else [])
    assert len(os.listdir(f"{state}/merges")) == -(-len(labels) // at_once)
    merges = {r.id: r for r in stored_merges(spark, state).collect()}

    def component(i, at):
        while merges[i].since is not None and merges[i].since <= at:
            i = merges[i].parent
        return i

    for index, label in enumerate(labels):
        edges = [(r.ids[0], i) for r in rows if r.b in labels[:index + 1] for i in r.ids]
        at = "1" if label is None else f"0{label}"
        got = {i: component(i, at) for i, r in merges.items() if r.first <= at}
        assert got == _union_find(edges), label


def test_a_stopped_run_is_taken_up_again(spark, scratch):
    from adlens.operators.identity import incremental_components
    log, state = I.log(spark, tables("sf0.001")), os.path.join(scratch, "state")
    incremental_components(log, state, batches_at_once=3)
    # As if the run had stopped before the links of its last step were stored, and while the step before it was.
    last = sorted(os.listdir(f"{state}/links"))
    for name in last[-2:]:
        os.remove(f"{state}/links/{name}/_SUCCESS")
    assert_same_rows(incremental_components(log, state), identity_sql.INCREMENTAL_COMPONENTS, tables("sf0.001"))


def test_click_stream_counts_late_impressions_and_repeats_nothing_after_a_stop(spark, scratch, monkeypatch):
    folder = tables("odd")
    files = _land_in_parts(spark, folder, scratch, 3)
    landing, table, ckpt = (os.path.join(scratch, name) for name in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    start = lambda: click_streams.click_impressions_stream(spark, landing, table, ckpt, files_per_batch=1)
    os.link(files[0], os.path.join(landing, "part-0.parquet"))
    start()
    os.link(files[1], os.path.join(landing, "part-1.parquet"))
    # The second batch stores its rows and then fails; it is taken again after the restart.
    with monkeypatch.context() as broken:
        broken.setattr(click_streams, "impressions_before_clicks", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            start()
    os.link(files[2], os.path.join(landing, "part-2.parquet"))
    assert_same_rows(start(), clicks_sql.IMPRESSIONS_WITHIN_A_DAY, folder)
    assert_same_rows(start(), clicks_sql.IMPRESSIONS_WITHIN_A_DAY, folder)


def test_click_stream_joins_without_sending_users_to_the_driver(spark, scratch, monkeypatch):
    log_rows(spark, *[{"sessionid": f"s{n}", "imei": "i1", "requestdate": "2026-06-01 10:00:00", "requestmode": mode, "iseffective": 1}
                      for n, mode in enumerate((2, 2, 3))]).write.parquet(f"{scratch}/log")
    joined, count = [], click_streams.impressions_before_clicks
    monkeypatch.setattr(click_streams, "impressions_before_clicks", lambda rows, *rest: joined.append(rows) or count(rows, *rest))
    found = click_streams.click_impressions_stream(spark, f"{scratch}/log", f"{scratch}/table", f"{scratch}/checkpoint")
    for df in (*joined, found):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert [(r.sessionid, r.impressions) for r in found.collect()] == [("s2", 2)]
