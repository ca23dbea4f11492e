import os

from pyspark.sql import functions as F

from adlens.operators import profiles
from adlens.plans import inputs as I
from adlens.plans import jobs
from tests.conftest import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_region_json_has_one_folder_per_group(spark, scratch):
    d = tables("odd")
    out = f"{scratch}/json"
    counts = jobs.report_region_json(spark, d, out=out)
    back = spark.read.schema("ct bigint, provincename string, cityname string").json(out)
    fix = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("provincename", "cityname")]
    assert _rows(back.select(*fix, "ct")) == _rows(counts)
    province_dirs = [p for p in os.listdir(out) if p.startswith("provincename=")]
    assert len(province_dirs) == counts.select("provincename").distinct().count()
    one = counts.where((F.col("provincename") != "") & (F.col("cityname") != "")).first()
    folder = spark.read.schema("ct bigint").json(f"{out}/provincename={one.provincename}/cityname={one.cityname}")
    assert [r.ct for r in folder.collect()] == [one.ct]


def test_daily_upsert_replaces_only_the_written_users_of_the_day(spark, scratch):
    d = tables("odd")
    table = f"{scratch}/profiles"
    day = "2026-06-07"
    after = jobs.profile_daily_upsert(spark, d, day=day, table=table)
    history = I.history(spark, d).select("user_key", "day", "tags")
    new = profiles.tag_lists(jobs.profile_user_tags(spark, d))
    new_users = {r.user_key for r in new.collect()}
    assert _rows(after.where(F.col("day") != day)) == _rows(history.where(F.col("day") != day))
    kept = history.where((F.col("day") == day) & ~F.col("user_key").isin(list(new_users)))
    expected_day = _rows(kept.unionByName(new.select("user_key", F.lit(day).alias("day"), "tags")))
    assert _rows(after.where(F.col("day") == day)) == expected_day
    before = _rows(after)
    again = jobs.profile_daily_upsert(spark, d, day=day, table=table)
    assert _rows(again) == before


def test_stopped_first_profile_write_keeps_the_history(spark, scratch):
    table = f"{scratch}/profiles"
    seed = spark.createDataFrame([("u", "2026-01-01", [("t", 2)])], "user_key string, day string, " + f"tags {profiles.TAG_LIST}")
    os.makedirs(f"{table}/version=0/day=2026-01-01")  # as if the first write had stopped
    new = spark.createDataFrame([("v", "x", 1)], "user_key string, tag string, weight long")
    after = profiles.upsert_daily_profiles(spark, table, new, "2026-01-02", seed=seed)
    assert sorted((r.user_key, r.day) for r in after.collect()) == [("u", "2026-01-01"), ("v", "2026-01-02")]
