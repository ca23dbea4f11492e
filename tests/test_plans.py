"""Plan shape: pruned scans, pushed filters, no Python in the hot path."""

import pytest

from adlens.operators import profiles
from adlens.plans import jobs
from tests.conftest import tables

PLAIN_JOBS = [jobs.report_region_kpis, jobs.report_media_kpis, jobs.profile_user_tags, jobs.log_row_tags,
              jobs.geo_cache_coverage, jobs.poi_type_counts, jobs.identity_edges, jobs.identity_hot_ids,
              jobs.keyword_top_tags, jobs.winprice_quantiles_approx, jobs.log_duplicate_rows]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_only_the_columns_it_needs(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = jobs.report_region_kpis(spark, tables("sf0.001"))
    plan = _plan(df)
    read = plan[plan.index("ReadSchema: struct<") + len("ReadSchema: struct<"):].split(">")[0]
    cols = {c.split(":")[0] for c in read.split(",")}
    assert cols == {"provincename", "cityname", "requestmode", "processnode", "iseffective", "isbilling",
                    "isbid", "iswin", "adorderid", "winprice", "adpayment"}
    assert "partial_sum" in plan


@pytest.mark.parametrize("job", PLAIN_JOBS, ids=[j.__name__ for j in PLAIN_JOBS])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, tables("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_history_day_range_prunes_partitions(spark, scratch):
    history = spark.read.parquet(f"{tables('sf0.01')}/profile_history.parquet")
    history.write.partitionBy("day").parquet(f"{scratch}/h")
    stored = spark.read.schema(profiles.STORED_SCHEMA).parquet(f"{scratch}/h")
    plan = _plan(profiles.history_rollup(stored, "2026-06-01", "2026-06-03"))
    assert "PartitionFilters: [isnotnull(day" in plan
