import math

import pytest
from pyspark.sql import functions as F

from adlens.functions.measures import CORE, MEASURE_NAMES, SQL
from adlens.operators import kpi
from adlens.plans import jobs
from tests.conftest import tables
from tests.rows import log_rows

# (requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid), winprice 2000,
# adpayment 1000, with the measures expected under the core and the SQL rules.
CASES = [
    ((1, 1, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((1, 2, 1, 1, 1, 0, 7), (1, 1, 0, 0, 0, 1, 0, 0, 0), (1, 1, 0, 0, 0, 1, 0, 0, 0)),
    ((1, 3, 1, 1, 1, 1, 7), (1, 1, 1, 0, 0, 1, 1, 2, 1), (1, 1, 1, 0, 0, 1, 1, 2, 1)),
    ((1, 4, 0, 1, 1, 1, 7), (0, 0, 0, 0, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0)),
    ((2, 3, 1, 1, 0, 1, 7), (0, 0, 0, 1, 0, 0, 0, 0, 0), (0, 0, 0, 1, 0, 0, 1, 2, 1)),
    ((3, 3, 1, 1, 1, 1, 0), (0, 0, 0, 0, 1, 1, 0, 0, 0), (0, 0, 0, 0, 1, 1, 0, 2, 1)),
]
FLAGS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid"]


def _row(values, **extra):
    r = dict(zip(FLAGS, values), winprice=2000.0, adpayment=1000.0, sessionid="s")
    r.update(extra)
    return r


@pytest.mark.parametrize("rules,which", [(CORE, 1), (SQL, 2)])
def test_row_measures_follow_the_rule_sets(spark, rules, which):
    log = log_rows(spark, *[_row(c[0]) for c in CASES])
    got = [tuple(r[m] for m in MEASURE_NAMES) for r in kpi.row_kpis(log, rules).collect()]
    assert got == [tuple(float(v) if i >= 7 else v for i, v in enumerate(c[which])) for c in CASES]


def test_grouped_measures_sum_the_rows_and_skip_bad_prices(spark):
    rows = [_row(c[0], provincename="P", cityname="C") for c in CASES]
    rows.append(_row((1, 3, 1, 1, 1, 1, 7), provincename="P", cityname="C", winprice=float("nan")))
    rows.append(_row((1, 3, 1, 1, 1, 1, 7), provincename="P", cityname="C", winprice=float("inf")))
    rows.append(_row((1, 3, 1, 1, 1, 1, 7), provincename=None, cityname="C", winprice=None, adpayment=None))
    out = {(r.provincename, r.cityname): r for r in kpi.region_kpis(log_rows(spark, *rows)).collect()}
    assert set(out) == {("P", "C"), ("", "C")}
    p = out[("P", "C")]
    assert (p.raw_requests, p.wins, p.spend, p.cost) == (5, 3, 2.0, 3.0)
    assert (out[("", "C")].wins, out[("", "C")].spend) == (1, 0.0)


def test_nulls_read_as_zero(spark):
    log = log_rows(spark, {"sessionid": "s", "requestmode": None, "processnode": None,
                           "iseffective": None, "winprice": None})
    r = kpi.row_kpis(log).first()
    assert [r[m] for m in MEASURE_NAMES] == [0, 0, 0, 0, 0, 0, 0, 0.0, 0.0]


def test_core_reports_agree_on_grand_totals(spark):
    d = tables("sf0.01")
    totals = []
    for job in (jobs.report_region_kpis, jobs.report_carrier_kpis, jobs.report_network_kpis,
                jobs.report_os_kpis, jobs.report_client_kpis, jobs.report_media_kpis,
                jobs.report_daily_kpis, jobs.report_region_app_kpis):
        row = job(spark, d).agg(*[F.sum(m).alias(m) for m in MEASURE_NAMES]).first()
        totals.append([row[m] for m in MEASURE_NAMES])
    for t in totals[1:]:
        assert t[:7] == totals[0][:7]
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(t[7:], totals[0][7:]))


def test_measure_orderings_hold(spark):
    r = jobs.report_region_kpis(spark, tables("odd"))
    bad = r.where((F.col("raw_requests") < F.col("valid_requests")) | (F.col("valid_requests") < F.col("ad_requests"))
                  | (F.col("wins") > F.col("bids")))
    assert bad.isEmpty()


def test_report_lines_write_values_as_doubles(spark):
    report = spark.createDataFrame(
        [("P", "C", 12, 10000000, 0, 0, 0, 0, 0, 166.2541, 0.0005)],
        "provincename string, cityname string, raw_requests bigint, valid_requests bigint, ad_requests bigint, "
        "impressions bigint, clicks bigint, bids bigint, wins bigint, spend double, cost double")
    assert kpi.report_lines(report).first().line == "(P,C),12.0,1.0E7,0.0,0.0,0.0,0.0,0.0,166.2541,5.0E-4"


def test_report_lines_cover_every_group(spark):
    d = tables("sf0.01")
    lines = jobs.report_region_lines(spark, d)
    assert lines.count() == jobs.report_region_kpis(spark, d).count()
    assert lines.where(~F.col("line").startswith("(")).isEmpty()


@pytest.mark.parametrize("value,text", [
    (12.0, "12.0"), (166.2541, "166.2541"), (1e7, "1.0E7"), (5e-4, "5.0E-4"), (0.0, "0.0"), (0.001, "0.001"),
    (9999999.0, "9999999.0"), (123456789.0, "1.23456789E8"), (1e23, "1.0E23"), (2e-3, "0.002"),
    (1234.5, "1234.5"), (0.1 + 0.2, "0.30000000000000004"), (1.5e-5, "1.5E-5"), (-3.25, "-3.25"),
])
def test_jvm_double_text(value, text):
    from adlens.functions.formatting import jvm_double_text
    assert jvm_double_text(value) == text
    assert float(text) == value


def test_report_lines_match_the_rows_they_render(spark):
    from adlens.functions.formatting import jvm_double_text
    d = tables("odd")
    rows = jobs.report_region_kpis(spark, d).collect()
    expected = sorted(f"({r.provincename},{r.cityname})," + ",".join(jvm_double_text(float(r[m])) for m in MEASURE_NAMES)
                      for r in rows)
    assert sorted(r.line for r in jobs.report_region_lines(spark, d).collect()) == expected


def test_formatter_loads_where_the_package_is_not_installed(tmp_path):
    import os
    import subprocess
    import sys

    from pyspark import cloudpickle

    from adlens.functions.formatting import jvm_double_text
    blob = tmp_path / "fmt.pkl"
    blob.write_bytes(cloudpickle.dumps(jvm_double_text))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    code = "import pickle,sys; f=pickle.load(open(sys.argv[1],'rb')); print(f(1e7))"
    out = subprocess.run([sys.executable, "-c", code, str(blob)], cwd=tmp_path, env=env,
                         capture_output=True, text=True, timeout=120)
    assert out.returncode == 0, out.stderr
    assert out.stdout.strip() == "1.0E7"


def test_no_finite_price_is_lost(spark):
    won = dict(iseffective=1, isbilling=1, isbid=1, iswin=1, adorderid=5)
    prices = [1e22, 4e-7, 1234.5, float("nan"), float("inf"), None]
    log = log_rows(spark, *[{**won, "winprice": p, "adpayment": p if p != 1e22 else 4e-7} for p in prices])
    row = kpi.region_kpis(log).first()
    assert row.spend == pytest.approx(1e19, rel=1e-12)
    assert row.cost == pytest.approx((1234.5 + 8e-7) / 1000, rel=1e-14)
