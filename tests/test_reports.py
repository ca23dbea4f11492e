import pytest

from adlens.operators import kpi_sql
from adlens.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import tables

CASES = [
    (jobs.report_region_kpis, kpi_sql.REGION_KPIS),
    (jobs.report_region_kpis_sql, kpi_sql.REGION_KPIS_SQL_RULES),
    (jobs.report_carrier_kpis, kpi_sql.CARRIER_KPIS),
    (jobs.report_network_kpis, kpi_sql.NETWORK_KPIS),
    (jobs.report_os_kpis, kpi_sql.OS_KPIS),
    (jobs.report_client_kpis, kpi_sql.CLIENT_KPIS),
    (jobs.report_daily_kpis, kpi_sql.DAILY_KPIS),
    (jobs.report_media_kpis, kpi_sql.MEDIA_KPIS),
    (jobs.report_app_daily_kpis, kpi_sql.APP_DAILY_KPIS),
    (jobs.report_region_app_kpis, kpi_sql.REGION_APP_KPIS),
    (jobs.report_region_counts, kpi_sql.REGION_COUNTS),
    (jobs.kpi_row_measures, kpi_sql.ROW_MEASURES),
    (jobs.kpi_row_measures_sql, kpi_sql.ROW_MEASURES_SQL_RULES),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_oracle_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, tables(folder)), sql, tables(folder))
