"""Oracle SQL (DuckDB) stating what the measure reports in kpi.py return, over the tables registered as views."""

from adlens.operators.sql_fragments import APP_DICT, measure_aggregates, not_blank, row_measures

REGION_KPIS = f"""
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
  {measure_aggregates('core')}
FROM adlog GROUP BY 1, 2"""

REGION_KPIS_SQL_RULES = f"""
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
  {measure_aggregates('sql')}
FROM adlog GROUP BY 1, 2"""

CARRIER_KPIS = f"SELECT coalesce(ispname, '') AS ispname, {measure_aggregates('core')} FROM adlog GROUP BY 1"

NETWORK_KPIS = (f"SELECT coalesce(networkmannername, '') AS networkmannername, {measure_aggregates('core')} "
                "FROM adlog GROUP BY 1")

OS_KPIS = f"SELECT coalesce(osversion, '') AS osversion, {measure_aggregates('core')} FROM adlog GROUP BY 1"

CLIENT_KPIS = f"SELECT coalesce(client, 0) AS client, {measure_aggregates('core')} FROM adlog GROUP BY 1"

DAILY_KPIS = f"""
SELECT CASE WHEN regexp_full_match(substr(requestdate, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(substr(requestdate, 1, 10) AS DATE) END AS day,
  {measure_aggregates('core')}
FROM adlog GROUP BY 1"""

_FILLED = f"""(SELECT l.*, CASE WHEN {not_blank('l.appname')} THEN l.appname ELSE d.appname END AS filled_appname
   FROM adlog l LEFT JOIN {APP_DICT} d ON l.appid = d.appid)"""

MEDIA_KPIS = f"SELECT filled_appname AS appname, {measure_aggregates('core')} FROM {_FILLED} GROUP BY 1"

REGION_APP_KPIS = f"""
SELECT coalesce(provincename, '') AS provincename, filled_appname AS appname, {measure_aggregates('core')}
FROM {_FILLED} GROUP BY 1, 2"""

REGION_COUNTS = """
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname, count(*) AS ct
FROM adlog GROUP BY 1, 2"""

ROW_MEASURES = f"SELECT sessionid, requestdate, {row_measures('core')} FROM adlog"

ROW_MEASURES_SQL_RULES = f"SELECT sessionid, requestdate, {row_measures('sql')} FROM adlog"

HOURLY_KPIS = f"""
SELECT date_trunc('hour', TRY_STRPTIME(requestdate, '%Y-%m-%d %H:%M:%S')) AS hour_start,
  {measure_aggregates('core')}
FROM adlog
WHERE regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND TRY_STRPTIME(requestdate, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1"""

APP_DAILY_KPIS = f"""
SELECT filled_appname AS appname,
  CASE WHEN regexp_full_match(substr(requestdate, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN TRY_CAST(substr(requestdate, 1, 10) AS DATE) END AS day,
  {measure_aggregates('core')}
FROM {_FILLED} GROUP BY 1, 2"""
