"""Oracle SQL (DuckDB) stating what the dictionary and stop-word readers in sources/dictionaries.py return."""

from adlens.operators.sql_fragments import APP_DICT

APP_DICT_PARSED = f"SELECT appid, appname FROM {APP_DICT}"

APP_DICT_CONFLICTS = """
SELECT appid, list_sort(list(DISTINCT appname)) AS names, count(*) AS lines,
       arg_max(appname, file_name || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS winner
FROM (SELECT file_name, line_no, f[5] AS appid, f[2] AS appname
      FROM (SELECT file_name, line_no, string_split(value, chr(9)) AS f FROM app_dict_lines) WHERE len(f) >= 5)
GROUP BY appid HAVING count(DISTINCT appname) >= 2"""

STOPWORD_SET = "SELECT DISTINCT value AS word FROM stopword_lines"

PUBLISHED_REGISTRY = f"""
SELECT appid, appname FROM app_registry WHERE appid NOT IN (SELECT appid FROM {APP_DICT})
UNION ALL SELECT appid, appname FROM {APP_DICT}"""
