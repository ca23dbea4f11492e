"""Oracle SQL (DuckDB) stating what the stored-profile jobs in profiles.py return for their default days."""

HISTORY_ROLLUP = """
SELECT user_key, t.tag AS tag, CAST(coalesce(sum(t.weight), 0) AS BIGINT) AS weight,
       CAST(count(DISTINCT day) AS INTEGER) AS days
FROM (SELECT user_key, day, unnest(tags) AS t FROM profile_history WHERE day BETWEEN '2026-06-01' AND '2026-06-07')
GROUP BY 1, 2"""

DAY_DIFF = """
WITH h AS (SELECT * FROM profile_history WHERE day IN ('2026-06-06', '2026-06-07')),
both_days AS (SELECT user_key FROM h GROUP BY user_key HAVING count(DISTINCT day) = 2),
t AS (SELECT user_key, day, unnest(tags) AS t FROM h)
SELECT user_key, t.tag AS tag,
       CAST(coalesce(sum(CASE WHEN day = '2026-06-06' THEN t.weight END), 0) AS BIGINT) AS weight_a,
       CAST(coalesce(sum(CASE WHEN day = '2026-06-07' THEN t.weight END), 0) AS BIGINT) AS weight_b
FROM t WHERE user_key IN (SELECT user_key FROM both_days)
GROUP BY 1, 2 HAVING weight_a <> weight_b"""
