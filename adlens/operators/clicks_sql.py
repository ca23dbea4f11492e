"""Oracle SQL (DuckDB) stating what operators/clicks.py and operators/audience.py return."""

from adlens.operators.identity_sql import IDENTITY_COMPONENTS
from adlens.operators.sql_fragments import PRIMARY_ID, measure_conditions
from adlens.operators.tagging_sql import USER_TAG_WEIGHTS

_C = measure_conditions()
_ROWS = f"""(SELECT sessionid, {PRIMARY_ID} AS user_key, coalesce(advertisersid, 0) AS advertisersid, requestdate,
  CASE WHEN regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN TRY_STRPTIME(requestdate, '%Y-%m-%d %H:%M:%S') END AS seen,
  {_C['clicks']} AS click, {_C['impressions']} AS impression FROM adlog)"""

LAST_IMPRESSIONS = f"""
WITH r AS (SELECT *, row_number() OVER () AS rid FROM {_ROWS} WHERE user_key IS NOT NULL AND seen IS NOT NULL)
SELECT any_value(c.sessionid) AS sessionid, any_value(c.user_key) AS user_key, any_value(c.advertisersid) AS advertisersid,
  any_value(c.seen) AS clicked_at, max(i.seen) AS shown_at, count(i.seen) AS impressions_before
FROM r c LEFT JOIN r i ON i.impression AND i.user_key = c.user_key AND i.advertisersid = c.advertisersid AND i.seen <= c.seen
WHERE c.click GROUP BY c.rid"""

IMPRESSIONS_WITHIN_A_DAY = f"""
WITH r AS (SELECT *, row_number() OVER () AS rid FROM {_ROWS} WHERE user_key IS NOT NULL AND seen IS NOT NULL)
SELECT any_value(c.sessionid) AS sessionid, any_value(c.user_key) AS user_key, any_value(c.advertisersid) AS advertisersid,
  any_value(c.seen) AS clicked_at, count(i.seen) AS impressions
FROM r c LEFT JOIN r i ON i.impression AND i.user_key = c.user_key AND i.advertisersid = c.advertisersid
  AND i.seen BETWEEN c.seen - INTERVAL 24 HOUR AND c.seen
WHERE c.click GROUP BY c.rid"""

PERSON_REACH = f"""
WITH r AS (SELECT * FROM {_ROWS} WHERE click OR impression)
SELECT advertisersid, count(*) FILTER (WHERE impression) AS impressions, count(*) FILTER (WHERE click) AS clicks,
  count(DISTINCT component) FILTER (WHERE impression) AS reached, count(DISTINCT component) FILTER (WHERE click) AS clickers
FROM r LEFT JOIN ({IDENTITY_COMPONENTS}) p ON r.user_key = p.id GROUP BY advertisersid"""

_CLICKERS = f"(SELECT DISTINCT user_key FROM {_ROWS} WHERE click AND user_key IS NOT NULL)"

LOOKALIKES = f"""
WITH w AS MATERIALIZED ({USER_TAG_WEIGHTS}), s AS {_CLICKERS},
shares AS (SELECT tag, weight / sum(weight) OVER (PARTITION BY user_key) AS share FROM w WHERE user_key IN (FROM s)),
a AS (SELECT tag, sum(share) / (SELECT count(*) FROM s) AS share FROM shares GROUP BY tag)
SELECT user_key, coalesce(sum(weight * share), 0) / (sqrt(sum(weight * weight)) * (SELECT sqrt(sum(share * share)) FROM a)) AS score
FROM w LEFT JOIN a USING (tag) WHERE user_key NOT IN (FROM s) GROUP BY user_key"""

TAG_INDEX = f"""
WITH w AS MATERIALIZED ({USER_TAG_WEIGHTS}), s AS {_CLICKERS},
n AS (SELECT count(DISTINCT user_key) AS everyone, count(DISTINCT user_key) FILTER (WHERE user_key IN (FROM s)) AS inside FROM w)
SELECT tag, count(*) AS users, count(*) FILTER (WHERE user_key IN (FROM s)) AS audience_users,
  100.0 * (count(*) FILTER (WHERE user_key IN (FROM s)) / any_value(inside)) / (count(*) / any_value(everyone)) AS tag_index
FROM w, n GROUP BY tag"""

_DAY = "CAST(CASE WHEN regexp_full_match(substr(requestdate, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(requestdate, 1, 10) AS DATE) END AS DATE)"
WEEKLY_REACH = f"""
WITH r AS (SELECT DISTINCT advertisersid, user_key, {_DAY} AS day FROM {_ROWS} WHERE impression AND user_key IS NOT NULL),
d AS (SELECT DISTINCT day AS last_day FROM r WHERE day IS NOT NULL)
SELECT advertisersid, last_day, CAST(count(DISTINCT user_key) AS DOUBLE) AS users
FROM r JOIN d ON day BETWEEN last_day - 6 AND last_day GROUP BY advertisersid, last_day"""
