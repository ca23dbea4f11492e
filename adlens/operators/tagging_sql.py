"""Oracle SQL (DuckDB) stating what the tag jobs in tagging.py and the tag counts over the log return."""

from adlens.operators.sql_fragments import (ALL_IDS, APP_DICT, PRIMARY_ID, coordinate, geohash, in_box,
                                            not_blank)

SLOT_TYPE, SLOT_NAME, CHANNEL, APP, KEYWORDS, CLIENT, NETWORK, CARRIER, LOCATION, AREAS = range(10)
ALL = tuple(range(10))

_LON, _LAT = coordinate("long"), coordinate("lat")


def numbered_log(where: str = "true") -> str:
    return f"(SELECT row_number() OVER () AS rid, * FROM adlog WHERE {where})"


def emissions(rules=ALL, app_dict: str = APP_DICT, log: str | None = None) -> str:
    """(rid, rule, pos, tag) for every tag emitted by ``rules`` over ``log``."""
    log = log or numbered_log()
    parts = []
    if SLOT_TYPE in rules:
        parts.append("SELECT rid, 0 AS rule, 1 AS pos, CASE WHEN adspacetype BETWEEN 1 AND 9 "
                     "THEN concat('LC0', adspacetype) WHEN adspacetype > 9 THEN concat('LC', adspacetype) END AS tag FROM l")
    if SLOT_NAME in rules:
        parts.append(f"SELECT rid, 1, 1, CASE WHEN {not_blank('adspacetypename')} THEN 'LN' || adspacetypename END FROM l")
    if CHANNEL in rules:
        parts.append("SELECT rid, 2, 1, concat('CN', coalesce(adplatformproviderid, 0)) FROM l")
    if APP in rules:
        parts.append(f"SELECT rid, 3, 1, CASE WHEN {not_blank('l.appname')} THEN 'APP' || l.appname "
                     f"WHEN {not_blank('l.appid')} THEN 'APP' || coalesce(d.appname, l.appid) END "
                     f"FROM l LEFT JOIN {app_dict} d ON l.appid = d.appid")
    if KEYWORDS in rules:
        parts.append("SELECT rid, 4, pos, 'K' || tok FROM ("
                     "SELECT rid, unnest(string_split(keywords, '|')) AS tok, "
                     "generate_subscripts(string_split(keywords, '|'), 1) AS pos FROM l) k "
                     "WHERE length(tok) BETWEEN 3 AND 8 "
                     "AND NOT EXISTS (SELECT 1 FROM stopword_lines s WHERE s.value = k.tok)")
    if CLIENT in rules:
        parts.append("SELECT rid, 5, 1, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' "
                     "WHEN 3 THEN 'D00010003' ELSE 'D00010004' END FROM l")
    if NETWORK in rules:
        parts.append("SELECT rid, 6, 1, CASE networkmannername WHEN 'Wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002' "
                     "WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END FROM l")
    if CARRIER in rules:
        parts.append("SELECT rid, 7, 1, CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002' "
                     "WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END FROM l")
    if LOCATION in rules:
        parts.append(f"SELECT rid, 8, 1, CASE WHEN {not_blank('provincename')} THEN 'ZP' || provincename END FROM l")
        parts.append(f"SELECT rid, 8, 2, CASE WHEN {not_blank('cityname')} THEN 'ZC' || cityname END FROM l")
    if AREAS in rules:
        parts.append(
            "SELECT rid, 9, pos, area FROM ("
            "SELECT rid, unnest(g.areas) AS area, generate_subscripts(g.areas, 1) AS pos FROM "
            f"(SELECT rid, CASE WHEN {in_box(_LON, _LAT)} THEN {geohash(_LON, _LAT)} END AS cell FROM l) c "
            "JOIN geo_cache g ON c.cell = g.geohash) a")
    union = "\n  UNION ALL ".join(f"SELECT * FROM ({p}) AS part(rid, rule, pos, tag)" for p in parts)
    return f"(WITH l AS {log} SELECT * FROM (\n  {union}) e WHERE tag IS NOT NULL)"


def tag_counts(rules) -> str:
    return f"SELECT tag, count(*) AS emissions FROM {emissions(rules)} GROUP BY tag"


AD_SLOT_COUNTS = tag_counts((SLOT_TYPE, SLOT_NAME))
CHANNEL_COUNTS = tag_counts((CHANNEL,))
APP_COUNTS = tag_counts((APP,))
KEYWORD_COUNTS = tag_counts((KEYWORDS,))
DEVICE_OS_COUNTS = tag_counts((CLIENT,))
DEVICE_NETWORK_COUNTS = tag_counts((NETWORK,))
DEVICE_CARRIER_COUNTS = tag_counts((CARRIER,))
LOCATION_COUNTS = tag_counts((LOCATION,))
BUSINESS_AREA_COUNTS = tag_counts((AREAS,))

ROW_TAGS = f"""
SELECT l.sessionid, list({{'tag': e.tag, 'weight': 1}} ORDER BY e.rule, e.pos) AS tags
FROM {numbered_log()} l JOIN {emissions(ALL)} e ON l.rid = e.rid
GROUP BY l.rid, l.sessionid"""

TOP_KEYWORDS = f"""
SELECT tag, weight, CAST(rank AS INTEGER) AS rank FROM (
  SELECT tag, count(*) AS weight, row_number() OVER (ORDER BY count(*) DESC, tag) AS rank
  FROM {emissions((KEYWORDS,))} GROUP BY tag)
WHERE rank <= 100"""

_KEYED = f"(SELECT row_number() OVER () AS rid, *, {PRIMARY_ID} AS user_key FROM adlog WHERE {PRIMARY_ID} IS NOT NULL)"

USER_TAG_WEIGHTS = f"""
SELECT k.user_key, e.tag, count(*) AS weight
FROM {_KEYED} k JOIN {emissions(ALL, log=_KEYED)} e ON k.rid = e.rid
GROUP BY 1, 2"""

_REGISTRY = "(SELECT appid, appname FROM app_registry)"
_NO_AREAS = tuple(r for r in ALL if r != AREAS)

USER_TAG_WEIGHTS_FROM_REGISTRY = f"""
SELECT k.user_key, e.tag, count(*) AS weight
FROM {_KEYED} k JOIN {emissions(_NO_AREAS, app_dict=_REGISTRY, log=_KEYED)} e ON k.rid = e.rid
GROUP BY 1, 2"""

PROFILE_TAG_STRINGS = f"""
SELECT user_key, string_agg(tag || ',' || weight, ',' ORDER BY tag) AS tags
FROM ({USER_TAG_WEIGHTS}) GROUP BY user_key"""

# Device models at weight 1, and keywords at weight 3 on effective clicks.
CUSTOM_RULE_WEIGHTS = f"""
WITH tags AS (
  SELECT user_key, 'DV' || device AS tag, 1 AS weight FROM {_KEYED} WHERE {not_blank('device')}
  UNION ALL
  SELECT user_key, 'Q' || word, weight FROM (
    SELECT user_key, unnest(string_split(keywords, '|')) AS word,
           CASE WHEN requestmode = 3 AND iseffective = 1 THEN 3 ELSE 1 END AS weight FROM {_KEYED}) WHERE word <> '')
SELECT user_key, tag, CAST(sum(weight) AS BIGINT) AS weight FROM tags GROUP BY 1, 2"""

PRIMARY_USER_ID = f"SELECT sessionid, {PRIMARY_ID} AS user_key FROM adlog"

ALL_USER_IDS = f"SELECT sessionid, {ALL_IDS} AS ids FROM adlog"

ID_COVERAGE = f"""
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE {' OR '.join(f"coalesce({c} <> '', false)" for c in
    ['imei', 'mac', 'openudid', 'androidid', 'idfa', 'imeimd5', 'macmd5', 'openudidmd5', 'androididmd5', 'idfamd5',
     'imeisha1', 'macsha1', 'openudidsha1', 'androididsha1', 'idfasha1'])}) AS filtered_rows,
  count(*) FILTER (WHERE {PRIMARY_ID} IS NOT NULL) AS keyed_rows
FROM adlog"""

_VALID_DAY = ("CASE WHEN regexp_full_match(substr(requestdate, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
              "AND TRY_CAST(substr(requestdate, 1, 10) AS DATE) IS NOT NULL THEN substr(requestdate, 1, 10) END")
_KEYED_DAYS = (f"(SELECT row_number() OVER () AS rid, *, {PRIMARY_ID} AS user_key, {_VALID_DAY} AS day FROM adlog "
               f"WHERE {PRIMARY_ID} IS NOT NULL AND {_VALID_DAY} IS NOT NULL)")

DAILY_USER_TAG_WEIGHTS = f"""
SELECT k.user_key, k.day, e.tag, count(*) AS weight
FROM {_KEYED_DAYS} k JOIN {emissions(ALL, log=_KEYED_DAYS)} e ON k.rid = e.rid
GROUP BY 1, 2, 3"""

_NEW_PROFILES = (f"(SELECT user_key, list({{'tag': tag, 'weight': weight}} ORDER BY tag, weight) AS tags "
                 f"FROM ({USER_TAG_WEIGHTS}) GROUP BY user_key)")

DAILY_UPSERT = f"""
WITH new AS {_NEW_PROFILES}
SELECT user_key, day, tags FROM profile_history WHERE day <> '2026-06-07'
UNION ALL
SELECT user_key, day, tags FROM profile_history h
WHERE day = '2026-06-07' AND NOT EXISTS (SELECT 1 FROM new n WHERE n.user_key = h.user_key)
UNION ALL
SELECT user_key, '2026-06-07' AS day, tags FROM new"""
