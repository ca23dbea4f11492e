"""Oracle SQL (DuckDB) stating what the geocoder readers in sources/geocode.py, poi.py and the cache refresh in geo.py return."""

from adlens.operators.sql_fragments import coordinate, geohash, in_box

_PARSED = """(
  SELECT request_id, lon, lat, b, b IS NOT NULL AS is_object,
    CASE WHEN json_extract(b, '$.status') IS NULL THEN 0
         ELSE TRY_CAST(json_extract_string(b, '$.status') AS INTEGER) END AS status,
    json_extract(b, '$.regeocode') AS rg
  FROM (SELECT request_id, lon, lat,
               CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
        FROM geocode_responses))"""


def _non_empty_object(j: str) -> str:
    return f"coalesce(json_type({j}) = 'OBJECT' AND len(json_keys({j})) > 0, false)"


def _non_empty_array(j: str) -> str:
    return f"coalesce(json_type({j}) = 'ARRAY' AND json_array_length({j}) > 0, false)"


_COUNTS = f"(is_object AND coalesce(status <> 0, false) AND {_non_empty_object('rg')})"
_POIS = "json_extract(rg, '$.pois')"

RESPONSE_STATUS = f"""
SELECT outcome, count(*) AS responses FROM (
  SELECT CASE WHEN NOT is_object THEN 'malformed'
              WHEN coalesce(status = 0, true) THEN 'failed'
              WHEN NOT {_non_empty_object('rg')} THEN 'no_regeocode'
              WHEN NOT {_non_empty_array(_POIS)} THEN 'no_pois'
              ELSE 'ok' END AS outcome
  FROM {_PARSED})
GROUP BY outcome"""

_COMP = "json_extract(rg, '$.addressComponent')"
_AREAS_ARR = f"json_extract({_COMP}, '$.businessAreas')"
_AREAS = f"""CASE WHEN {_COUNTS} AND {_non_empty_object(_COMP)} AND {_non_empty_array(_AREAS_ARR)}
  THEN list_filter(list_transform(json_extract({_AREAS_ARR}, '$[*]'),
         lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN json_extract_string(x, '$.name') END),
       lambda n: n IS NOT NULL)
  ELSE CAST([] AS VARCHAR[]) END"""

BUSINESS_AREAS = f"SELECT request_id, {_AREAS} AS areas FROM {_PARSED}"


def _text(j: str) -> str:
    """A JSON value as Spark's JSON reader gives it for a string field."""
    return (f"CASE json_type({j}) WHEN 'VARCHAR' THEN json_extract_string({j}, '$') WHEN 'NULL' THEN NULL "
            f"ELSE CAST({j} AS VARCHAR) END")


_ITEMS = f"""(
  SELECT request_id, list_filter(json_extract({_POIS}, '$[*]'), lambda x: json_type(x) = 'OBJECT') AS items
  FROM {_PARSED} WHERE {_COUNTS} AND {_non_empty_array(_POIS)})"""

POI_AREA_COUNTS = f"""
SELECT businessarea, count(*) AS ct FROM (
  SELECT {_text("json_extract(item, '$.businessarea')")} AS businessarea
  FROM (SELECT unnest(items) AS item FROM {_ITEMS}))
WHERE businessarea IS DISTINCT FROM '[]'
GROUP BY businessarea"""

_TYPE_OF_I = _text("json_extract(i, '$.type')")
_JOINED = f"array_to_string(list_transform(items, lambda i: coalesce({_TYPE_OF_I}, 'null')), ';')"

POI_TYPE_COUNTS = f"""
SELECT 'type:' || tok AS type, count(*) AS ct FROM (
  SELECT unnest(CASE WHEN joined = '' THEN [''] WHEN regexp_replace(joined, ';+$', '') = '' THEN CAST([] AS VARCHAR[])
                     ELSE string_split(regexp_replace(joined, ';+$', ''), ';') END) AS tok
  FROM (SELECT {_JOINED} AS joined FROM {_ITEMS}))
GROUP BY 1"""

_LON, _LAT = coordinate("long"), coordinate("lat")

REFRESHED_CACHE = f"""
WITH needed AS (SELECT DISTINCT {geohash(_LON, _LAT)} AS cell FROM adlog WHERE {in_box(_LON, _LAT)}),
open_cells AS (SELECT cell FROM needed
               WHERE NOT EXISTS (SELECT 1 FROM geo_cache g WHERE g.geohash = needed.cell AND len(g.areas) > 0)),
answers AS (SELECT request_id, lon, lat, {_AREAS} AS areas FROM {_PARSED}),
served AS (SELECT {geohash('lon', 'lat')} AS cell, areas,
                  row_number() OVER (PARTITION BY {geohash('lon', 'lat')} ORDER BY lon, lat, request_id) AS rn
           FROM answers
           WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
             AND len(areas) > 0),
best AS (SELECT cell, areas FROM served WHERE rn = 1 AND cell IN (SELECT cell FROM open_cells))
SELECT geohash, areas FROM geo_cache WHERE geohash NOT IN (SELECT cell FROM best)
UNION ALL SELECT cell, areas FROM best"""
