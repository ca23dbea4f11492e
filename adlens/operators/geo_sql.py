"""Oracle SQL (DuckDB) stating what the geo jobs in geo.py return."""

from adlens.operators.sql_fragments import coordinate, geohash, in_box

_LON, _LAT = coordinate("long"), coordinate("lat")

_POINTS = (f"(SELECT {_LON} AS lon, {_LAT} AS lat, {geohash(_LON, _LAT)} AS geohash "
           f"FROM adlog WHERE {in_box(_LON, _LAT)})")

GEO_CELLS = f"SELECT lon, lat, geohash, count(*) AS rows FROM {_POINTS} GROUP BY 1, 2, 3"

POINT_AREAS = f"""
SELECT p.lon, p.lat, p.geohash, g.areas
FROM (SELECT DISTINCT lon, lat, geohash FROM {_POINTS}) p LEFT JOIN geo_cache g ON p.geohash = g.geohash"""

CACHE_COVERAGE = f"""
SELECT status, count(*) AS rows, count(DISTINCT geohash) AS cells FROM (
  SELECT p.geohash,
         CASE WHEN g.geohash IS NULL THEN 'miss' WHEN coalesce(len(g.areas) > 0, false) THEN 'hit' ELSE 'empty' END
         AS status
  FROM {_POINTS} p LEFT JOIN geo_cache g ON p.geohash = g.geohash)
GROUP BY status"""

_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _centre(first_bit: int, span: float) -> str:
    """The middle longitude (bits from 0) or latitude (from 1) of an 8-character cell."""
    bits = [f"(((strpos('{_ALPHABET}', geohash[{k // 5 + 1}]) - 1) >> {4 - k % 5}) & 1) * {1 << (19 - n)}"
            for n, k in enumerate(range(first_bit, 40, 2))]
    return f"(({' + '.join(bits)}) + 0.5) * ({span} / 1048576) - {span / 2}"


NEAREST_AREAS = f"""
WITH p AS (SELECT DISTINCT lon, lat FROM {_POINTS}),
c AS (SELECT geohash, areas, {_centre(0, 360.0)} AS x, {_centre(1, 180.0)} AS y
      FROM geo_cache WHERE len(areas) > 0 AND regexp_full_match(geohash, '[{_ALPHABET}]{{8}}')),
d AS (SELECT lon, lat, geohash, areas, 2 * 6371000 * asin(sqrt(pow(sin(radians(y - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(y)) * pow(sin(radians(x - lon) / 2), 2))) AS distance_m FROM p, c),
best AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY lon, lat ORDER BY distance_m, geohash) = 1)
SELECT p.lon, p.lat, b.geohash, b.distance_m, b.areas FROM p LEFT JOIN best b ON p.lon = b.lon AND p.lat = b.lat"""
