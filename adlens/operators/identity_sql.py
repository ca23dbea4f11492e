"""Oracle SQL (DuckDB) stating what identity resolution in identity.py and the person graph in members.py return.

Components are stated by a recursive query: every vertex reaches itself, and
reaches whatever a neighbour reaches; its label is the smallest vertex that
reaches it.
"""

from adlens.operators.lines_sql import MEMBER_VERTICES
from adlens.operators.sql_fragments import ALL_IDS
from adlens.operators.tagging_sql import ALL, AREAS, emissions

_ROWS = f"(SELECT row_number() OVER () AS rid, *, {ALL_IDS} AS ids FROM adlog WHERE len({ALL_IDS}) > 0)"

EDGES = f"SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM {_ROWS}"


def components(edges: str, extra_vertices: str = "SELECT NULL WHERE false") -> str:
    """(id, component) over undirected ``edges`` (src, dst) plus ``extra_vertices``."""
    return f"""(WITH RECURSIVE e AS ({edges}),
und AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
v AS (SELECT a AS id FROM und UNION SELECT * FROM ({extra_vertices})),
reach(node, comp) AS (
  SELECT id, id FROM v
  UNION
  SELECT u.b, r.comp FROM reach r JOIN und u ON r.node = u.a)
SELECT node AS id, min(comp) AS component FROM reach GROUP BY node)"""


IDENTITY_COMPONENTS = f"SELECT id, component FROM {components(EDGES)}"

SIZE_HISTOGRAM = f"""
SELECT size, count(*) AS components FROM (SELECT component, count(*) AS size FROM {components(EDGES)} GROUP BY 1)
GROUP BY size"""

# The JVM string hash: UTF-16 code units folded as h * 31 + u modulo 2^32, read as a signed int.
_UNITS = ("flatten(list_transform(list_transform(string_split(id, ''), lambda ch: unicode(ch)), "
          "lambda c: CASE WHEN c < 65536 THEN [c] ELSE [55296 + ((c - 65536) >> 10), 56320 + ((c - 65536) & 1023)] END))")
_HASH = f"list_reduce({_UNITS}, lambda h, u: (h * 31 + u) % 4294967296, CAST(0 AS BIGINT))"
_SIGNED = f"CAST(CASE WHEN {_HASH} >= 2147483648 THEN {_HASH} - 4294967296 ELSE {_HASH} END AS INTEGER)"

NUMERIC_KEYS = f"SELECT component, min({_SIGNED}) AS numeric_id FROM {components(EDGES)} GROUP BY component"

HOT_IDS = f"""
WITH r AS {_ROWS},
c AS (SELECT id, count(*) AS rows FROM (SELECT unnest(ids) AS id FROM r) GROUP BY id),
top AS (SELECT * FROM c ORDER BY rows DESC, id LIMIT 50),
p AS (SELECT a.id, count(DISTINCT a.partner) AS partners FROM (
        SELECT x.id, unnest(x.ids) AS partner FROM (SELECT unnest(ids) AS id, ids FROM r) x) a
      WHERE a.partner <> a.id GROUP BY a.id)
SELECT top.id, top.rows, CAST(coalesce(p.partners, 0) AS BIGINT) AS partners FROM top LEFT JOIN p ON top.id = p.id"""

_NO_AREAS = tuple(r for r in ALL if r != AREAS)

UNIFIED_PROFILES = f"""
WITH comp AS (SELECT * FROM {components(EDGES)}),
r AS {_ROWS},
tagged AS (SELECT c.component, e.tag, count(*) AS weight
           FROM r JOIN {emissions(_NO_AREAS, log=_ROWS)} e ON r.rid = e.rid JOIN comp c ON c.id = r.ids[1]
           GROUP BY 1, 2),
all_rows AS (SELECT * FROM tagged UNION ALL SELECT component, id, 0 FROM comp)
SELECT component, tag, CAST(sum(weight) AS BIGINT) AS weight FROM all_rows GROUP BY 1, 2"""

UNIFIED_TAG_STRINGS = f"""
WITH keys AS ({NUMERIC_KEYS}),
summed AS (SELECT numeric_id, tag, sum(weight) AS weight FROM ({UNIFIED_PROFILES}) JOIN keys USING (component) GROUP BY 1, 2)
SELECT numeric_id, string_agg(tag || ',' || CAST(weight AS BIGINT), ',' ORDER BY tag) AS tags FROM summed GROUP BY numeric_id"""

PERSON_HISTORY = f"""
WITH entries AS (SELECT user_key, day, unnest(tags) AS t FROM profile_history)
SELECT coalesce(c.component, e.user_key) AS component, e.day, e.t.tag AS tag, CAST(sum(coalesce(e.t.weight, 0)) AS BIGINT) AS weight
FROM entries e LEFT JOIN {components(EDGES)} c ON c.id = e.user_key WHERE e.t.tag IS NOT NULL GROUP BY 1, 2, 3"""

UNIFIED_PREVIEW = f"SELECT * FROM ({UNIFIED_PROFILES}) ORDER BY component, tag LIMIT 20"

_MEMBER_LINKS = "SELECT src_id AS src, dst_id AS dst FROM member_links"
_MEMBER_COMPONENTS = components(_MEMBER_LINKS, f"SELECT id FROM ({MEMBER_VERTICES})")

MEMBER_COMPONENTS = f"SELECT id, component FROM {_MEMBER_COMPONENTS}"

MEMBER_COMPONENT_ATTRS = f"""
SELECT v.id, c.component, v.name, v.age FROM ({MEMBER_VERTICES}) v JOIN {_MEMBER_COMPONENTS} c ON v.id = c.id"""

COMPONENT_MEMBERS = f"""
SELECT component, list({{'name': name, 'age': age}} ORDER BY name, age) AS members
FROM ({MEMBER_COMPONENT_ATTRS}) GROUP BY component"""

COMPONENTS_EXPORT = f"""
SELECT component AS uid, CAST(to_json(list({{'name': name, 'age': age}} ORDER BY name, age)) AS VARCHAR) AS relation
FROM ({MEMBER_COMPONENT_ATTRS}) GROUP BY component"""

INCREMENTAL_COMPONENTS = f"""
WITH comp AS (SELECT * FROM {components(EDGES)}),
first_seen AS (SELECT id, min(batch) AS first_batch FROM (
  SELECT unnest(ids) AS id, CASE WHEN length(requestdate) >= 10 THEN substr(requestdate, 1, 10) END AS batch
  FROM {_ROWS}) GROUP BY id)
SELECT c.id, c.component, f.first_batch FROM comp c JOIN first_seen f ON c.id = f.id"""

_EMPTY_TAGS = "CAST([] AS STRUCT(tag VARCHAR, weight INTEGER)[])"

IDENTITY_VERTICES = f"""
WITH r AS {_ROWS},
t AS (SELECT rid, list({{'tag': tag, 'weight': 1}} ORDER BY rule, pos) AS tags
      FROM {emissions(_NO_AREAS, log=_ROWS)} GROUP BY rid)
SELECT x.id, CASE WHEN x.p = 1 THEN coalesce(t.tags, {_EMPTY_TAGS}) ELSE {_EMPTY_TAGS} END AS tags
FROM (SELECT rid, unnest(ids) AS id, generate_subscripts(ids, 1) AS p FROM r) x LEFT JOIN t ON x.rid = t.rid"""
