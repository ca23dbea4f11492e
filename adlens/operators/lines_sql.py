"""Oracle SQL (DuckDB) stating what the raw-line readers in sources/log_text.py and sources/members.py return."""

# Fields under a split limit equal to the line length: all fields, except that a
# line made only of commas keeps its last comma in its last field.
_FIELDS = """CASE WHEN regexp_full_match(value, ',+')
     THEN list_concat(list_transform(range(length(value) - 1), lambda i: ''), [','])
     ELSE string_split(value, ',') END"""

LOG_FIELDS = f"SELECT file_name, line_no, {_FIELDS} AS fields FROM adlog_lines"

REJECTED_LINES = f"""
SELECT file_name, line_no, CAST(len({_FIELDS}) AS INTEGER) AS field_count, value
FROM adlog_lines WHERE len({_FIELDS}) < 85"""

MEMBER_VERTICES = r"""
SELECT CAST(f[1] AS BIGINT) AS id, f[2] AS name, CAST(f[3] AS INTEGER) AS age FROM (
  SELECT regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS f
  FROM member_lines)
WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL"""


def _duplicates() -> str:
    from adlens.schema import LOG_COLUMNS
    cols = ", ".join(f'"{c}"' for c in LOG_COLUMNS)
    return f"SELECT sessionid, requestdate, copies FROM (SELECT {cols}, count(*) AS copies FROM adlog GROUP BY {cols}) WHERE copies >= 2"


DUPLICATE_ROWS = _duplicates()


# A number as Double.parseDouble reads it: trimmed of characters up to U+0020, a
# decimal literal with optional exponent and d/f suffix, or NaN / Infinity exactly.
_JAVA_DOUBLE = r"[+-]?(NaN|Infinity|(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)"


def _typed_log() -> str:
    from adlens.schema import LOG_FIELDS
    cols = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        f = f"f[{i + 1}]"
        if kind == "string":
            cols.append(f'coalesce({f}, \'\') AS "{name}"')
        elif kind == "int":
            cols.append(f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN coalesce(TRY_CAST({f} AS INTEGER), 0) "
                        f'ELSE 0 END AS "{name}"')
        else:
            t = f"regexp_replace({f}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
            cols.append(f"CASE WHEN regexp_full_match({t}, '{_JAVA_DOUBLE}') "
                        f"THEN coalesce(TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE), 0.0) "
                        f'ELSE 0.0 END AS "{name}"')
    body = ",\n  ".join(cols)
    return f"SELECT {body}\nFROM (SELECT {_FIELDS} AS f FROM adlog_lines) WHERE len(f) >= 85"


TYPED_LOG = _typed_log()


def _landing() -> str:
    from adlens.schema import LOG_FIELDS
    bad = []
    for i, (_, kind) in enumerate(LOG_FIELDS):
        f, t = f"f[{i + 1}]", f"regexp_replace(f[{i + 1}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
        if kind == "int":
            bad.append(f"CAST(NOT regexp_full_match({f}, '[+-]?[0-9]+') OR TRY_CAST({f} AS INTEGER) IS NULL AS INTEGER)")
        elif kind == "double":
            bad.append(f"CAST(NOT regexp_full_match({t}, '{_JAVA_DOUBLE}') AS INTEGER)")
    return f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE len(f) >= 85) AS loaded, count(*) FILTER (WHERE len(f) < 85) AS rejected,
  CAST(coalesce(sum({" + ".join(bad)}) FILTER (WHERE len(f) >= 85), 0) AS BIGINT) AS zeroed
FROM (SELECT file_name, {_FIELDS} AS f FROM (SELECT file_name, regexp_replace(value, '\\r$', '') AS value FROM adlog_lines))
GROUP BY file_name"""


LANDING_REPORT = _landing()
