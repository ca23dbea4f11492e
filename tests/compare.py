"""Compare a job's rows with oracle SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLE_NAMES = ["adlog", "adlog_lines", "app_dict_lines", "app_registry", "stopword_lines", "geo_cache",
               "geocode_responses", "profile_history", "member_lines", "member_links"]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan" if math.isnan(v) else f"{v:.12g}")
        return (1, repr(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, sql: str, tables_dir: str, rel: float = 1e-9) -> None:
    """The DataFrame holds the same multiset of rows as the SQL, columns in order."""
    cols, expected = duck_rows(sql, tables_dir)
    assert df.columns == cols, (df.columns, cols)
    got = sorted((_norm(tuple(r)) for r in df.collect()), key=_sort_key)
    want = sorted((_norm(tuple(r)) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"row {g} != expected {w}"
