"""SQL fragments (DuckDB dialect) shared by the oracle queries that state what the jobs return."""

from __future__ import annotations

# A character that is not Java white space: the complement of tab to carriage
# return, U+001C to U+0020, and the Unicode space separators other than no-break spaces.
NON_SPACE_CLASS = (r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
                   r"\x{2028}\x{2029}\x{205F}\x{3000}]")


def not_blank(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '{NON_SPACE_CLASS}'), false)"


def _i(c: str) -> str:
    return f"coalesce({c}, 0)"


def measure_conditions(rules: str = "core") -> dict[str, str]:
    mode, node = _i("requestmode"), _i("processnode")
    eff, bill, bid, win, order = (_i("iseffective"), _i("isbilling"), _i("isbid"), _i("iswin"),
                                  _i("adorderid"))
    billed = f"{eff} = 1 AND {bill} = 1"
    if rules == "core":
        raw = f"{mode} = 1 AND {node} IN (1, 2, 3)"
        valid = f"{mode} = 1 AND {node} IN (2, 3)"
        wins = f"{billed} AND {bid} = 1 AND {win} = 1 AND {order} <> 0"
        money = wins
    else:
        raw = f"{mode} = 1 AND {node} >= 1"
        valid = f"{mode} = 1 AND {node} >= 2"
        wins = f"{billed} AND {win} = 1 AND {order} <> 0"
        money = f"{billed} AND {win} = 1"
    return {
        "raw_requests": raw, "valid_requests": valid, "ad_requests": f"{mode} = 1 AND {node} = 3",
        "impressions": f"{mode} = 2 AND {eff} = 1", "clicks": f"{mode} = 3 AND {eff} = 1",
        "bids": f"{billed} AND {bid} = 1", "wins": wins, "money": money,
    }


COUNTS = ["raw_requests", "valid_requests", "ad_requests", "impressions", "clicks", "bids", "wins"]


def measure_aggregates(rules: str = "core") -> str:
    c = measure_conditions(rules)
    parts = [f"CAST(coalesce(sum(CASE WHEN {c[n]} THEN 1 ELSE 0 END), 0) AS BIGINT) AS {n}" for n in COUNTS]
    for name, price in (("spend", "winprice"), ("cost", "adpayment")):
        parts.append(
            f"coalesce(CAST(sum(CASE WHEN ({c['money']}) AND isfinite({price}) "
            f"THEN TRY_CAST({price} AS DECIMAL(27,6)) * CAST(0.001 AS DECIMAL(3,3)) END) AS DOUBLE), 0.0) AS {name}")
    return ",\n  ".join(parts)


def row_measures(rules: str = "core") -> str:
    c = measure_conditions(rules)
    parts = [f"CAST(CASE WHEN {c[n]} THEN 1 ELSE 0 END AS BIGINT) AS {n}" for n in COUNTS]
    for name, price in (("spend", "winprice"), ("cost", "adpayment")):
        parts.append(f"CASE WHEN ({c['money']}) AND coalesce(isfinite({price}), false) "
                     f"THEN {price} / 1000.0 ELSE 0.0 END AS {name}")
    return ",\n  ".join(parts)


# The parsed app dictionary: tab-split lines with 5+ fields, id field 4, name field 1,
# the last line by file name then line number winning.
APP_DICT = """(
  SELECT appid, appname FROM (
    SELECT f[5] AS appid, f[2] AS appname,
           row_number() OVER (PARTITION BY f[5] ORDER BY file_name DESC, line_no DESC) AS rn
    FROM (SELECT file_name, line_no, string_split(value, chr(9)) AS f FROM app_dict_lines)
    WHERE len(f) >= 5)
  WHERE rn = 1)"""

# Device-id columns in priority order with their prefixes.
ID_PRIORITY = [("imei", "IM"), ("mac", "MC"), ("openudid", "OD"), ("androidid", "AD"), ("idfa", "ID"),
               ("imeimd5", "IMM"), ("macmd5", "MCM"), ("openudidmd5", "ODM"), ("androididmd5", "ADM"),
               ("idfamd5", "IDM"), ("imeisha1", "IMS"), ("macsha1", "MCS"), ("openudidsha1", "ODS"),
               ("androididsha1", "ADS"), ("idfasha1", "IDS")]


def _prefixed(c: str, p: str) -> str:
    return f"CASE WHEN {not_blank(c)} THEN '{p}: ' || {c} END"


PRIMARY_ID = "coalesce(" + ", ".join(_prefixed(c, p) for c, p in ID_PRIORITY) + ")"
ALL_IDS = "list_filter([" + ", ".join(_prefixed(c, p) for c, p in ID_PRIORITY) + "], lambda x: x IS NOT NULL)"


# Base-32 alphabet of geohash cells.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def coordinate(c: str) -> str:
    """A coordinate text as a double: surrounding white space and a trailing d or f
    allowed, 0 when unparsable or null."""
    core = f"regexp_replace(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[dDfF]$', '')"
    return f"coalesce(TRY_CAST({core} AS DOUBLE), 0.0)"


def in_box(lon: str, lat: str) -> str:
    return f"({lon} BETWEEN 73 AND 135 AND {lat} BETWEEN 3 AND 54)"


def geohash(lon: str, lat: str, precision: int = 8) -> str:
    bits = 5 * precision // 2
    top = (1 << bits) - 1
    x = f"least(CAST(floor(({lon} + 180.0) / 360.0 * {float(1 << bits)}) AS BIGINT), {top})"
    y = f"least(CAST(floor(({lat} + 90.0) / 180.0 * {float(1 << bits)}) AS BIGINT), {top})"

    def bit(k: int) -> str:
        src = x if k % 2 == 0 else y
        return f"(({src} >> {bits - 1 - k // 2}) & 1)"

    chars = []
    for c in range(precision):
        idx = " + ".join(f"({bit(5 * c + j)} << {4 - j})" for j in range(5))
        chars.append(f"substr('{GEOHASH_ALPHABET}', CAST({idx} AS INTEGER) + 1, 1)")
    return " || ".join(chars)
