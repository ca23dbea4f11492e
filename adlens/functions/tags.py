"""Tag rules: each turns a log row into zero or more tags of weight 1.

Rules are numbered in the fixed order in which a row's tags are listed. Values
are never trimmed, prefixes have no separator, and matching is case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import not_blank

SLOT_TYPE, SLOT_NAME, CHANNEL, APP, KEYWORDS, CLIENT, NETWORK, CARRIER, LOCATION, AREAS = range(10)
ALL_RULES = (SLOT_TYPE, SLOT_NAME, CHANNEL, APP, KEYWORDS, CLIENT, NETWORK, CARRIER, LOCATION, AREAS)

# Platform codes: client 1, 2, 3; any other value (null included) takes the fallback.
CLIENT_TAGS = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
CLIENT_OTHER = "D00010004"
# Network names and their codes; any other name (null included) takes the fallback.
NETWORK_TAGS = {"Wifi": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER = "D00020005"
# Carrier names (China Mobile, China Unicom, China Telecom) and their codes.
CARRIER_TAGS = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"

KEYWORD_MIN_LEN = 3
KEYWORD_MAX_LEN = 8


def slot_type_tag() -> Column:
    t = F.col("adspacetype")
    return (F.when(t.between(1, 9), F.concat(F.lit("LC0"), t.cast("string")))
            .when(t > 9, F.concat(F.lit("LC"), t.cast("string"))))


def slot_name_tag() -> Column:
    return F.when(not_blank("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename")))


def channel_tag() -> Column:
    return F.concat(F.lit("CN"), F.coalesce(F.col("adplatformproviderid"), F.lit(0)).cast("string"))


def app_tag(dict_name: Column) -> Column:
    """'APP' + the app name; a blank name takes ``dict_name`` (the dictionary name of
    the app id), or the app id itself when the dictionary has no name for it."""
    return (F.when(not_blank("appname"), F.concat(F.lit("APP"), F.col("appname")))
            .when(not_blank("appid"),
                  F.concat(F.lit("APP"), F.coalesce(dict_name, F.col("appid")))))


def keyword_tokens() -> Column:
    """Keyword tokens of 3 to 8 characters, in order; repeats are kept."""
    tokens = F.split(F.col("keywords"), r"\|", -1)
    return F.filter(F.coalesce(tokens, F.array().cast("array<string>")),
                    lambda t: F.length(t).between(KEYWORD_MIN_LEN, KEYWORD_MAX_LEN))


def _code(c: Column, table: dict, other: str) -> Column:
    out = None
    for value, code in table.items():
        out = F.when(c == value, F.lit(code)) if out is None else out.when(c == value, F.lit(code))
    return out.otherwise(F.lit(other))


def client_tag() -> Column:
    return _code(F.col("client"), CLIENT_TAGS, CLIENT_OTHER)


def network_tag() -> Column:
    return _code(F.col("networkmannername"), NETWORK_TAGS, NETWORK_OTHER)


def carrier_tag() -> Column:
    return _code(F.col("ispname"), CARRIER_TAGS, CARRIER_OTHER)


def province_tag() -> Column:
    return F.when(not_blank("provincename"), F.concat(F.lit("ZP"), F.col("provincename")))


def city_tag() -> Column:
    return F.when(not_blank("cityname"), F.concat(F.lit("ZC"), F.col("cityname")))
