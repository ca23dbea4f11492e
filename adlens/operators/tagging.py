"""Tag emission: every tag rule applied to every log row in one pass.

A rule is a Column that gives a row's tags; :func:`apply_tag_rules` runs any list of
rules, the built-in ones of :func:`tag_rules` included. The log is read once. The two
lookups, app names by app id and business areas by geohash cell, are left joins against
tables with one row per key, so they never add or drop rows; Spark broadcasts them when
their measured size allows and falls back to a shuffle join otherwise. Rows that need no
lookup (an app name is present, the point is outside the box) join on spread,
never-matching keys, so in a shuffle join they cannot pile into the partition of one hot
or null key. Stop words are a short list, checked inside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions import tags as R
from adlens.functions.geo import geohash, in_box
from adlens.functions.ids import primary_user_id
from adlens.functions.text import lookup_key, not_blank, parse_coordinate

# The stop words become part of the plan; a longer list is an error.
MAX_STOPWORDS = 100_000

WEIGHTED = "array<struct<tag:string,weight:bigint>>"


def with_cell(log: DataFrame) -> DataFrame:
    """Adds ``_lon``, ``_lat`` and ``_cell``, the geohash cell of in-box coordinates."""
    lon, lat = parse_coordinate("long"), parse_coordinate("lat")
    return (log.withColumn("_lon", lon).withColumn("_lat", lat)
            .withColumn("_cell", F.when(in_box("_lon", "_lat"), geohash("_lon", "_lat"))))


def _without(tokens: Column, stopwords: DataFrame) -> Column:
    words = [r[0] for r in stopwords.select("word").limit(MAX_STOPWORDS + 1).collect() if r[0] is not None]
    if len(words) > MAX_STOPWORDS:
        raise ValueError(f"over {MAX_STOPWORDS} stop words")
    return F.filter(tokens, lambda t: ~t.isin(words)) if words else tokens


def tag_rules(log: DataFrame, rules=R.ALL_RULES, app_dict: DataFrame | None = None,
              stopwords: DataFrame | None = None, geo_cache: DataFrame | None = None) -> tuple[DataFrame, list[Column]]:
    """The built-in ``rules`` in their fixed order, and the log with the looked-up columns they read.

    ``app_dict`` (appid, appname) is needed for the app rule, ``stopwords`` (word)
    for the keyword rule and ``geo_cache`` (geohash, areas) for the area rule.
    """
    for rule, side, name in ((R.APP, app_dict, "app dictionary"), (R.KEYWORDS, stopwords, "stop-word table"),
                             (R.AREAS, geo_cache, "area cache")):
        if rule in rules and side is None:
            raise ValueError(f"a rule needs the {name}")
    if R.APP in rules:
        d = app_dict.select(F.col("appid").alias("_d_appid"), F.col("appname").alias("_d_appname"))
        log = log.withColumn("_app_key", lookup_key(F.col("appid"), ~not_blank("appname") & not_blank("appid")))
        log = log.join(d, log["_app_key"] == d["_d_appid"], "left")
    if R.AREAS in rules:
        log = with_cell(log)
        log = log.withColumn("_cell_key", lookup_key(F.col("_cell"), F.lit(True)))
        g = geo_cache.select(F.col("geohash").alias("_g_cell"), F.col("areas").alias("_g_areas"))
        log = log.join(g, log["_cell_key"] == g["_g_cell"], "left")
    columns = {
        R.SLOT_TYPE: lambda: F.array(R.slot_type_tag()),
        R.SLOT_NAME: lambda: F.array(R.slot_name_tag()),
        R.CHANNEL: lambda: F.array(R.channel_tag()),
        R.APP: lambda: F.array(R.app_tag(F.col("_d_appname"))),
        R.KEYWORDS: lambda: F.transform(_without(R.keyword_tokens(), stopwords), lambda t: F.concat(F.lit("K"), t)),
        R.CLIENT: lambda: F.array(R.client_tag()),
        R.NETWORK: lambda: F.array(R.network_tag()),
        R.CARRIER: lambda: F.array(R.carrier_tag()),
        R.LOCATION: lambda: F.array(R.province_tag(), R.city_tag()),
        R.AREAS: lambda: F.col("_g_areas"),
    }
    return log, [columns[rule]() for rule in R.ALL_RULES if rule in rules]


def row_tag_list(log: DataFrame, rules: list[Column]) -> Column:
    """All tags of a row as (tag, weight) structs, in the order of the rules.

    A rule gives an array of tag texts, which weigh 1, or of (tag, weight) structs. A null
    array, and an entry without a tag, give nothing; repeats are kept.
    """
    lists = []
    for rule in rules:
        entry = log.select(rule.alias("r")).schema["r"].dataType.elementType
        if not isinstance(entry, T.StructType):
            rule = F.transform(rule, lambda t: F.struct(t.alias("tag"), F.lit(1).cast("bigint").alias("weight")))
        lists.append(F.coalesce(rule.cast(WEIGHTED), F.array().cast(WEIGHTED)))
    return F.filter(F.concat(*lists), lambda e: e["tag"].isNotNull())


def apply_tag_rules(log: DataFrame, rules: list[Column], keep: list[Column | str]) -> DataFrame:
    """One row per tag that ``rules`` give for a log row: ``keep``, ``tag`` and ``weight``."""
    return log.select(*keep, F.inline(row_tag_list(log, rules)))


def tag_emissions(log: DataFrame, keep: list[Column | str], rules=R.ALL_RULES, **side: DataFrame) -> DataFrame:
    """One row per tag of the built-in ``rules``; ``side`` holds the tables that :func:`tag_rules` takes."""
    return apply_tag_rules(*tag_rules(log, rules, **side), keep)


def tag_counts(emissions: DataFrame) -> DataFrame:
    """Emissions per distinct tag over all rows."""
    return emissions.groupBy("tag").agg(F.count(F.lit(1)).alias("emissions"))


def unit_tags(log: DataFrame, rules: list[Column]) -> Column:
    """A row's tags as stored in row-level results, with a 32-bit weight."""
    return F.transform(row_tag_list(log, rules), lambda e: F.struct(e["tag"].alias("tag"), e["weight"].cast("int").alias("weight")))


def row_tags(log: DataFrame, app_dict: DataFrame, stopwords: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """Every log row with its tags in rule order as (tag, weight 1) structs."""
    log, rules = tag_rules(log, R.ALL_RULES, app_dict, stopwords, geo_cache)
    return log.select("sessionid", unit_tags(log, rules).alias("tags"))


def keyed_log(log: DataFrame) -> DataFrame:
    """Log rows that have a primary user key, with the key as ``user_key``."""
    return log.withColumn("user_key", primary_user_id()).where(F.col("user_key").isNotNull())


def user_tag_weights(log: DataFrame, app_dict: DataFrame, stopwords: DataFrame,
                     geo_cache: DataFrame | None = None) -> DataFrame:
    """(user_key, tag, weight): all rules over every keyed row, summed per user and tag.

    Without ``geo_cache`` the business-area rule is left out. The sum is a partial
    aggregation, so a placeholder key carried by a large share of the rows is
    reduced next to the scan before anything is shuffled.
    """
    rules = R.ALL_RULES if geo_cache is not None else tuple(r for r in R.ALL_RULES if r != R.AREAS)
    return rule_weights(*tag_rules(keyed_log(log), rules, app_dict, stopwords, geo_cache))


def rule_weights(keyed: DataFrame, rules: list[Column]) -> DataFrame:
    """(user_key, tag, weight): any list of rules over keyed log rows, summed per user and tag."""
    return apply_tag_rules(keyed, rules, ["user_key"]).groupBy("user_key", "tag").agg(F.sum("weight").alias("weight"))


def keyword_counts(log: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Keyword tag emissions per tag over all rows."""
    return tag_counts(tag_emissions(log, [], [R.KEYWORDS], stopwords=stopwords))


def top_keywords(log: DataFrame, stopwords: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` keyword tags with most emissions, ties by tag, with their rank.

    The limit is taken as a distributed top-k; only those ``n`` rows are ranked.
    """
    counts = keyword_counts(log, stopwords).withColumnRenamed("emissions", "weight")
    top = counts.orderBy(F.col("weight").desc(), F.col("tag").asc()).limit(n)
    w = Window.orderBy(F.col("weight").desc(), F.col("tag").asc())
    return top.select("tag", "weight", F.row_number().over(w).cast("int").alias("rank"))


def keyword_heavy_hitters(log: DataFrame, stopwords: DataFrame, share: float = 0.001) -> DataFrame:
    """Keyword tags with at least ``share`` of all keyword emissions.

    Counts come from a partial aggregation and are exact; the total is a scalar
    subquery over the same counts.
    """
    counts = keyword_counts(log, stopwords)
    total = counts.agg(F.sum("emissions")).scalar()
    return (counts.where(F.col("emissions") >= F.lit(share) * total)
            .select("tag", F.col("emissions").cast("double").alias("emissions")))
