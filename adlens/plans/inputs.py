"""The inputs the jobs share, read from a folder of named Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sources import tables as t
from adlens.sources.dictionaries import parse_app_dict, stopword_set
from adlens.sources.members import parse_member_lines


def log(spark: SparkSession, d: str) -> DataFrame:
    return t.read_table(spark, d, t.ADLOG)


def app_dict(spark: SparkSession, d: str) -> DataFrame:
    return parse_app_dict(t.read_table(spark, d, t.APP_DICT_LINES))


def stopwords(spark: SparkSession, d: str) -> DataFrame:
    return stopword_set(t.read_table(spark, d, t.STOPWORD_LINES))


def geo_cache(spark: SparkSession, d: str) -> DataFrame:
    return t.read_table(spark, d, t.GEO_CACHE)


def app_registry(spark: SparkSession, d: str) -> DataFrame:
    return t.read_table(spark, d, t.APP_REGISTRY)


def responses(spark: SparkSession, d: str) -> DataFrame:
    return t.read_table(spark, d, t.GEOCODE_RESPONSES)


def history(spark: SparkSession, d: str) -> DataFrame:
    return t.read_table(spark, d, t.PROFILE_HISTORY)


def log_lines(spark: SparkSession, d: str) -> DataFrame:
    return t.read_table(spark, d, t.ADLOG_LINES)


def members(spark: SparkSession, d: str) -> DataFrame:
    return parse_member_lines(t.read_table(spark, d, t.MEMBER_LINES))


def member_links(spark: SparkSession, d: str) -> DataFrame:
    return t.read_table(spark, d, t.MEMBER_LINKS)
