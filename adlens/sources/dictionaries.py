"""The app dictionary text, the published app registry and the stop-word file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

APPID_FIELD = 4
APPNAME_FIELD = 1
MIN_DICT_FIELDS = 5


def _dict_entries(lines: DataFrame) -> DataFrame:
    f = F.split(F.col("value"), "\t", -1)
    return (lines.select("file_name", "line_no", f.alias("f"))
            .where(F.size("f") >= MIN_DICT_FIELDS)
            .select("file_name", "line_no",
                    F.get("f", APPID_FIELD).alias("appid"),
                    F.get("f", APPNAME_FIELD).alias("appname")))


def parse_app_dict(lines: DataFrame) -> DataFrame:
    """One name per app id; for an id on several lines the last line wins.

    Lines are ordered by file name then line number. Ids and names are taken
    unchanged, so ' x' and 'x' are different ids and a blank name stays blank.
    """
    return (_dict_entries(lines).groupBy("appid")
            .agg(F.max_by("appname", F.struct("file_name", "line_no")).alias("appname")))


def app_dict_conflicts(lines: DataFrame) -> DataFrame:
    """App ids mapped to two or more names, with their names, line count and winning name."""
    return (_dict_entries(lines).groupBy("appid")
            .agg(F.sort_array(F.collect_set("appname")).alias("names"),
                 F.count(F.lit(1)).alias("lines"),
                 F.max_by("appname", F.struct("file_name", "line_no")).alias("winner"))
            .where(F.size("names") >= 2))


def stopword_set(lines: DataFrame) -> DataFrame:
    """Distinct stop words, untrimmed and case-sensitive; an empty line gives ''."""
    return lines.select(F.col("value").alias("word")).distinct()


def publish_app_registry(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """The registry after publishing ``updates``: new ids are added, existing ids take
    the update's name (even a blank one), all other ids keep their stored name."""
    kept = registry.select("appid", "appname").join(updates.select("appid"), "appid", "left_anti")
    return kept.unionByName(updates.select("appid", "appname"))
