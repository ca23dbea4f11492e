"""User tag profiles: flattening, stored daily history, roll-ups, differences and upserts.

A profile is kept as rows (user_key, tag, weight) for as long as possible; it is
only folded into one list per user where a stored form needs it, and then the
list holds one entry per distinct tag (already summed), never one per log row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import run_folder
from adlens.sources.sinks import new_snapshot_label
from adlens.sources.versions import read_parts, write_parts

TAG_LIST = "array<struct<tag:string,weight:bigint>>"


def tag_lists(profiles: DataFrame, key: str = "user_key") -> DataFrame:
    """(key, tags): each user's (tag, weight) pairs sorted by tag in code-point order."""
    pairs = F.struct(F.col("tag").alias("tag"), F.col("weight").cast("bigint").alias("weight"))
    return profiles.groupBy(key).agg(F.sort_array(F.collect_list(pairs)).alias("tags"))


def tag_strings(profiles: DataFrame, key: str = "user_key") -> DataFrame:
    """(key, tags) with tags as the text 'tag,weight,tag,weight', sorted by tag."""
    lists = tag_lists(profiles, key)
    text = F.array_join(F.transform("tags", lambda p: F.concat(p["tag"], F.lit(","),
                                                               p["weight"].cast("string"))), ",")
    return lists.select(key, text.alias("tags"))


def _stored_tags(history: DataFrame) -> DataFrame:
    """(user_key, day, tag, weight) from stored lists; null lists contribute nothing."""
    return (history.select("user_key", "day", F.explode("tags").alias("t"))
            .select("user_key", "day", F.col("t.tag").alias("tag"), F.col("t.weight").alias("weight")))


def history_rollup(history: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """(user_key, tag, weight, days) summed over stored days in [first_day, last_day].

    The day filter is on the partition column of a stored profile table, so only
    the days in range are read.
    """
    rows = _stored_tags(history.where(F.col("day").between(first_day, last_day)))
    return rows.groupBy("user_key", "tag").agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("weight"),
        F.count_distinct("day").cast("int").alias("days"))


def day_diff(history: DataFrame, day_a: str, day_b: str) -> DataFrame:
    """(user_key, tag, weight_a, weight_b) for tags whose summed weight differs
    between two days, for users stored on both days."""
    h = history.where(F.col("day").isin(day_a, day_b))
    both = (h.groupBy("user_key")
            .agg(F.count_distinct("day").alias("_days")).where(F.col("_days") == 2).select("user_key"))
    rows = _stored_tags(h)
    sums = rows.groupBy("user_key", "tag").agg(
        F.coalesce(F.sum(F.when(F.col("day") == day_a, F.col("weight"))), F.lit(0)).cast("bigint")
        .alias("weight_a"),
        F.coalesce(F.sum(F.when(F.col("day") == day_b, F.col("weight"))), F.lit(0)).cast("bigint")
        .alias("weight_b"))
    return (sums.join(both, "user_key", "left_semi")
            .where(F.col("weight_a") != F.col("weight_b")))


def merge_day(stored: DataFrame, profiles: DataFrame, day: str) -> DataFrame:
    """The rows of ``day`` after writing ``profiles``: each written user gets its new
    tag list, other users of that day keep their stored row."""
    new_rows = tag_lists(profiles).select("user_key", F.lit(day).alias("day"), "tags")
    stored_day = stored.where(F.col("day") == day).select("user_key", "day", F.col("tags").cast(TAG_LIST))
    kept = stored_day.join(new_rows.select("user_key"), "user_key", "left_anti")
    return kept.unionByName(new_rows)


STORED_SCHEMA = f"user_key string, tags {TAG_LIST}, day string"


def upsert_daily_profiles(spark: SparkSession, table_path: str, profiles: DataFrame, day: str,
                          seed: DataFrame | None = None) -> DataFrame:
    """Store ``profiles`` under ``day`` in a profile table kept in parts by day.

    The table is created if absent (from ``seed`` when given). The new content of
    the day is computed from the stored day and written as a new version of it; other days
    are not touched, and a write that stopped midway changes nothing. Rerunning with
    the same inputs leaves the same table. Returns the whole table.
    """
    stored = read_parts(spark, table_path, STORED_SCHEMA)
    if stored is None:
        base = seed if seed is not None else spark.createDataFrame([], STORED_SCHEMA)
        write_parts(base.select("user_key", "day", F.col("tags").cast(TAG_LIST)), table_path, "day", new_snapshot_label(spark, table_path))
        stored = read_parts(spark, table_path, STORED_SCHEMA)
    # The merge uses the new profiles twice; they are computed once and read back.
    path = run_folder(spark, "new_profiles")
    profiles.write.parquet(path)
    write_parts(merge_day(stored, spark.read.schema(profiles.schema).parquet(path), day), table_path, "day", new_snapshot_label(spark, table_path))
    return read_parts(spark, table_path, STORED_SCHEMA).select("user_key", "day", "tags")
