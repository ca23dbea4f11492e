"""Privacy requests: erase users from the log and the stored profiles, with a receipt per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids
from adlens.functions.text import lookup_key
from adlens.schema import USER_ID_PRIORITY
from adlens.session import run_folder
from adlens.sources.sinks import latest_snapshot, write_snapshot


class ErasureIncomplete(RuntimeError):
    """A requested user is still found in the new log or profiles."""


def _id_lists(log: DataFrame) -> DataFrame:
    """(ids, rows): the distinct lists of ids on log rows; far fewer than rows, however often an id occurs."""
    return log.groupBy(all_user_ids().alias("ids")).agg(F.count(F.lit(1)).alias("rows")).where(F.size("ids") > 0)


def erase_users(log: DataFrame, profiles: DataFrame, users: DataFrame, store: str) -> DataFrame:
    """Write the log and the profiles without the given ``users`` (user_key) and return a receipt for each.

    Log rows that carry a requested key stay, so that measures keep their values, but lose all their ids.
    Profiles lose every row of a requested key. Both are written as new snapshots, under ``store/log`` and
    ``store/profiles``, and read back to check that no requested key is left; :class:`ErasureIncomplete` is raised if one is.
    Returns (user_key, log_rows, profile_rows), the numbers of rows that carried the key. Null keys are ignored,
    repeated ones count once, and erasing the same users again changes nothing.
    """
    spark, work = log.sparkSession, run_folder(log.sparkSession, "erasure")
    users.select("user_key").where("user_key is not null").distinct().write.parquet(f"{work}/users")
    users = spark.read.schema("user_key string").parquet(f"{work}/users")
    (_id_lists(log).select("ids", "rows", F.explode("ids").alias("user_key")).join(users, "user_key")
     .write.parquet(f"{work}/hits"))
    hits = spark.read.schema("ids array<string>, rows long, user_key string").parquet(f"{work}/hits")

    # Rows without ids need no lookup; the others find their list of ids among the hit ones.
    list_key = lambda ids: F.to_json(ids)
    hit_lists = hits.select(list_key(F.col("ids")).alias("_list"), F.lit(True).alias("_hit")).distinct()
    ids = all_user_ids()
    marked = log.withColumn("_list", lookup_key(list_key(ids), F.size(ids) > 0)).join(hit_lists, "_list", "left")
    id_columns = {c for c, _ in USER_ID_PRIORITY}
    write_snapshot(marked.select(*[F.when(F.col("_hit"), F.lit("")).otherwise(F.col(c)).alias(c) if c in id_columns else F.col(c)
                                   for c in log.columns]), f"{store}/log")
    write_snapshot(profiles.join(users, "user_key", "left_anti").select(*profiles.columns), f"{store}/profiles")

    left = (_id_lists(latest_snapshot(spark, f"{store}/log")).select(F.explode("ids").alias("user_key"))
            .unionByName(latest_snapshot(spark, f"{store}/profiles").select("user_key")).join(users, "user_key", "left_semi"))
    if not left.isEmpty():
        raise ErasureIncomplete(f"requested users are still present in {store}")

    log_rows = hits.groupBy("user_key").agg(F.sum("rows").alias("log_rows"))
    profile_rows = profiles.groupBy("user_key").agg(F.count(F.lit(1)).alias("profile_rows"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return (users.join(log_rows, "user_key", "left").join(profile_rows, "user_key", "left")
            .select("user_key", count("log_rows"), count("profile_rows")))
