"""Approximate distinct users and price quantiles, log duplicates and id coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids, has_any_id_text, primary_user_id
from adlens.functions.measures import measure_conditions
from adlens.functions.text import key_text

# Registers of the user sketch as a power of two: a standard error of 0.8 %.
USERS_LOG_K = 14
# Quantile sketch accuracy: the rank error is at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10000


def unique_users(log: DataFrame, keys: list[str], log_k: int = USERS_LOG_K) -> DataFrame:
    """Distinct primary user keys per key combination (exact text, null as '').

    Every group is one sketch, merged partially next to the scan, so a group holding a
    third of the rows costs one sketch per partition.
    """
    keyed = (log.select(*[key_text(k).alias(k) for k in keys], primary_user_id().alias("_user"))
             .where(F.col("_user").isNotNull()))
    users = F.hll_sketch_estimate(F.hll_sketch_agg("_user", log_k))
    return keyed.groupBy(*keys).agg(users.cast("double").alias("users"))


def winprice_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Count, median, 90th and 99th percentile of winning prices per ad platform provider."""
    p = F.col("winprice")
    wins = log.where(measure_conditions()["wins"] & p.isNotNull() & ~F.isnan(p)
                     & (F.abs(p) != F.lit(float("inf"))))
    q = F.percentile_approx("winprice", [0.5, 0.9, 0.99], accuracy)
    return (wins.groupBy("adplatformproviderid")
            .agg(F.count(F.lit(1)).alias("prices"), q.alias("_q"))
            .select("adplatformproviderid", "prices", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Rows occurring more than once (all columns equal, null equal to null and NaN
    to NaN, as grouping compares them) with their number of copies.

    A 64-bit hash of each row is counted first; whole rows are compared only where a hash repeats.
    """
    cols = log.columns
    hashed = log.withColumn("_hash", F.xxhash64(*cols))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    return (hashed.join(repeated, "_hash", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select("sessionid", "requestdate", "copies"))


def id_coverage(log: DataFrame) -> DataFrame:
    """Rows in total, rows passing the loose id filter, and rows with a usable id."""
    return log.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(has_any_id_text()).alias("filtered_rows"),
        F.count_if(F.size(all_user_ids()) > 0).alias("keyed_rows"),
    )
