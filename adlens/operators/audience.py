"""Audiences: users who resemble a given set of users, and what sets those apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import primary_user_id
from adlens.functions.measures import measure_conditions


def clickers(log: DataFrame) -> DataFrame:
    """(user_key): the users with an effective click."""
    return log.where(measure_conditions()["clicks"]).select(primary_user_id().alias("user_key")).where("user_key is not null").distinct()


def lookalikes(profiles: DataFrame, seeds: DataFrame) -> DataFrame:
    """(user_key, score): how much each user outside ``seeds`` resembles the seeds.

    ``profiles`` has rows (user_key, tag, weight) and is read several times. A seed's shares are its weights divided by their
    sum; the audience profile holds the mean share of every tag over all seeds. The score is the
    cosine of a user's weights and the audience profile: 0 without a common tag, 1 if proportional.
    It is rounded to 12 places, so that the order of summation does not show. Without
    seeds there are no rows.
    """
    own = profiles.join(seeds, "user_key", "left_semi")
    total = own.groupBy("user_key").agg(F.sum("weight").alias("total"))
    n_seeds = seeds.agg(F.count(F.lit(1))).scalar()
    audience = (own.join(total, "user_key").groupBy("tag").agg(F.sum(F.col("weight") / F.col("total")).alias("sum"))
                .select("tag", (F.col("sum") / n_seeds).alias("share")))
    length = audience.agg(F.sqrt(F.sum(F.col("share") * F.col("share")))).scalar()
    others = profiles.join(seeds, "user_key", "left_anti").where(n_seeds > 0).join(audience, "tag", "left")
    shared, norm = F.sum(F.col("weight") * F.col("share")), F.sqrt(F.sum(F.col("weight").cast("double") * F.col("weight")))
    return (others.groupBy("user_key").agg(shared.alias("shared"), norm.alias("norm"))
            .select("user_key", F.round(F.coalesce(F.try_divide("shared", F.col("norm") * length), F.lit(0.0)), 12).alias("score")))


def tag_index(profiles: DataFrame, audience: DataFrame) -> DataFrame:
    """(tag, users, audience_users, tag_index): how much more common each tag is in the audience than among all users.

    100 means as common, 0 that nobody in the audience has the tag; null without an audience.
    Only users with a profile count.
    """
    users = profiles.select("user_key", "tag").distinct().join(audience.select("user_key", F.lit(1).alias("inside")), "user_key", "left")
    inside = users.groupBy("user_key").agg(F.max("inside").alias("inside"))
    all_users, all_inside = inside.agg(F.count(F.lit(1))).scalar(), inside.agg(F.count("inside")).scalar()
    share = F.try_divide(F.col("audience_users") * all_users * 100.0, all_inside * F.col("users"))
    return (users.groupBy("tag").agg(F.count(F.lit(1)).alias("users"), F.count("inside").alias("audience_users"))
            .select("tag", "users", "audience_users", share.alias("tag_index")))
