"""Clicks and impressions: which impression led to a click, and whom an advertiser's ads reached."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.ids import primary_user_id
from adlens.functions.measures import measure_conditions
from adlens.functions.times import event_time
from adlens.operators.kpi import request_day

# Sketches of 2^14 counters: estimates are off by 0.7 % as a rule.
SKETCH_BITS = 14


def advertiser() -> Column:
    return F.coalesce(F.col("advertisersid"), F.lit(0)).alias("advertisersid")


def last_impressions(log: DataFrame) -> DataFrame:
    """(sessionid, user_key, advertisersid, clicked_at, shown_at, impressions_before) for every effective click.

    ``shown_at`` is the latest effective impression of the same user and advertiser at or
    before the click, however long ago, and ``impressions_before`` counts them all. Rows
    without a user key or a valid request time are left out.

    Impressions are counted per second first. A user and advertiser with very many rows (a
    placeholder id) is split by hour: each hour with clicks starts from one row that stands
    for all impressions before it, so no clicks and impressions are paired and no task takes all rows of a key.
    """
    is_a = measure_conditions()
    key, hour = ["user_key", "advertisersid"], F.date_trunc("hour", "at").alias("hour")
    rows = (log.select("sessionid", primary_user_id().alias("user_key"), advertiser(), event_time().alias("at"),
                       is_a["clicks"].alias("click"), is_a["impressions"].alias("impression"))
            .where("user_key is not null and at is not null"))
    clicks = rows.where("click").select("sessionid", *key, "at", hour)
    shown = (rows.where("impression").groupBy(*key, "at").agg(F.count(F.lit(1)).alias("n"))
             .select(*key, "at", hour, F.col("at").alias("shown_at"), "n"))

    none = [F.lit(None).cast("timestamp").alias("shown_at"), F.lit(0).cast("bigint").alias("n")]
    hours = (shown.select(*key, "hour", "shown_at", "n", F.lit(False).alias("clicked"))
             .unionByName(clicks.select(*key, "hour", *none, F.lit(True).alias("clicked")))
             .groupBy(*key, "hour").agg(F.max("shown_at").alias("shown_at"), F.sum("n").alias("n"), F.max("clicked").alias("clicked")))
    earlier = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (hours.select(*key, "hour", "clicked", F.max("shown_at").over(earlier).alias("shown_at"), F.sum("n").over(earlier).alias("n"))
              .where("clicked and n > 0").select(*key, F.col("hour").alias("at"), "hour", "shown_at", "n"))

    so_far = Window.partitionBy(*key, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = shown.unionByName(before).withColumn("sessionid", F.lit(None).cast("string")).withColumn("click", F.lit(False))
    return (clicks.select("*", *none, F.lit(True).alias("click")).unionByName(seen)
            .select("*", F.max("shown_at").over(so_far).alias("last"), F.sum("n").over(so_far).alias("all")).where("click")
            .select("sessionid", *key, F.col("at").alias("clicked_at"), F.col("last").alias("shown_at"), F.col("all").alias("impressions_before")))


def impressions_before_clicks(rows: DataFrame, within_seconds: int) -> DataFrame:
    """(user_key, advertisersid, second, impressions) for every second with clicks.

    ``rows`` hold numbers of ``clicks`` and ``impressions`` per ``second`` (since 1970). Counted are the impressions
    from ``within_seconds`` before a click up to its second: those up to the click, less those up to just before the span.
    Both are running totals, taken hour by hour on top of the total of the hours before, so a user and advertiser
    with very many rows neither pair up their rows nor fill one task.
    """
    key = ["user_key", "advertisersid"]
    per = rows.groupBy(*key, "second").agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("n"))
    ends = F.explode(F.array(F.struct(F.col("second").alias("at"), F.lit(1).alias("sign")),
                             F.struct((F.col("second") - within_seconds - 1).alias("at"), F.lit(-1).alias("sign")))).alias("end")
    asked = per.where("clicks > 0").select(*key, "second", ends).select(*key, "end.at", F.lit(0).cast("long").alias("n"), "second", "end.sign")
    no_click = [F.lit(None).cast("long").alias("second"), F.lit(None).cast("int").alias("sign")]
    shown = per.where("n > 0").select(*key, F.col("second").alias("at"), "n", *no_click)
    hour = F.floor(F.col("at") / 3600).alias("hour")
    steps = shown.unionByName(asked).select("*", hour)
    earlier = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (steps.groupBy(*key, "hour").agg(F.sum("n").alias("n")).select(*key, "hour", F.sum("n").over(earlier).alias("n"))
              .where("n > 0").select(*key, (F.col("hour") * 3600).alias("at"), "n", *no_click, "hour"))
    so_far = Window.partitionBy(*key, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (steps.unionByName(before).withColumn("total", F.sum("n").over(so_far)).where("sign is not null")
            .groupBy(*key, "second").agg(F.sum(F.col("sign") * F.col("total")).alias("impressions")))


def person_reach(log: DataFrame, components: DataFrame) -> DataFrame:
    """(advertisersid, impressions, clicks, reached, clickers) for advertisers with an effective impression or click.

    ``components`` (id, component) says which ids are one person. ``reached`` and ``clickers`` are exact
    numbers of persons; rows without an id count in ``impressions`` and ``clicks`` only. Rows are summed
    per advertiser and id, then per person, so neither a common id nor a large advertiser gathers in one task.
    """
    is_a = measure_conditions()
    counted = lambda name: F.sum(is_a[name].cast("bigint")).alias(name)
    per_id = (log.where(is_a["impressions"] | is_a["clicks"]).groupBy(advertiser(), primary_user_id().alias("id"))
              .agg(counted("impressions"), counted("clicks")))
    per_person = (per_id.join(components, "id", "left").groupBy("advertisersid", "component")
                  .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")))
    persons = lambda name: F.count(F.when(F.col("component").isNotNull() & (F.col(name) > 0), 1))
    return per_person.groupBy("advertisersid").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        persons("impressions").alias("reached"), persons("clicks").alias("clickers"))


def daily_reach(log: DataFrame) -> DataFrame:
    """(advertisersid, day, users): a mergeable sketch of the users with an effective impression."""
    return (log.where(measure_conditions()["impressions"]).select(advertiser(), request_day().alias("day"), primary_user_id().alias("user_key"))
            .where("day is not null and user_key is not null").groupBy("advertisersid", "day")
            .agg(F.hll_sketch_agg("user_key", SKETCH_BITS).alias("users")))


def reach_over(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """(advertisersid, first_day, last_day, users): estimated distinct users in each range of days, from ``daily_reach``."""
    days = ranges.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return (summaries.join(days, "day").groupBy("advertisersid", "first_day", "last_day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users")))
