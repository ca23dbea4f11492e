"""Check clicks against earlier impressions while the log arrives.

Each micro-batch first stores its clicks and impressions, summed per second and kept by day. It then counts
again only where it can have changed something: for the users and advertisers it holds, on its days and
the days after them. Counts are whole numbers, not increments, and each carries its batch, so a batch
that is repeated after a stop writes the same again. No streaming state is kept, and rows
count however late they arrive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import primary_user_id
from adlens.functions.measures import measure_conditions
from adlens.functions.times import event_time
from adlens.operators.clicks import advertiser, impressions_before_clicks
from adlens.sources.versions import VERSION_COLUMN, finished
from adlens.streaming.jobs import read_log_stream
from adlens.streaming.upsert import run_to_completion

KEY = ["user_key", "advertisersid"]
DAY_SECONDS = 86_400
_EVENTS = "sessionid string, user_key string, advertisersid int, second long, clicks long, impressions long, day int"
_COUNTS = "user_key string, advertisersid int, second long, impressions long, batch long"


def _events(log: DataFrame) -> DataFrame:
    """Effective clicks (per session) and impressions of a user and advertiser, summed per second."""
    is_a = measure_conditions()
    return (log.where(is_a["clicks"] | is_a["impressions"])
            .select(F.when(is_a["clicks"], F.col("sessionid")).alias("sessionid"), primary_user_id().alias("user_key"), advertiser(),
                    F.unix_seconds(event_time()).alias("second"), is_a["clicks"].alias("click"))
            .where("user_key is not null and second is not null")
            .groupBy("sessionid", *KEY, "second").agg(F.count_if("click").alias("clicks"), F.count_if(~F.col("click")).alias("impressions"))
            .withColumn("day", F.floor(F.col("second") / DAY_SECONDS).cast("int")))


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What all batches stored, taking one finished write of each batch."""
    one_each = {path.rsplit("=", 1)[1].split("-")[0]: path for path in finished(spark, folder)}
    if not one_each:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*one_each.values()).drop(VERSION_COLUMN)


def _take_batch(table_path: str, within_seconds: int):
    """A ``foreachBatch`` function that stores a batch's rows and the counts it changed."""
    reach = -(-within_seconds // DAY_SECONDS)  # days that an impression can count for, besides its own

    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = f"{VERSION_COLUMN}={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        _events(batch).write.partitionBy("day").parquet(f"{table_path}/events/{version}")
        new = spark.read.schema(_EVENTS).parquet(f"{table_path}/events/{version}")
        first, last = new.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        days = F.explode(F.sequence(F.col("day") - reach, F.col("day") + reach)).alias("near")
        touched = (new.select(*KEY, "day").distinct().select(*KEY, "day", days)
                   .groupBy(*KEY, F.col("near").alias("day")).agg(F.max(F.col("near") >= F.col("day")).alias("changed")))
        # Touched users grow with the batch and are stored much smaller than they are in memory, so they are never broadcast.
        rows = (_stored(spark, f"{table_path}/events", _EVENTS).where(F.col("day").between(first - reach, last + reach))
                .join(touched.hint("merge"), [*KEY, "day"]).withColumn("clicks", F.when(F.col("changed"), F.col("clicks")).otherwise(0)))
        (impressions_before_clicks(rows, within_seconds).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.parquet(f"{table_path}/counts/{version}"))

    return take


def click_impressions_stream(spark: SparkSession, log_path: str, table_path: str, checkpoint: str,
                             within_seconds: int = DAY_SECONDS, files_per_batch: int | None = None) -> DataFrame:
    """(sessionid, user_key, advertisersid, clicked_at, impressions) for every effective click row that has arrived.

    ``impressions`` counts the effective impressions of the same user and advertiser from ``within_seconds``
    before the click up to its second; clicks with 0 look invalid. Rows without a user key or a valid
    request time are left out, repeated rows stay.
    """
    run_to_completion(read_log_stream(spark, log_path, files_per_batch), checkpoint, _take_batch(table_path, within_seconds), output_mode="append")
    clicks = _stored(spark, f"{table_path}/events", _EVENTS).where("clicks > 0").select("sessionid", *KEY, "second", "clicks")
    newest = (_stored(spark, f"{table_path}/counts", _COUNTS).groupBy(*KEY, "second")
              .agg(F.max_by("impressions", "batch").alias("impressions")))
    return (clicks.join(newest.hint("merge"), [*KEY, "second"]).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "clicks")))
            .select("sessionid", *KEY, F.timestamp_seconds("second").alias("clicked_at"), "impressions"))
