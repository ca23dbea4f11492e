"""Streaming reports and profiles over a folder (or file) of typed log Parquet.

Side tables (app dictionary, stop words, area cache) are static and joined to
each micro-batch. The reports keep their running totals in Spark's checkpointed
state (one row per group, so the state stays small); every row counts however
late it arrives unless a ``lateness`` bound is given. Profiles are too large for
streaming state: each micro-batch is merged straight into the stored day
parts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.measures import CORE, MEASURE_NAMES, measure_aggregates
from adlens.functions.text import key_text
from adlens.functions.times import event_time
from adlens.operators.kpi import REGION_KEYS, request_day
from adlens.operators.tagging import keyed_log, tag_emissions
from adlens.schema import LOG_SCHEMA
from adlens.sources.sinks import latest_snapshot
from adlens.sources.versions import read_parts
from adlens.streaming.upsert import merge_increments, run_to_completion, upsert_totals


def _source_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file source watches a folder; a table stored as one file is read as its folder
    restricted to that file name. The path's own file system is asked, local or not."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(file) and fs.getFileStatus(file).isFile():
        return fs.makeQualified(file).getParent().toString(), file.getName()
    return path, None


_MEASURE_DDL = ", ".join(f"{m} bigint" for m in MEASURE_NAMES[:7]) + ", spend double, cost double"


def _result(spark: SparkSession, table_path: str, ddl: str, cols: list[str]) -> DataFrame:
    """The newest snapshot of a stream's result table (empty before any row arrived)."""
    latest = latest_snapshot(spark, table_path)
    if latest is None:
        return spark.createDataFrame([], ddl)
    return latest.select(*cols)


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The typed log as a stream of the Parquet files landing in ``path``."""
    folder, only = _source_folder(spark, path)
    reader = spark.readStream.schema(LOG_SCHEMA)
    if only:
        reader = reader.option("pathGlobFilter", only)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def region_kpis_stream(spark: SparkSession, log_path: str, table_path: str, checkpoint: str,
                       rules: str = CORE, files_per_batch: int | None = None) -> DataFrame:
    """Keep the province and city report current; returns the result table."""
    log = read_log_stream(spark, log_path, files_per_batch)
    agg = log.groupBy(*[key_text(k).alias(k) for k in REGION_KEYS]).agg(*measure_aggregates(rules))
    run_to_completion(agg, checkpoint, upsert_totals(table_path, REGION_KEYS))
    return _result(spark, table_path, f"{', '.join(k + ' string' for k in REGION_KEYS)}, {_MEASURE_DDL}",
                   [*REGION_KEYS, *MEASURE_NAMES])


def hourly_kpis_stream(spark: SparkSession, log_path: str, table_path: str, checkpoint: str,
                       lateness: str | None = None, rules: str = CORE,
                       files_per_batch: int | None = None) -> DataFrame:
    """Measures per event-time hour; rows with an unreadable request time are dropped.

    With ``lateness`` (e.g. '3 days') the state of hours older than that behind
    the newest event is released and rows arriving later than that are dropped;
    without it every hour stays open, one small state row per hour.
    """
    log = read_log_stream(spark, log_path, files_per_batch)
    timed = log.withColumn("_t", event_time()).where(F.col("_t").isNotNull())
    if lateness:
        timed = timed.withWatermark("_t", lateness)
    agg = (timed.groupBy(F.window("_t", "1 hour").alias("_w")).agg(*measure_aggregates(rules))
           .withColumn("hour_start", F.col("_w.start")).drop("_w"))
    run_to_completion(agg, checkpoint, upsert_totals(table_path, ["hour_start"]))
    return _result(spark, table_path, f"hour_start timestamp, {_MEASURE_DDL}", ["hour_start", *MEASURE_NAMES])


def profile_stream(spark: SparkSession, log_path: str, table_path: str, checkpoint: str,
                   app_dict: DataFrame, stopwords: DataFrame, geo_cache: DataFrame,
                   files_per_batch: int | None = None) -> DataFrame:
    """Daily (user_key, day, tag, weight) profiles, stored partitioned by day.

    Rows whose request time does not start with a valid yyyy-MM-dd day are
    dropped. Each micro-batch's tag emissions are added into the stored days
    exactly once (see :func:`merge_increments`), late rows included.
    """
    log = read_log_stream(spark, log_path, files_per_batch)
    dated = log.withColumn("day", F.date_format(request_day(), "yyyy-MM-dd")).where(F.col("day").isNotNull())
    em = tag_emissions(keyed_log(dated), ["user_key", "day"],
                       app_dict=app_dict, stopwords=stopwords, geo_cache=geo_cache)
    schema = "user_key string, tag string, weight bigint, last_batch bigint, day string"
    run_to_completion(em, checkpoint, merge_increments(table_path, ["user_key", "day", "tag"], "day", schema),
                      output_mode="append")
    stored = read_parts(spark, table_path, schema)
    stored = spark.createDataFrame([], schema) if stored is None else stored
    return stored.select("user_key", "day", "tag", "weight")
