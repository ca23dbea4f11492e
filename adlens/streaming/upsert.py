"""Exactly-once result tables for streaming aggregations.

A streaming aggregation in update mode hands each micro-batch the groups it
changed, with their new absolute totals; Spark keeps the running totals in its
checkpointed state store. Writing absolute totals is idempotent: if a batch is
replayed after a failure, the same totals are written again. A result table is kept as
snapshots, one per batch, each the previous finished snapshot merged with the batch. A
table too large for that is kept in parts, of which a batch writes new versions. No write
touches what another one stored, and readers see finished writes only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import run_folder
from adlens.sources.sinks import latest_snapshot, write_snapshot
from adlens.sources.versions import read_parts, write_parts


def _label(batch_id: int) -> str:
    return f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def upsert_totals(table_path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges updated totals into the snapshots at ``table_path``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = latest_snapshot(batch.sparkSession, table_path)
        merged = batch if current is None else (
            current.join(batch.select(*keys), keys, "left_anti").unionByName(batch))
        write_snapshot(merged, table_path, label=_label(batch_id))

    return merge


def run_to_completion(result: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                      output_mode: str = "update") -> None:
    """Process everything available now, in as many micro-batches as the source
    allows, then stop; a later call resumes from the checkpoint."""
    q = (result.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def merge_increments(table_path: str, keys: list[str], partition_by: str, schema: str
                     ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function adding each batch's weights into a partitioned table.

    The batch is summed per key and written once; only the parts it touches are read,
    merged with a full outer join and stored as their new version, all parts of a batch in
    one write. Every stored row carries the id of the last batch added into it, so a batch
    replayed after a failure adds nothing to rows it already reached: the merge is exactly
    once without keeping the totals in streaming state.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = run_folder(spark, "increments")
        batch.groupBy(*keys).agg(F.sum("weight").alias("_inc")).write.parquet(path)
        inc = spark.read.parquet(path)
        parts = [r[0] for r in inc.select(partition_by).distinct().collect()]
        if not parts:
            return
        current = read_parts(spark, table_path, schema)
        if current is None:
            merged = inc.select(*keys, F.col("_inc").alias("weight"), F.lit(batch_id).cast("bigint").alias("last_batch"))
        else:
            j = current.where(F.col(partition_by).isin(parts)).join(inc, keys, "full_outer")
            already = F.coalesce(F.col("last_batch") >= batch_id, F.lit(False))
            weight = (F.coalesce(F.col("weight"), F.lit(0))
                      + F.when(already, F.lit(0)).otherwise(F.coalesce(F.col("_inc"), F.lit(0))))
            stamp = F.when(F.col("_inc").isNotNull(), F.greatest(F.coalesce(F.col("last_batch"), F.lit(-1)),
                                                                  F.lit(batch_id))).otherwise(F.col("last_batch"))
            merged = j.select(*keys, weight.cast("bigint").alias("weight"), stamp.cast("bigint").alias("last_batch"))
        write_parts(merged, table_path, partition_by, _label(batch_id))

    return merge
