"""Reproducible shuffle into shards: a Feistel permutation of global row numbers.

Rows are numbered 0 to n-1 in an order that depends on their content alone. A keyed
Feistel network permutes the numbers, walking on from any result that falls outside
0 to n-1. The permuted number gives the row's place: shard = place mod shards, slot =
place div shards. Shard sizes therefore differ by at most one row, slots have no gaps,
and the place of any row number can be computed without the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlens.llm import tables, texts

SHARDS = 24
SEED = 17
ROUNDS = 6
# Rows are numbered within this many hash buckets; only the bucket sizes reach the driver.
BUCKETS = 1 << 14


def permuted(numbers: np.ndarray, n: int, seed: int = SEED) -> np.ndarray:
    """The keyed permutation of 0..n-1 applied to some of its members."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = texts.mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(texts.BASE) + np.uint64(seed))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (texts.mixed(right + key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def with_places(df: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED, into: str = "place") -> DataFrame:
    """``df`` with a struct column ``into`` of (shard, slot); a column that has this name already is replaced.

    ``order`` names the columns that tell rows apart; rows equal in all of them may swap
    places with each other. Nulls count as a value. An empty table stays empty.
    """
    bucket = F.pmod(F.xxhash64(*order), F.lit(BUCKETS)).cast("int")
    sizes = np.zeros(BUCKETS + 1, np.int64)
    for row in df.groupBy(bucket.alias("bucket")).count().collect():
        sizes[row["bucket"] + 1] = row["count"]
    before, n = np.cumsum(sizes), int(sizes.sum())

    def place(bucket: pa.Array, within: pa.Array) -> pa.Array:
        at = permuted(before[np.asarray(bucket)] + np.asarray(within) - 1, n, seed)
        return pa.StructArray.from_arrays([pa.array(at % shards, pa.int32()), pa.array(at // shards, pa.int64())],
                                          ["shard", "slot"])

    within = F.row_number().over(Window.partitionBy(bucket).orderBy(*order))
    return df.withColumn(into, F.arrow_udf(place, "shard int, slot long")(bucket, within))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = tables.read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return with_places(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "place.*", F.lit(None).cast("int").alias("grown_shard"))
