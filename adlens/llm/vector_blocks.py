"""Chosen vectors against all vectors, shard by shard, with whole-number scores.

Vectors are dealt to shards by the hash of their row, whatever their label, so no common
label or vector makes a shard larger than others. The vectors that ask visit the shards in
turns of a fixed size. A score is the inner product of the vectors, each component x taken
as floor(256 * x).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm import tables

# Vectors of a shard, and of those that visit it at once.
SHARD = 1 << 13
TURN = 1 << 13

USABLE = ("vec_id is not null and size(embedding) > 0 and "
          "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")


def rows_of(vectors: DataFrame, asks: Column) -> DataFrame:
    """The usable vectors with a key of their own (``row``), and whether they ask.

    Left out are rows with a null id and vectors that are null or empty or hold a null or
    non-finite number.
    """
    keep = [c for c in ("label",) if c in vectors.columns]
    usable = vectors.where(USABLE).select("vec_id", "embedding", *keep, F.coalesce(asks, F.lit(False)).alias("asks"), F.size("embedding").alias("dims"))
    return tables.stored(usable.select(F.monotonically_increasing_id().alias("row"), "*"), "vector_rows")


def integers(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column, all of one length, in whole numbers."""
    column = column.combine_chunks()
    return np.nan_to_num(np.floor(256 * np.asarray(column.flatten(), np.float64))).reshape(len(column), -1)


def norms(vectors: np.ndarray) -> np.ndarray:
    """Lengths of the vectors; infinite where the square of one leaves double precision."""
    with np.errstate(over="ignore"):
        return np.linalg.norm(vectors, axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``, exact up to 2**62; beyond, they are rounded and cut to 64 bits."""
    with np.errstate(over="ignore", invalid="ignore"):
        rough, most = a @ b.T, np.outer(norms(a), norms(b))
    if most.max(initial=0) < 2**53:
        return rough.astype(np.int64)
    whole = np.clip(a, -2**62, 2**62).astype(np.int64) @ np.clip(b, -2**62, 2**62).astype(np.int64).T
    return np.where(most < 2**62, whole, np.clip(np.nan_to_num(rough), -2**63, 2**63 - 1024).astype(np.int64))


def compared(asking: DataFrame, rows: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], out: str,
             own_shard: bool | None = None) -> DataFrame:
    """``find(asking, rows)`` for every turn of the asking vectors in every shard of the rows.

    With ``own_shard`` True each vector visits only the shard that holds its row, with False
    all others.
    """
    shards, turns = -(-rows.count() // SHARD) or 1, -(-asking.count() // TURN) or 1
    of = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    to = F.array("home") if own_shard else F.array_remove(every(shards), F.col("home")) if own_shard is False else every(shards)
    visits = asking.withColumn("home", of(shards)).withColumn("turn", of(turns)).withColumn("shard", F.explode(to)).drop("home")
    held = rows.withColumn("shard", of(shards)).withColumn("turn", F.explode(every(turns)))
    # Both sides may come from one table: renaming tells their columns apart.
    visits, held = visits.toDF(*visits.columns), held.toDF(*held.columns)
    keys = ["dims", "shard", "turn"]
    return visits.groupBy(keys).cogroup(held.groupBy(keys)).applyInArrow(find, out)
