"""Near-duplicate embeddings: an exact range join over a metric, partitioned by pivots.

Unit vectors with cosine c lie sqrt(2 - 2c) apart, so a cosine limit is a radius r.
A seeded sample of vectors serves as pivots, and every vector lives in the cell of its
nearest pivot of the same label. If x and y lie within r and y lives in the cell of
pivot q, the triangle inequality puts x at most 2r farther from q than from its own
pivot; x is copied to just those cells. Each cell then holds all partners of its own
vectors and is joined without the others. Large cells are compared in blocks.

Equal vectors are compared once, with their number of copies as a weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import tables
from adlens.operators.components import connected_components

MIN_COSINE = 0.98
# Vectors per pivot, and the most pivots in all: their vectors are sent to every task.
CELL = 4096
MAX_PIVOTS = 2048
# Large cells are compared in blocks of about this many vectors a side.
BLOCK = 4096
# Room for rounding in the distances that decide on copies.
SLACK = 1e-6

VALID = ("label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
         "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")


def _units(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, all of one length, scaled to length 1."""
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _to_cells(batches: Iterator[pa.RecordBatch], pivots: dict, radius: float) -> Iterator[pa.RecordBatch]:
    """Each vector in the cell of its nearest pivot, and copied to every cell that may hold partners."""
    for batch in batches:
        keys = list(zip(batch["label"].to_pylist(), batch["dims"].to_pylist()))
        for key in set(keys):
            rows = np.array([k for k, own in enumerate(keys) if own == key])
            for part in np.array_split(rows, len(rows) // 1000 + 1):
                own = batch.take(pa.array(part))
                if key in pivots:
                    near = np.sqrt(np.maximum(0, 2 - 2 * _units(own["embedding"]) @ pivots[key].T))
                    home = near.argmin(axis=1)
                    at, cell = np.nonzero(near <= near.min(axis=1, keepdims=True) + 2 * radius + SLACK)
                    lives = home[at] == cell
                else:
                    at, cell, lives = np.arange(len(own)), np.zeros(len(own), int), np.ones(len(own), bool)
                copied = own.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*copied.columns, pa.array(cell, pa.int32()), pa.array(lives)],
                                                 [*copied.schema.names, "cell", "lives"])


def _linked(group: pa.Table, min_cosine: float) -> pa.Table:
    """Links of the vectors that ask, counted with copies, and one edge per linked vector towards
    the smallest id it is connected with in this block."""
    ids, weights = np.asarray(group["node"]), np.asarray(group["copies"])
    units = _units(group["embedding"].combine_chunks())
    ask, answer = (np.flatnonzero(np.asarray(group[c])) for c in ("asks", "answers"))
    near = np.zeros((len(ask), len(answer)), bool)
    for k in range(0, len(ask), 512):
        near[k:k + 512] = units[ask[k:k + 512]] @ units[answer].T >= min_cosine
    near &= ids[ask][:, None] != ids[answer][None, :]
    links = near @ weights[answer]
    root = ids.copy()
    linked_ask, linked_answer = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    near = near[np.ix_(linked_ask, linked_answer)]
    a, b, most = ask[linked_ask], answer[linked_answer], np.iinfo(np.int64).max
    while len(a):
        before = root.copy()
        root[a] = np.minimum(root[a], np.where(near, root[b], most).min(axis=1))
        root[b] = np.minimum(root[b], np.where(near.T, root[a], most).min(axis=1))
        if (before == root).all():
            break
    counted = np.zeros(len(ids), np.int64)
    counted[ask] = links
    told = np.flatnonzero((counted > 0) | (root != ids))
    return pa.table({"node": ids[told], "root": root[told], "links": counted[told]})


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for rows of (vec_id, embedding, label).

    Two vectors link when their labels are equal and not null, their lengths are equal and
    their cosine is at least ``min_cosine``, which must exceed 0. ``component_id`` is the
    smallest id reachable by links, the vector's own included. Vectors that are null,
    empty or zero, or hold null or non-finite numbers, link with nothing. Every row is
    returned, repeated ones too; a row with a null id links with nothing.
    """
    spark, radius = vectors.sparkSession, math.sqrt(2 - 2 * min_cosine)
    vectors = vectors.select("vec_id", "embedding", "label")
    valid = vectors.where(VALID).where("vec_id is not null")
    nodes = tables.stored(valid.groupBy("label", F.size("embedding").alias("dims"), "embedding")
                          .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    n = nodes.count()
    share = min(MAX_PIVOTS, n // CELL) / max(n, 1)
    pivots: dict = {}
    for row in nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 40)) < int(share * (1 << 40))).collect():
        pivots.setdefault((row["label"], row["dims"]), []).append(row["embedding"])
    pivots = {k: _units(pa.array(v)) for k, v in pivots.items()}

    kind = nodes.schema.simpleString()[len("struct<"):-1]
    placed = nodes.mapInArrow(lambda batches: _to_cells(batches, pivots, radius), f"{kind},cell:int,lives:boolean")
    keys = ["label", "dims", "cell"]
    blocks = placed.groupBy(keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(blocks, keys).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    # A vector of block v asks in row v of the cell's grid of blocks and answers in column v.
    spots = F.expr("""flatten(transform(sequence(0, blocks - 1), o -> if(o = own,
        array(named_struct('i', own, 'j', own, 'asks', lives, 'answers', true)),
        array(named_struct('i', own, 'j', o, 'asks', lives, 'answers', false),
              named_struct('i', o, 'j', own, 'asks', false, 'answers', true)))))""")
    found = tables.stored(
        placed.select(*keys, "node", "copies", "embedding", F.explode(spots).alias("s"))
        .where("s.asks or s.answers").select(*keys, "node", "copies", "embedding", "s.*")
        .groupBy(*keys, "i", "j").applyInArrow(lambda group: _linked(group, min_cosine),
                                               "node long, root long, links long"), "vector_links")

    component = connected_components(found, src="node", dst="root").withColumnRenamed("id", "node")
    others = found.groupBy("node").agg(F.sum("links").alias("links")).join(component, "node")
    classes = nodes.join(others, "node", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    # Rows that link with nothing have no class; a key of their own spreads them over all tasks.
    usable = F.coalesce(F.expr(VALID) & F.col("vec_id").isNotNull(), F.lit(False))
    lone = F.when(usable, F.lit(0)).otherwise(F.xxhash64("vec_id").bitwiseOR(F.lit(1)))
    classes = classes.select(F.col("label").alias("l"), F.col("embedding").alias("e"), F.lit(0).alias("z"), "n_links", "component_id")
    return (vectors.withColumn("lone", lone)
            .join(classes, (F.col("lone") == F.col("z")) & (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every embedding."""
    return near_duplicates(tables.read(spark, tables_dir, "embeddings"))
