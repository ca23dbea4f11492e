"""Exact search for the vectors with the highest inner products, by branch and bound on ball trees.

Each shard of the vectors is put into a tree of balls. No vector in a ball with centre c and
radius r can score more than q.c + |q| r with a query q, so a query opens the ball with
the highest such bound first and stops when no bound reaches the k-th score it has.

A query first searches the shard that holds its own row. The k-th score found there goes with
it to all other shards, which open only balls that can still beat it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm import tables, vector_blocks

LEAF = 128
FOUND = "query long, query_id long, vec_id long, score long"


class BallTree:
    """Points in a binary tree of balls; ``order`` lists them so that every ball holds a range."""

    def __init__(self, points: np.ndarray):
        order, spans, centres, radii, self.children = np.arange(len(points)), [(0, len(points))], [], [], []
        for start, end in spans:  # grows while it is read
            own = points[order[start:end]]
            centres.append(own.mean(axis=0))
            away = vector_blocks.norms(own - centres[-1])
            radii.append(away.max())
            if end - start <= LEAF:
                self.children.append(None)
                continue
            far = own[away.argmax()]
            other = own[vector_blocks.norms(own - far).argmax()]
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(own @ (far - other), middle)]
            self.children.append((len(spans), len(spans) + 1))
            spans += [(start, start + middle), (start + middle, end)]
        self.order, self.spans, self.centres, self.radii = order, spans, np.array(centres), np.array(radii)
        self.points = points[order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and ball, a score that no vector of the ball exceeds; with room for rounding."""
        size = vector_blocks.norms(queries)[:, None]
        with np.errstate(over="ignore", invalid="ignore"):
            found = queries @ self.centres.T + size * self.radii + 1e-9 * size * (vector_blocks.norms(self.centres) + self.radii)
        return np.where(np.isnan(found), np.inf, found)

    def best(self, query: np.ndarray, bounds: np.ndarray, k: int, least: int, ids: np.ndarray, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """Points (by position in ``order``) and scores of the k best of at least ``least``, ties by smaller id."""
        at, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        balls = [(-bounds[0], 0)]
        while balls and -balls[0][0] >= least:
            ball = heapq.heappop(balls)[1]
            if self.children[ball]:
                for child in self.children[ball]:
                    heapq.heappush(balls, (-bounds[child], child))
                continue
            start, end = self.spans[ball]
            own = vector_blocks.products(query[None], self.points[start:end])[0]
            hit = np.flatnonzero(own >= least)
            hit = hit[hit + start != skip]
            if len(hit):
                at, scores = np.concatenate([at, hit + start]), np.concatenate([scores, own[hit]])
                first = np.lexsort((ids[at], -scores))[:k]
                at, scores = at[first], scores[first]
                if len(at) == k:
                    least = max(least, scores[-1])
        return at, scores


def _search(asking: pa.Table, held: pa.Table, k: int) -> pa.Table:
    out = {"query": [], "query_id": [], "vec_id": [], "score": []}
    if len(asking) and len(held):
        tree = BallTree(vector_blocks.integers(held["embedding"]))
        ids, place = np.asarray(held["vec_id"])[tree.order], {row: at for at, row in enumerate(np.asarray(held["row"])[tree.order].tolist())}
        queries, rows = vector_blocks.integers(asking["embedding"]), asking["row"].to_pylist()
        bounds = tree.bounds(queries)
        for n, (row, query_id, least) in enumerate(zip(rows, asking["vec_id"].to_pylist(), asking["least"].to_pylist())):
            at, scores = tree.best(queries[n], bounds[n], k, least, ids, place.get(row, -1))
            out["query"] += [row] * len(at)
            out["query_id"] += [query_id] * len(at)
            out["vec_id"] += ids[at].tolist()
            out["score"] += scores.tolist()
    return pa.table({name: pa.array(x, pa.int64()) for name, x in out.items()})


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` other rows with the highest scores.

    ``vectors`` has the columns vec_id and embedding; queries are the rows where ``is_query``
    holds. Scores are inner products in whole numbers (see ``vector_blocks``); ties go to the
    smaller id. Fewer rows than ``k`` are all returned. Only vectors of one length are
    compared. Repeated rows are rows of their own, as queries too. Rows with a null id,
    and vectors that are null, empty or hold null or non-finite numbers, take no part.
    """
    rows = vector_blocks.rows_of(vectors, is_query)
    asking = rows.where("asks")
    search = lambda asks, held: _search(asks, held, k)
    lowest = F.lit(-2**63).cast("long")
    near = tables.stored(vector_blocks.compared(asking.withColumn("least", lowest), rows, search, FOUND, own_shard=True), "near_scores")
    reached = near.groupBy(F.col("query").alias("row")).agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("least"))
    informed = asking.join(reached, "row", "left").withColumn("least", F.coalesce("least", lowest))
    found = near.unionByName(vector_blocks.compared(informed, rows, search, FOUND, own_shard=False))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    return top_k(tables.read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
