"""Connected components of an undirected graph, with DataFrame joins and aggregations.

The graph is reduced with alternating large-star and small-star rounds (Kiveris
et al., "Connected Components in MapReduce and Beyond", SoCC 2014), which need a
number of rounds logarithmic in the graph size instead of one per unit of
diameter as plain label propagation does.

Edges are kept as pairs ``(hi, lo)`` with ``hi > lo``. Each step groups edges by
one endpoint and joins the per-node minimum back; the minimum is a partial
aggregation, and a node with millions of neighbours (a placeholder id) only
makes one side of a join skewed against a single row on the other side, which
adaptive execution splits. Each round's edges are written as a table in a run
folder under the shared checkpoint folder and read back, which cuts the lineage
(a lost executor recomputes at most one round) and gives the optimizer real
sizes for the next round's joins.

At the fixed point every edge links a node to the smallest node of its
component; every node then takes that smallest id as its label, and nodes that
are no edge's upper end label themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import run_folder

DEFAULT_MAX_ROUNDS = 60


class RoundLimitExceeded(RuntimeError):
    """The graph did not reach its fixed point within the allowed rounds."""


def _large_star(e: DataFrame) -> DataFrame:
    # m(u): the smallest node among u and its smaller neighbours.
    mins = e.groupBy("hi").agg(F.min("lo").alias("m")).withColumnRenamed("hi", "node")
    joined = e.join(mins, e["lo"] == mins["node"], "left")
    return joined.select("hi", F.coalesce(F.col("m"), F.col("lo")).alias("lo"))


def _small_star(e: DataFrame) -> DataFrame:
    # Each node and its smaller neighbours are linked to the smallest of them.
    mins = e.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = (e.join(mins, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
             .where(F.col("hi") != F.col("lo")))
    return moved.unionByName(mins.select("hi", F.col("m").alias("lo"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every upper end has exactly one edge and no upper end is also a
    lower end: each component is then one root with all its other nodes linked to
    it, which is the fixed point of both steps."""
    ends = (e.select(F.col("hi").alias("node"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo"))
            .unionByName(e.select(F.col("lo").alias("node"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo"))))
    per_node = ends.groupBy("node").agg(F.sum("as_hi").alias("h"), F.max("as_lo").alias("l"))
    return per_node.where((F.col("h") > 1) | ((F.col("h") >= 1) & (F.col("l") == 1))).isEmpty()


def _materialize(e: DataFrame, path: str) -> DataFrame:
    """Write the round's edges to the shared folder and continue from the written table."""
    e.write.mode("errorifexists").parquet(path)
    return e.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         src: str = "src", dst: str = "dst", vertex: str = "id",
                         max_rounds: int = DEFAULT_MAX_ROUNDS, write_labels: bool = True) -> DataFrame:
    """Label every vertex with the smallest vertex reachable from it, itself included.

    ``edges`` holds undirected links ``src``-``dst`` (repeats, reversed pairs and
    self-links allowed); ``vertices`` optionally adds vertices with no link.
    Returns ``(id, component)`` with one row per distinct vertex, read from a
    table written in the run folder, so later joins reuse the labels instead of
    recomputing them. Raises :class:`RoundLimitExceeded` rather than returning
    partial labels. A caller that writes the labels itself right away can pass
    ``write_labels=False`` to get the labelling plan instead.
    """
    spark = edges.sparkSession
    work = run_folder(spark, "components")
    s, d = F.col(src), F.col(dst)
    # A vertex, and the known end of a link with a null end, count as links to themselves.
    pairs = edges.select(F.greatest(s, d).alias("hi"), F.least(s, d).alias("lo"))
    if vertices is not None:
        pairs = pairs.unionByName(vertices.select(F.col(vertex).alias("hi"), F.col(vertex).alias("lo")))
    pairs = _materialize(pairs.where(F.col("hi").isNotNull()).distinct(), f"{work}/round=0")
    ids = pairs.select(F.col("hi").alias("id")).unionByName(pairs.select(F.col("lo").alias("id"))).distinct()
    e = pairs.where(F.col("hi") != F.col("lo"))

    # The first check is skipped: the input edges are rarely stars, and if they are,
    # one round leaves them unchanged and the check after it stops the loop.
    for round_no in range(1, max_rounds + 1):
        e = _materialize(_small_star(_large_star(e)), f"{work}/round={round_no}")
        if _is_star_forest(e):
            labels = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
            result = (ids.join(labels, "id", "left")
                      .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component")))
            return _materialize(result, f"{work}/labels") if write_labels else result
    raise RoundLimitExceeded(f"connected components did not converge in {max_rounds} rounds")
