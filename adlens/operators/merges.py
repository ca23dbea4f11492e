"""How connected components merge over time.

Links carry the time from which they hold. Any prefix of time has its own components; they
are all kept in one forest: a vertex labels its component until ``since``, when it first gets
connected to a smaller vertex, and from then on its component is that of its ``parent``. Parents
leave later than their children, so following them up to a given time leads to the label of
that time.

The forest is found for all times at once, with the alternating star rounds that
:mod:`adlens.operators.components` uses for a single time. A link (hi, lo, at) may be replaced by one
to any vertex that ``lo`` is known to be connected to as of ``at``, as that changes no component at
any time. Per vertex only its smallest neighbour per time is gathered, so a vertex with millions of
links contributes at most one entry per time. Every round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.components import DEFAULT_MAX_ROUNDS, RoundLimitExceeded, connected_components
from adlens.session import run_folder


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _neighbours(e: DataFrame) -> DataFrame:
    """(node, steps): per vertex and time the smallest of its smaller neighbours."""
    return (e.groupBy(F.col("hi").alias("node"), "at").agg(F.min("lo").alias("lo"))
            .groupBy("node").agg(F.collect_list(F.struct("at", "lo")).alias("steps")))


def _smallest(when) -> Column:
    return F.array_min(F.transform(F.filter("steps", lambda s: when(s["at"])), lambda s: s["lo"]))


def _round(e: DataFrame) -> DataFrame:
    at = F.col("at")
    # Upwards: a link to lo becomes one to the smallest neighbour that lo has by then.
    up = (e.join(_neighbours(e), F.col("lo") == F.col("node"), "left")
          .select("hi", F.coalesce(_smallest(lambda t: t <= at), F.col("lo")).alias("lo"), "at"))
    # Sideways: hi keeps its first link; its other neighbours are linked to the smallest one known by then.
    seen = (up.join(_neighbours(up), F.col("hi") == F.col("node"))
            .select("hi", "lo", "at", _smallest(lambda t: t < at).alias("before"), _smallest(lambda t: t == at).alias("same")))
    other = F.when(F.col("lo") == F.col("same"), F.col("before")).otherwise(F.least("before", "same"))
    moved = seen.select(F.when(other.isNull(), F.col("hi")).otherwise(F.greatest("lo", other)).alias("hi"),
                        F.least("lo", other).alias("lo"), "at")
    return moved.where("hi != lo").groupBy("hi", "lo").agg(F.min("at").alias("at"))


def _settled(e: DataFrame) -> bool:
    """True when every vertex has one link, to a vertex that leaves later."""
    first = e.groupBy(F.col("hi").alias("node")).agg(F.count(F.lit(1)).alias("links"), F.min("at").alias("left"))
    open_ends = e.join(first, F.col("lo") == F.col("node")).where(F.col("left") <= F.col("at")).select("node")
    return first.where("links > 1").select("node").unionByName(open_ends).isEmpty()


def merge_forest(links: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """(id, first, parent, since) for every vertex of the links (src, dst, at).

    ``first`` is the earliest time of a link of the vertex, self-links included. ``parent`` and ``since`` are
    null for vertices that label their component to the end. ``at`` may have any type that can be ordered and
    is never null. Links with a null end are left out; repeated and reversed links are allowed.
    """
    work = run_folder(links.sparkSession, "merges")
    pairs = _written(links.where("src is not null and dst is not null")
                     .groupBy(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).agg(F.min("at").alias("at")),
                     f"{work}/round=0")
    first = (pairs.select(F.col("hi").alias("id"), "at").unionByName(pairs.select(F.col("lo").alias("id"), "at"))
             .groupBy("id").agg(F.min("at").alias("first")))
    e = pairs.where("hi != lo")
    for number in range(1, max_rounds + 1):
        e = _written(_round(e), f"{work}/round={number}")
        if _settled(e):
            parents = e.select(F.col("hi").alias("id"), F.col("lo").alias("parent"), F.col("at").alias("since"))
            return _written(first.join(parents, "id", "left"), f"{work}/forest")
    raise RoundLimitExceeded(f"merges did not settle in {max_rounds} rounds")


def labels_at(forest: DataFrame, at=None) -> DataFrame:
    """(id, component) of the vertices seen up to the time ``at``, as they were then; without it, at the end."""
    joined = F.col("since").isNotNull()
    if at is not None:
        forest, joined = forest.where(F.col("first") <= at), joined & (F.col("since") <= at)
    return connected_components(forest.select(F.col("id").alias("src"), F.when(joined, F.col("parent")).otherwise(F.col("id")).alias("dst")))


def label_periods(forest: DataFrame) -> DataFrame:
    """(label, current, valid_from, valid_to): what every vertex that ever labelled a component stood for, and when.

    The periods of a label join without gaps; the last has a null ``valid_to``. A label is followed
    one merge at a time, all labels at once, so there are as many steps as the longest chain of merges has.
    """
    work = run_folder(forest.sparkSession, "label_periods")
    ends = forest.select(F.col("id").alias("current"), F.col("parent").alias("next"), F.col("since").alias("valid_to"))
    now = forest.where("since is null or first < since").select(
        F.col("id").alias("label"), F.col("id").alias("current"), F.col("first").alias("valid_from"),
        F.col("parent").alias("next"), F.col("since").alias("valid_to"))
    paths = []
    while True:
        paths.append(f"{work}/step={len(paths)}")
        now = _written(now, paths[-1])
        following = now.where("next is not null").select("label", F.col("next").alias("current"), F.col("valid_to").alias("valid_from"))
        if following.isEmpty():
            break
        now = following.join(ends, "current").select("label", "current", "valid_from", "next", "valid_to")
    return (forest.sparkSession.read.schema(now.schema).parquet(*paths)
            .select("label", "current", "valid_from", "valid_to"))
