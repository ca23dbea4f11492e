"""Persons from weighted ties: strangers who share only a placeholder id come apart.

Two ids that are often seen apart hardly belong together, even if some log rows carry both. The tie of
two ids is therefore the share of their rows that carry both. A grouping of ids into persons scores the
sum of (tie - least_tie) over all pairs within a person, so every pair of ids that is rarely or never
seen together counts against keeping them in one person.

Grouping starts from ids that are always seen together. Each round finds all steps that raise the score (merge two persons, move
an id to another person, let an id go) and takes those that are the best step of every person they
touch. Steps taken together thus never touch the same person, so their gains add up, the score rises every
round, and no round needs a whole person or component in one task. Rounds end when no step is left.

Every round moves all ties between tasks, so ids are replaced by numbers first, and only the result names them again.
Tables that grow with the ids are joined by merging: as numbers their files are small enough to be broadcast in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.components import connected_components
from adlens.operators.identity import rows_with_ids
from adlens.session import run_folder

LEAST_TIE = 0.1
# Gains below this are rounding errors of sums of ties.
LEAST_GAIN = 1e-10
# More than any number of an id: 2^33 rows in each of up to 2^15 partitions.
NUMBERS = 2 ** 48


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered_ties(log: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """(id, no, seen): every id with its number and its rows; and (a, b, tie) for numbers a < b whose ids share a row.

    A tie is the rows with both ids divided by the rows with at least one. Numbers follow the order of the ids.
    """
    sets = _stored(rows_with_ids(log).groupBy(F.array_sort("ids").alias("ids")).agg(F.count(F.lit(1)).alias("n"))
                   .withColumn("set", F.monotonically_increasing_id()), f"{work}/sets")
    each = sets.select("set", "n", F.explode("ids").alias("id"))
    ids = _stored(each.groupBy("id").agg(F.sum("n").alias("seen")).orderBy("id")
                  .select("id", F.monotonically_increasing_id().alias("no"), "seen"), f"{work}/ids")
    pairs = (each.join(ids.hint("merge"), "id").groupBy("set", "n").agg(F.array_sort(F.collect_list(F.struct("no", "seen"))).alias("ids"))
             .select(F.posexplode("ids").alias("at", "a"), "ids", "n")
             .select("a", F.explode(F.expr("slice(ids, at + 2, size(ids))")).alias("b"), "n")
             .groupBy("a", "b").agg(F.sum("n").alias("both")))
    return ids, pairs.select(F.col("a.no").alias("a"), F.col("b.no").alias("b"),
                             (F.col("both") / (F.col("a.seen") + F.col("b.seen") - F.col("both"))).alias("tie"))


def _steps(near: DataFrame, persons: DataFrame, least_tie: float) -> DataFrame:
    """(rank, id, person, other): steps that raise the score. Without ``id`` two persons merge; without ``other`` the id leaves."""
    within = F.lit(least_tie)
    own = near.where("person = other").select("id", F.col("tie").alias("own"))
    stay = F.coalesce("own", F.lit(0.0)) - within * (F.col("size") - 1)
    merges = (near.where("person < other").groupBy("person", "size", "other", "other_size").agg(F.sum("tie").alias("tie"))
              .withColumn("pairs", F.col("size") * F.col("other_size"))
              .select(F.lit(None).cast("long").alias("id"), "person", "other", (F.col("tie") - within * F.col("pairs")).alias("gain"), "pairs"))
    moves = (near.where("person != other and size > 1").join(own.hint("merge"), "id", "left")
             .select("id", "person", "other", (F.col("tie") - within * F.col("other_size") - stay).alias("gain"),
                     (F.col("size") - 1 + F.col("other_size")).alias("pairs")))
    leaves = (persons.where("size > 1").join(own.hint("merge"), "id", "left")
              .select("id", "person", F.lit(None).cast("long").alias("other"), (-stay).alias("gain"), (F.col("size") - 1).alias("pairs")))
    # Ranked by gain per pair: by gain alone, a large person would draw single ids one after another.
    return (merges.unionByName(moves).unionByName(leaves).where(F.col("gain") > LEAST_GAIN)
            .select((F.col("gain") / F.col("pairs")).alias("rank"), "id", "person", "other"))


def _grouped(ties: DataFrame, persons: DataFrame, least_tie: float, work: str) -> DataFrame:
    """``persons`` (id, person) after all rounds."""
    both_ways = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b"), "tie"))
    round_no = 0
    while True:
        round_no += 1
        here = f"{work}/round={round_no}"
        sized = persons.join(persons.groupBy("person").agg(F.count(F.lit(1)).alias("size")).hint("merge"), "person").select("id", "person", "size")
        near = (both_ways.join(sized.toDF("b", "other", "other_size").hint("merge"), "b").groupBy("a", "other", "other_size").agg(F.sum("tie").alias("tie"))
                .withColumnRenamed("a", "id").join(sized.hint("merge"), "id"))
        steps = _steps(_stored(near, f"{here}/near"), sized, least_tie)
        touched = steps.select(F.explode(F.array_compact(F.array("person", "other"))).alias("touched"), F.struct("*").alias("step"))
        taken = (touched.groupBy("touched").agg(F.max("step").alias("step")).groupBy("step").count()
                 .where(F.col("count") == F.when(F.col("step.other").isNull(), 1).otherwise(2)).select("step.*"))
        taken = _stored(taken, f"{here}/taken")
        if taken.isEmpty():
            return persons
        merged = taken.where("id is null").select(F.col("other").alias("person"), F.col("person").alias("into"))
        # An id that leaves gets a label that no person has had: the round and the id.
        moved = taken.where("id is not null").select("id", F.coalesce("other", F.lit(round_no * NUMBERS) + F.col("id")).alias("to"))
        persons = _stored(persons.join(merged, "person", "left").join(moved, "id", "left")
                          .select("id", F.coalesce("to", "into", "person").alias("person")), f"{here}/persons")


def split_persons(log: DataFrame, components: DataFrame, least_tie: float = LEAST_TIE) -> DataFrame:
    """(id, component, person) for every id of ``components`` (id, component); ``person`` is the smallest id of its person.

    Within a person a chain of ties above ``least_tie`` joins all ids, and neither moving an id nor merging
    two persons would raise the score. An id without such a tie is a person of its own.
    """
    work = run_folder(log.sparkSession, "persons")
    ids, all_ties = _numbered_ties(log, work)
    all_ties = _stored(all_ties, f"{work}/all")
    close = all_ties.where(F.col("tie") > least_tie)
    tied = close.select("a").unionByName(close.select(F.col("b").alias("a"))).distinct()
    # Only ids with a close tie can share a person, but among them the weak ties count too.
    ties = _stored(all_ties.join(tied, "a", "left_semi").join(tied.toDF("b"), "b", "left_semi").select("a", "b", "tie"), f"{work}/ties")
    # Ids with a tie of 1 are always seen together, so they start as one person.
    always = ties.where("tie = 1").groupBy(F.col("b").alias("a")).agg(F.min("a").alias("first"))
    persons = tied.join(always, "a", "left").select(F.col("a").alias("id"), F.coalesce("first", "a").alias("person"))
    pass_no = 0
    while True:
        pass_no += 1
        persons = _grouped(ties, persons, least_tie, f"{work}/pass={pass_no}")
        links = (ties.where(F.col("tie") > least_tie).join(persons.toDF("a", "person"), "a").join(persons.toDF("b", "person"), ["b", "person"])
                 .select(F.col("a").alias("src"), F.col("b").alias("dst")))
        chained = connected_components(links, persons).withColumnRenamed("component", "chain")
        # An id that moved away may have been the only link between the others: they part, which never lowers the score.
        parted = chained.join(persons, "id").groupBy("person").agg((F.min("chain") != F.max("chain")).alias("parted")).where("parted")
        if parted.isEmpty():
            named = (chained.withColumnRenamed("id", "no").where("no != chain").join(ids.hint("merge"), "no")
                     .join(ids.select(F.col("no").alias("chain"), F.col("id").alias("person")).hint("merge"), "chain").select("id", "person"))
            return components.join(named.hint("merge"), "id", "left").select("id", "component", F.coalesce("person", "id").alias("person"))
        persons = chained.select("id", F.col("chain").alias("person"))
