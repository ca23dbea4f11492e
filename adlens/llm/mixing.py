"""Mixing sources to target weights by Sainte-Laguë apportionment, in DataFrame operations only.

The mix has several shards of equally many words. The words of the first k shards go
to the sources with the highest quotients target / (2i + 1), so each shard has whole
quotas that keep to the targets, however small a source is beside the others. The
documents of each source, laid end to end in a seeded order, then fill its quotas; a
source whose target exceeds its size goes through its documents a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlens.llm import tables

WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
SHARDS = 16
SEED = 11
# Documents are ordered within this many hash buckets per source, so no task holds a whole source.
BUCKETS = 1 << 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources take the weights 3, 1, 2, 3, ... in code-point order, null last, and share
    1.5 times all words by weight. No target exceeds twice its source's size; what a
    source cannot take is shared among the others by weight.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    cap, weight = F.col("source_size") * MAX_REPEATS, F.col("weight")
    poorest = Window.orderBy(cap / weight, F.col("source").asc_nulls_last())
    earlier, rest = poorest.rowsBetween(Window.unboundedPreceding, -1), poorest.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy(F.lit(0))
    weights = F.array(*map(F.lit, WEIGHTS))
    # With the sources of least room per weight filled first, words per weight for the rest
    # peak where the first source has room left.
    level = (F.sum("source_size").over(everyone) * MIX_SHARE - F.coalesce(F.sum(cap).over(earlier), F.lit(0))) \
        / F.sum(weight).over(rest)
    return (sizes.withColumn("weight", F.get(weights, F.pmod(F.row_number().over(every) - 1, F.lit(len(WEIGHTS)))))
            .withColumn("level", level).withColumn("level", F.max("level").over(everyone))
            .select("source", "source_size", F.least(cap.cast("double"), weight * F.col("level")).alias("target")))


def word_quotas(targets: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``targets`` with ``filled``: the source's words in the first 1, 2, ... shards."""
    everyone = Window.partitionBy(F.lit(0))
    words = F.sum("target").over(everyone)
    by_shard = Window.partitionBy("shard")
    votes = (targets.withColumn("words", words).withColumn("sources", F.count(F.lit(1)).over(everyone))
             .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
             .withColumn("seats", F.round(F.col("words") * F.col("shard") / shards).cast("long")))
    # Quotients no smaller than half of 1/d number floor(target * d + 1/2). These two choices of
    # d give too few seats and too many, so only the few quotients between them are ranked.
    count = lambda d: F.coalesce(F.floor(F.col("target") * d / F.col("words") + 0.5), F.lit(0)).cast("long")
    votes = (votes.withColumn("sure", F.greatest(F.lit(0).cast("long"), count(F.col("seats") - F.col("sources") / 2)))
             .withColumn("most", count(F.col("seats") + F.col("sources") / 2 + 1))
             .withColumn("open", F.col("seats") - F.sum("sure").over(by_shard)))
    best = Window.partitionBy("shard").orderBy(F.desc("quotient"), F.col("source").asc_nulls_last(), "i")
    won = (votes.where("most > sure").withColumn("i", F.explode(F.expr("sequence(sure, most - 1)")))
           .withColumn("quotient", F.col("target") / (2 * F.col("i") + 1)).where("quotient > 0")
           .withColumn("place", F.row_number().over(best)).where("place <= open")
           .select("source", "source_size", "target", "shard", F.lit(1).cast("long").alias("seats")))
    sure = votes.select("source", "source_size", "target", "shard", F.col("sure").alias("seats"))
    return (sure.unionByName(won).groupBy("source", "source_size", "target", "shard").agg(F.sum("seats").alias("n"))
            .groupBy("source", "source_size", "target")
            .agg(F.transform(F.sort_array(F.collect_list(F.struct("shard", "n"))), lambda x: x["n"]).alias("filled")))


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, source, size) rows with source_size, target, ``parts`` and ``taken``.

    ``parts`` lists what the mix takes of the document: shard, pass, first word and number
    of words. ``taken`` is their sum, at most twice the size. Null is a source of its own.
    Documents without words give nothing. Rows equal in all columns may swap results.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    docs = docs.withColumn("bucket", F.pmod(order, F.lit(BUCKETS)).cast("int"))
    buckets = docs.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = word_quotas(source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size"))))
    starts = (buckets.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
              .withColumnsRenamed({"source": "s", "bucket": "b"}))
    plan = plan.withColumnRenamed("source", "p")
    earlier = Window.partitionBy("source", "bucket").orderBy(order, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (docs.withColumn("within", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
              .join(plan, F.col("source").eqNullSafe(F.col("p")))
              .withColumn("at", F.col("before") + F.col("within")))
    parts = F.expr(f"""filter(flatten(transform(sequence(0, {MAX_REPEATS - 1}), p -> transform(filled, (upto, k) -> named_struct(
        'shard', k,
        'pass', p,
        'first_word', greatest(coalesce(get(filled, k - 1), 0L) - p * source_size - at, 0L),
        'words', least(upto - p * source_size, at + size) - greatest(coalesce(get(filled, k - 1), 0L) - p * source_size, at))))),
        part -> part.words > 0)""")
    # Equals the sum over ``parts``, which need not be made where only this is used.
    in_pass = lambda p: F.least(F.greatest(F.element_at("filled", -1) - p * F.col("source_size") - F.col("at"), F.lit(0)), F.col("size"))
    return (placed.withColumn("parts", parts).withColumn("taken", sum(map(in_pass, range(MAX_REPEATS)), F.lit(0).cast("long")))
            .select("doc_id", "source", "size", "source_size", "target", "parts", "taken"))


def _sized(docs: DataFrame) -> DataFrame:
    """Word counts are written once; ordering, quotas and results all read them."""
    return tables.stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")


def mixed_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their columns unchanged.

    A document of which the mix takes a part is kept whole or left out by a seeded draw
    with that part as its chance, so sources keep to their targets on average.
    """
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    names = [tables.free_name(docs, x) for x in ("mix_id", "times")]
    times = (mix(_sized(docs), seed).withColumn("times", F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + draw).cast("int"))
             .groupBy("doc_id").agg(F.max("times").alias(names[1])).where(F.col(names[1]) > 0)
             .withColumnRenamed("doc_id", names[0]))
    return (docs.join(times, docs["doc_id"].eqNullSafe(times[names[0]]))
            .withColumn(names[1], F.explode(F.sequence(F.lit(1), F.col(names[1])))).select(*[docs[c] for c in docs.columns]))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix(_sized(tables.read(spark, tables_dir, "documents"))).select(
        "doc_id", "size", "source_size", "target", "taken")
