"""Near-duplicate documents: an exact Jaccard join of word-shingle sets with a prefix tree.

Two documents link when their sets of five-word shingles overlap in at least 75 % of
their union. The steps:

1. Shingles get one global order: those in many documents last, else by hash. How often
   shingles occur is counted over the whole corpus in a table of fixed size.
2. Linked sets must share a shingle among the first quarter of each set, so only that
   part is shuffled, and shingles that a single set holds drop out at once.
3. Every set is first compared with a few leaders it shares many of those shingles with.
   This joins large groups of near copies with a few comparisons per set. A set that may
   yet link into another component then asks that component as a whole; the smaller
   component asks the larger one, so no pairs are listed within a group.
4. Comparisons run a query set against a prefix tree of other sets in that order.
   Sets that begin alike share the work on their common part, and a branch ends when
   even a full match of what remains could not reach the threshold.

Sets are compared as 60-bit hashes of their shingles. Equal sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import tables, texts
from adlens.operators.components import connected_components

# The counting table: this many counters, whatever the size of the corpus.
SKETCH_BITS = 22
BLOCKS = 64
# A prefix tree holds sets of about this many shingles in all, and this many queries walk it in one task.
PART_SHINGLES = 1 << 20
PART_QUERIES = 256
# For each shared shingle, up to this many of the sets that hold it are leaders: the first
# ones in as many different orders. A set is compared with a leader at once if it meets
# it in over 1/LEADER_SHARE of its shingles; all other pairs are considered afterwards.
LEADERS = 8
LEADER_SHARE = 8
LEADER_ROUNDS = 2


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SKETCH_BITS, np.uint32)
    for batch in batches:
        held: list[np.ndarray] = []
        for shingles in texts.shingle_sets(batch.column(0)):
            held.append(shingles)
            if len(held) == 1000:
                counts += _bucket_counts(held)
                held = []
        counts += _bucket_counts(held)
    # One byte a counter: 255 in a single task already marks a shingle as frequent.
    for k, block in enumerate(np.split(np.minimum(counts, 255).astype(np.uint8), BLOCKS)):
        yield pa.RecordBatch.from_pydict({"block": pa.array([k], pa.int32()), "counts": [block.tobytes()]})


def _bucket_counts(held: list[np.ndarray]) -> np.ndarray:
    if not held:
        return np.uint32(0)
    return np.bincount((np.concatenate(held) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64),
                       minlength=1 << SKETCH_BITS).astype(np.uint32)


def _block_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each counter, 0 or how far it stands out from what chance puts into one, in doublings; at most 7.

    Counters differ by chance by about the root of their usual value, so a shingle shows
    once it is in a few times that many documents.
    """
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[k] = total.get(k, 0) + np.frombuffer(counts.as_buffer(), np.uint8).astype(np.uint64)
    for k, counts in total.items():
        usual = np.median(counts)
        levels = np.log2(1 + np.maximum(counts - usual, 0) / (3 * np.sqrt(usual) + 2))
        yield pa.RecordBatch.from_pydict({"block": pa.array([k], pa.int32()), "levels": [np.minimum(levels, 7).astype(np.uint8).tobytes()]})


def frequency_levels(docs: DataFrame, text: str) -> np.ndarray:
    """The level of every counter, one byte each; shingles of a higher level are in more documents."""
    rows = (docs.select(text).mapInArrow(_count_shingles, "block int, counts binary").repartition(BLOCKS, "block")
            .mapInArrow(_block_levels, "block int, levels binary").collect())
    levels = np.zeros((BLOCKS, (1 << SKETCH_BITS) // BLOCKS), np.uint8)
    for row in rows:
        levels[row["block"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def _ordered(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The set in the global order: frequency level, then hash."""
    level = levels[(shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)].astype(np.uint64)
    return np.sort((level << np.uint64(60)) | (shingles >> np.uint64(4))).astype(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    return int(texts.mixed(texts.mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0] >> np.uint64(1))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def shingle_summary(docs: DataFrame, doc_id: str, text: str, levels) -> DataFrame:
    """(doc_id, n, set_id, prefix): set size, an id shared by equal sets, and the set's leading part."""

    def summary(column: pa.Array) -> pa.Array:
        sizes, ids, leading = [], [], []
        for shingles in texts.shingle_sets(column):
            n = len(shingles)
            sizes.append(n)
            ids.append(_set_id(shingles))
            leading.append(_ordered(shingles, levels.value)[:n - (3 * n + 3) // 4 + 1] if n else np.zeros(0, np.int64))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), _lists(leading)],
                                          ["n", "set_id", "prefix"])

    made = F.arrow_udf(summary, "n long, set_id long, prefix array<long>").asNondeterministic()
    return (docs.select(F.col(doc_id).alias("doc_id"), made(F.col(text)).alias("s"))
            .select("doc_id", "s.n", F.when(F.col("s.n") > 0, F.col("s.set_id")).alias("set_id"), "s.prefix"))


def matches(query: np.ndarray, members: list[np.ndarray]) -> list[int]:
    """Indices of the members whose Jaccard similarity with ``query`` is at least 0.75.

    The members are sorted, which is the order of a depth-first search of their prefix
    tree: each starts where it leaves the path of the one before. ``overlap[j]`` is the number
    of shared shingles after the first j of the current path.
    """
    found, size, longest = [], len(query), max(map(len, members), default=0)
    overlap = np.zeros(longest + 1, np.int64)
    before, alive = np.zeros(0, np.int64), longest
    for k, own in enumerate(members):
        shared = min(len(before), len(own))
        differs = np.flatnonzero(before[:shared] != own[:shared])
        start = int(differs[0]) if len(differs) else shared
        before = own
        if start > alive:  # still inside the branch that was given up
            continue
        rest = own[start:]
        at = np.searchsorted(query, rest)
        hit = query[np.minimum(at, size - 1)] == rest
        got = overlap[start] + np.cumsum(hit)
        overlap[start + 1:len(own) + 1] = got
        left = size - at - hit  # of the query, beyond this shingle
        depth = np.arange(start + 1, len(own) + 1)
        hopeless = np.flatnonzero(7 * (got + left) < 3 * (size + depth + left))
        alive = start + int(hopeless[0]) if len(hopeless) else longest
        both = int(overlap[len(own)])
        if not len(hopeless) and 100 * both >= 75 * (size + len(own) - both):
            found.append(k)
    return found


def _compare(group: pa.Table) -> pa.Table:
    sets = [np.asarray(x.values) for x in group["shingles"].combine_chunks()]
    ids, asks = np.asarray(group["set_id"]), np.asarray(group["asks"])
    rest = np.flatnonzero(~asks)
    rest = rest[sorted(range(len(rest)), key=lambda k: sets[rest[k]].astype(">i8").tobytes())]
    members, src, dst = [sets[k] for k in rest], [], []
    for k in np.flatnonzero(asks):
        found = matches(sets[k], members)
        src += [ids[k]] * len(found)
        dst += ids[rest[found]].tolist() if found else []
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def ordered_sets(docs: DataFrame, text: str, levels) -> DataFrame:
    """(set_id, wanted, shingles): the whole set of every text in the global order."""

    def ordered(column: pa.Array) -> pa.Array:
        sets = list(texts.shingle_sets(column))
        return pa.StructArray.from_arrays([pa.array(map(_set_id, sets), pa.int64()), _lists([_ordered(x, levels.value) for x in sets])],
                                          ["set_id", "shingles"])

    made = F.arrow_udf(ordered, "set_id long, shingles array<long>").asNondeterministic()
    return docs.select("wanted", made(F.col(text)).alias("s")).select("s.set_id", "wanted", "s.shingles")


def verified(queries: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (src, dst) between the queries (tree, set_id) and the members (tree, set_id, n) of the same tree."""
    share = lambda by: F.pmod(F.xxhash64("set_id"), by).cast("int")
    parts = (members.groupBy("tree").agg(F.ceil(F.sum("n") / PART_SHINGLES).cast("int").alias("parts"))
             .join(queries.groupBy("tree").agg(F.ceil(F.count(F.lit(1)) / PART_QUERIES).cast("int").alias("turns")), "tree"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = (members.join(parts, "tree").select("tree", share(F.col("parts")).alias("part"), every("turns").alias("turn"), "set_id", F.lit(False).alias("asks"))
            .unionByName(queries.join(parts, "tree").select("tree", every("parts").alias("part"), share(F.col("turns")).alias("turn"), "set_id", F.lit(True).alias("asks"))))
    # Few rows are sent to the sets, which then move once, to their trees.
    rows = tables.sent_if_few(tables.stored(rows, "tree_rows"))
    return sets.join(rows, "set_id").groupBy("tree", "part", "turn").applyInArrow(_compare, "src long, dst long")


def _enough(shared: Column) -> Column:
    """Whether a set of ``n`` shingles can link with one of ``least`` to ``most``, if their leading parts share so many.

    Linked sets of n and m shingles share at least 3/7 (n + m). Beyond the leading part that ends
    first in the global order they share at most 3/4 of that set, so the rest lies in both leading
    parts. As a function of m this bound is lowest at one of the ends.
    """
    bound = lambda m: 12 * (F.col("n") + m) - 21 * F.greatest(F.col("n").cast("double"), m)
    fewest, most = F.greatest(F.col("least"), 0.75 * F.col("n")), F.least(F.col("most"), 4 * F.col("n") / 3)
    return 28 * shared > F.least(bound(fewest), bound(most))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id): each document's set size and near-duplicate class.

    ``component_id`` is the smallest id reachable by links, the document's own included.
    Letters A-Z count as lower case. A text of under five words has its whole word
    sequence as its only shingle; one without words, or null, has an empty set and links
    with nothing. Every row is returned, repeated ones too; rows with a null id link
    others but cannot name a class.
    """
    spark = docs.sparkSession
    levels = spark.sparkContext.broadcast(frequency_levels(docs, text))
    summary = tables.stored(shingle_summary(docs, doc_id, text, levels), "shingle_summary")

    entries = summary.select("set_id", "n", F.posexplode("prefix").alias("at", "shingle")).select("shingle", "set_id", "n", "at").repartition("shingle")
    # The always-true tests keep all columns in use, and an inner join stays above the shuffle (a
    # semi join would be moved below it), so Spark shuffles the entries once for both of its sides.
    several = (entries.groupBy("shingle").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"), F.max("n").alias("most"), F.max("at").alias("last"))
               .where("a < b and most > 0 and last >= 0").select("shingle"))
    shared = tables.stored(entries.join(several, "shingle").distinct(), "shared_shingles")
    ids = shared.select("set_id").distinct()

    def links_among(queries: DataFrame, members: DataFrame) -> DataFrame:
        queries, members = tables.stored(queries, "tree_queries"), tables.stored(members, "tree_members")
        wanted = queries.select("set_id").unionByName(members.select("set_id")).distinct()
        chosen = tables.stored(summary.join(wanted, "set_id", "left_semi").groupBy("set_id")
                               .agg(F.min("doc_id").alias("doc_id")), "chosen_documents")
        found = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
                 .join(tables.sent_if_few(chosen.withColumnRenamed("set_id", "wanted")), "doc_id"))
        # Another text may stand under the same id.
        sets = ordered_sets(found, "text", levels).where("set_id = wanted").drop("wanted")
        # Texts that stand only under null ids are found by their sets.
        unnamed = docs.where(F.col(doc_id).isNull()).select(F.col(text).alias("text"), F.lit(None).cast("long").alias("wanted"))
        sets = sets.unionByName(ordered_sets(unnamed, "text", levels).drop("wanted")
                                .join(tables.sent_if_few(chosen.where("doc_id is null").select("set_id")), "set_id", "left_semi")
                                .dropDuplicates(["set_id"]))
        return tables.stored(verified(queries, members, sets), "set_links")

    # Each round has leaders of its own and takes only the shingles that components still share.
    links, current = None, shared
    for seed in range(LEADER_ROUNDS):
        masks = [int(x) for x in np.random.default_rng(seed).integers(1 << 62, size=LEADERS)]
        firsts = [F.min(F.col("set_id").bitwiseXOR(F.lit(x))).bitwiseXOR(F.lit(x)) for x in masks]
        leaders = current.groupBy("shingle").agg(F.array_distinct(F.array(*firsts)).alias("leaders"))
        led = (current.join(leaders, "shingle").select("set_id", "n", F.explode("leaders").alias("tree"))
               .where("set_id <> tree").groupBy("set_id", "n", "tree").count()
               .where(F.col("count") * LEADER_SHARE > F.col("n")).drop("count"))
        found = links_among(led.select("tree", F.col("tree").alias("set_id")).distinct(), led)
        links = found if links is None else links.unionByName(found)
        joined = connected_components(links, ids, vertex="set_id").withColumnRenamed("id", "set_id")
        within = shared.join(joined, "set_id")
        mixed = within.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
        current = tables.stored(within.join(mixed.select("shingle"), "shingle", "left_semi"), "shingles_across")

    placed = tables.stored(joined.join(summary.where("n > 0").select("set_id", "n").distinct(), "set_id"), "placed_sets")
    apart = (current.join(placed.groupBy("component").agg(F.count(F.lit(1)).alias("sets")), "component")
             .join(current.groupBy("set_id").agg(F.count(F.lit(1)).alias("open")), "set_id"))
    # Say a set of n shingles links with one of m, and their first common shingle in the global order is the
    # one at place ``at`` of the first set. All that they share lies from there on, so 3/7 (n + m) <= n - at:
    # m is at most the reach (4 n - 7 at) / 3. The same holds the other way round, so the smaller set has that
    # shingle in its first seventh, and only components with such a set are asked. A frequent passage stands
    # that early only in sets that hold little else, and those are in one component by now. If both sets have
    # the shingle that early, the smaller component asks.
    apart = apart.withColumn("reach", F.expr("(4 * n - 7 * at) / 3")).withColumn("early", F.expr("7 * at <= n"))
    held_by = (apart.groupBy("shingle", F.col("component").alias("tree"), F.col("sets").alias("larger"))
               .agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max("open").alias("most_open"),
                    F.max("reach").alias("most_reach"), F.bool_or("early").alias("asked")))
    near = F.expr("component <> tree and least <= reach and n <= most_reach and "
                  "(not early or sets < larger or sets = larger and component < tree)")
    able = tables.stored(apart.join(held_by.where("asked"), "shingle").where(near & _enough(F.least("open", "most_open")))
                         .select("set_id", "tree").distinct(), "able_sets")
    # Their leading parts must share enough shingles in all, see ``_enough``.
    asking = tables.stored(
        able.join(apart.select("set_id", "shingle", "n"), "set_id").join(held_by.select("shingle", "tree", "least", "most"), ["shingle", "tree"])
        .groupBy("tree", "set_id", "n").agg(F.count(F.lit(1)).alias("both"), F.min("least").alias("least"), F.max("most").alias("most"))
        .where(_enough(F.col("both"))).select("tree", "set_id"), "asking_sets")
    asked = (placed.withColumnRenamed("component", "tree").join(asking.select("tree").distinct(), "tree", "left_semi")
             .select("tree", "set_id", "n"))
    more = links_among(asking, asked)

    final = connected_components(links.unionByName(more), ids, vertex="set_id").withColumnRenamed("id", "set_id")
    classes = (summary.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
               .join(final, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    named = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    return (summary.join(classes.join(named, "component").select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the near duplicates: the document with the smallest id of each class stays.

    Rows that share an id are one document. Rows with a null id stay.
    """
    gone = tables.free_name(docs, "gone")
    extra = tables.stored(near_duplicates(docs, doc_id, text).where("doc_id <> component_id")
                          .select(F.col("doc_id").alias(gone)), "near_duplicates")
    return docs.join(tables.sent_if_few(extra), docs[doc_id] == extra[gone], "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"))
