"""Identity resolution: device ids seen on the same log row belong to one person.

Each row links its first id to each of its ids (a star per row rather than a
clique, so a row with k ids adds k links, not k^2). Persons are the connected
components of those links, labelled by their smallest id in code-point order.
Ids are compared as full prefixed strings, so two ids whose 32-bit hashes
collide remain different persons.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import tags as R
from adlens.functions.hashing import java_string_hash
from adlens.functions.ids import all_user_ids
from adlens.operators.components import DEFAULT_MAX_ROUNDS, connected_components
from adlens.operators.kpi import request_day
from adlens.operators.merges import label_periods, labels_at, merge_forest
from adlens.operators.profiles import tag_strings
from adlens.operators.tagging import tag_emissions, tag_rules, unit_tags
from adlens.session import run_folder
from adlens.sources.versions import finished


def rows_with_ids(log: DataFrame, *keep: str) -> DataFrame:
    """Rows that carry at least one id, with ``ids`` in priority order."""
    return (log.select(*keep, all_user_ids().alias("ids")).where(F.size("ids") > 0))


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct links (src, dst): each row's first id to each of its ids, itself included."""
    r = rows_with_ids(log)
    return r.select(F.get("ids", 0).alias("src"), F.explode("ids").alias("dst")).distinct()


def identity_components(log: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """(id, component) for every id of the log."""
    return connected_components(identity_edges(log), max_rounds=max_rounds)


def unified_profiles(log: DataFrame, app_dict: DataFrame, stopwords: DataFrame,
                     labels: DataFrame | None = None) -> DataFrame:
    """(component, tag, weight): one profile per resolved person.

    Each row's tags (all rules except business areas) count once, towards the
    component of its first id; every id of a component is added as a tag of
    weight 0. Tags are summed per first id before the labels are joined, so the
    join sees one row per (id, tag) instead of one per emission.
    """
    if labels is None:
        labels = identity_components(log)
    rules = tuple(r for r in R.ALL_RULES if r != R.AREAS)
    keyed = log.withColumn("_first", F.get(all_user_ids(), 0)).where(F.col("_first").isNotNull())
    per_first = (tag_emissions(keyed, ["_first"], rules, app_dict=app_dict, stopwords=stopwords)
                 .groupBy("_first", "tag").agg(F.count(F.lit(1)).alias("weight")))
    tagged = (per_first.join(labels, per_first["_first"] == labels["id"])
              .select("component", "tag", "weight"))
    ids = labels.select("component", F.col("id").alias("tag"), F.lit(0).cast("bigint").alias("weight"))
    return (tagged.unionByName(ids).groupBy("component", "tag")
            .agg(F.sum("weight").cast("bigint").alias("weight")))


def numeric_keys(labels: DataFrame) -> DataFrame:
    """(component, numeric_id): the smallest 32-bit string hash among a component's ids."""
    return labels.groupBy("component").agg(F.min(java_string_hash(F.col("id"))).alias("numeric_id"))


def keyed_tag_strings(unified: DataFrame, labels: DataFrame) -> DataFrame:
    """(numeric_id, tags): unified profiles per numeric key, as text 'tag,weight,...' sorted by tag."""
    keyed = (unified.join(numeric_keys(labels), "component").groupBy("numeric_id", "tag").agg(F.sum("weight").alias("weight")))
    return tag_strings(keyed, "numeric_id")


def person_history(history: DataFrame, labels: DataFrame) -> DataFrame:
    """(component, day, tag, weight): stored daily profiles summed per person; an unknown user is a person."""
    weights = (history.select("user_key", "day", F.explode("tags").alias("t")).where("t.tag is not null")
               .groupBy("user_key", "day", "t.tag").agg(F.sum(F.coalesce("t.weight", F.lit(0))).alias("weight")))
    return (weights.join(labels.withColumnRenamed("id", "user_key"), "user_key", "left")
            .groupBy(F.coalesce("component", "user_key").alias("component"), "day", "tag").agg(F.sum("weight").alias("weight")))


def size_histogram(labels: DataFrame) -> DataFrame:
    """(size, components): how many components have each number of ids."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("components"))


def hot_ids(log: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` ids carried by most rows, with their row count and distinct partner ids.

    Rows are first counted per distinct list of ids. That table is written once and
    answers both questions; partners are only worked out for the ``n`` hot ids.
    """
    path = run_folder(log.sparkSession, "id_lists")
    rows_with_ids(log).groupBy("ids").agg(F.count(F.lit(1)).alias("rows")).write.parquet(path)
    carrying = log.sparkSession.read.parquet(path).select("ids", "rows", F.explode("ids").alias("id"))
    top = (carrying.groupBy("id").agg(F.sum("rows").alias("rows"))
           .orderBy(F.col("rows").desc(), F.col("id").asc()).limit(n))
    hot = carrying.select("ids", "id").join(F.broadcast(top.select("id")), "id")  # n rows
    partners = (hot.select("id", F.explode("ids").alias("partner"))
                .where(F.col("partner") != F.col("id")).distinct()
                .groupBy("id").agg(F.count(F.lit(1)).alias("partners")))
    return (top.join(partners, "id", "left")
            .select("id", "rows", F.coalesce(F.col("partners"), F.lit(0)).cast("bigint").alias("partners")))


def request_batch(requestdate: str = "requestdate"):
    """The day batch of a row: the first 10 characters of its request time, or null
    (the final batch) when the text is shorter than that."""
    c = F.col(requestdate)
    return F.when(F.length(c) >= 10, F.substring(c, 1, 10))


_LINKS = "src string, dst string, batch string"
_MERGES = "id string, first string, parent string, since string, component string, step int"


def batch_order(batch: str = "batch"):
    """Text that sorts like the batches do: ascending labels, then the batch without a label."""
    return F.coalesce(F.concat(F.lit("0"), batch), F.lit("1"))


def stored_merges(spark: SparkSession, state_root: str) -> DataFrame:
    """The newest stored row of every id; ``merges.labels_at`` tells from them the labels after any batch."""
    steps = finished(spark, f"{state_root}/merges")
    if not steps:
        return spark.createDataFrame([], _MERGES).drop("step")
    rows = spark.read.schema(_MERGES).parquet(*steps)
    newest = F.max_by(F.struct("first", "parent", "since", "component"), "step").alias("row")
    return rows.groupBy("id").agg(newest).select("id", "row.*")


def incremental_components(log: DataFrame, state_root: str, batches_at_once: int = 31,
                           max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Maintain id components batch by batch, so that the labels after each batch are stored.

    Batches are the day labels of :func:`request_batch` in ascending text order,
    with the rows of short request times last. The log is read once, for its distinct links
    per batch; links of earlier runs are known from ``state_root/links`` and left out, so a
    run takes up new batches and late rows of stored ones alike.

    What is kept per id is when it joined a component with a smaller id (see :mod:`adlens.operators.merges`), which
    gives the labels after every batch without a copy of them per batch. Up to ``batches_at_once`` new batches are
    solved together, with the stored rows of only those components that their links reach. Rows that changed are stored
    under ``state_root/merges``, then the links; a run that stopped in between does those batches again, which changes nothing
    that is right already. Returns (id, component, first_batch) after the final batch.
    """
    spark = log.sparkSession
    links = (rows_with_ids(log, request_batch().alias("batch"))
             .select(F.get("ids", 0).alias("src"), F.explode("ids").alias("dst"), "batch").distinct())
    known = finished(spark, f"{state_root}/links")
    if known:
        seen = spark.read.schema(_LINKS).parquet(*known).select(F.col("src").alias("s"), F.col("dst").alias("d"), F.col("batch").alias("b"))
        links = links.join(seen, (F.col("src") == F.col("s")) & (F.col("dst") == F.col("d"))
                           & F.col("batch").eqNullSafe(F.col("b")), "left_anti")
    path = run_folder(spark, "new_links")
    links.withColumn("at", batch_order()).write.parquet(path)
    links = spark.read.schema(f"{_LINKS}, at string").parquet(path)
    batches = sorted(r[0] for r in links.select("at").distinct().collect())

    for start in range(0, len(batches), batches_at_once):
        last = batches[min(start + batches_at_once, len(batches)) - 1]
        own = links.where(F.col("at").between(batches[start], last))
        step = len(finished(spark, f"{state_root}/merges"))
        state = stored_merges(spark, state_root)
        ids = own.select(F.col("src").alias("id")).unionByName(own.select(F.col("dst").alias("id"))).distinct()
        affected = state.join(state.join(ids, "id", "left_semi").select("component").distinct(), "component", "left_semi")
        before = affected.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.col("first").alias("at")).unionByName(
            affected.where("parent is not null").select(F.col("id").alias("src"), F.col("parent").alias("dst"), F.col("since").alias("at")))
        forest = merge_forest(own.select("src", "dst", "at").unionByName(before), max_rounds)
        rows = forest.join(labels_at(forest), "id").select(*state.columns)
        name = f"{step:06d}-{uuid.uuid4().hex[:8]}"
        rows.subtract(affected.select(*state.columns)).withColumn("step", F.lit(step)).write.parquet(f"{state_root}/merges/{name}")
        own.drop("at").write.parquet(f"{state_root}/links/{name}")
    first = F.when(F.col("first") != "1", F.substring("first", 2, 1 << 30))
    return stored_merges(spark, state_root).select("id", "component", first.alias("first_batch"))


def person_key_history(log: DataFrame) -> DataFrame:
    """(person_key, current_key, valid_from, valid_to): which person each key stood for, from day to day.

    The persons of a day are the components of all rows up to that day. A key goes out of use when its person
    turns out to be one with a smaller id; from that day on it leads to that person's key. Rows without a valid day are left out.
    """
    links = (rows_with_ids(log, request_day().alias("at")).where("at is not null")
             .select(F.get("ids", 0).alias("src"), F.explode("ids").alias("dst"), "at"))
    return label_periods(merge_forest(links)).select(
        F.col("label").alias("person_key"), F.col("current").alias("current_key"), "valid_from", "valid_to")


def identity_vertices(log: DataFrame, app_dict: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(id, tags): one row per id per log row; only the row's first id carries the
    row's tags (all rules except business areas), so each row's tags count once."""
    rules = tuple(r for r in R.ALL_RULES if r != R.AREAS)
    log, columns = tag_rules(log, rules, app_dict, stopwords)
    tagged = (log.select(all_user_ids().alias("ids"), unit_tags(log, columns).alias("row_tags"))
              .select("row_tags", F.posexplode("ids").alias("pos", "id")))
    empty = F.array().cast("array<struct<tag:string,weight:int>>")
    return tagged.select("id", F.when(F.col("pos") == 0, F.col("row_tags")).otherwise(empty).alias("tags"))
