"""Hard negatives: for an anchor and each of its positives, the best rows of other labels in a band of scores.

The band of a positive reaches from 30 % to 90 % of its score, so the bands of one anchor
overlap. Their upper limits, taken together, cut the scores into slots that do not overlap:
a score is in slot m if m limits lie at or above it. Every shard keeps only the best rows
of each slot. Slots are then merged from the lowest upwards, and after the merge of slot m the
best rows so far answer the positive with the m-th limit, without searching its band again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm import tables, vector_blocks

# Anchors whose scores are held at once.
AT_ONCE = 256


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _best_by_slot(asking: pa.Table, held: pa.Table, k: int, same_label: bool) -> pa.Table:
    """For each anchor and slot of scores, the k best rows with the anchor's label, or with another one."""
    anchor, slot, found, score = [], [], [], []
    if len(asking) and len(held):
        rows, ids, labels = (np.asarray(held[c]) for c in ("row", "vec_id", "label"))
        vectors, queries = vector_blocks.integers(held["embedding"]), vector_blocks.integers(asking["embedding"])
        limits = asking["limits"].to_pylist()
        for n, (row, label) in enumerate(zip(asking["row"].to_pylist(), asking["label"].to_pylist())):
            if n % AT_ONCE == 0:
                scores = vector_blocks.products(queries[n:n + AT_ONCE], vectors)
            own = scores[n % AT_ONCE]
            fits = np.flatnonzero(((labels == label) == same_label) & (rows != row) & (own <= limits[n][0]))
            slots = np.searchsorted(-np.array(limits[n]), -own[fits], "right")
            for m in np.unique(slots).tolist():
                inside = fits[slots == m]
                best = inside[_first(own[inside], ids[inside], k)]
                anchor += [row] * len(best)
                slot += [m] * len(best)
                found += ids[best].tolist()
                score += own[best].tolist()
    return pa.table({"row": pa.array(anchor, pa.int64()), "slot": pa.array(slot, pa.int32()),
                     "vec_id": pa.array(found, pa.int64()), "score": pa.array(score, pa.int64())})


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each anchor and slot over all shards, numbered by ``place``."""
    place = F.row_number().over(Window.partitionBy("row", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def _share(score: str, percent: int, rounded: str) -> Column:
    """``percent`` of a whole score, rounded by ``floor`` or ``ceil``, without leaving 64 bits."""
    return F.expr(f"({score} - pmod({score}, 100)) div 100 * {percent} + {rounded}(pmod({score}, 100) * {percent} / 100.0BD)").cast("long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has the columns vec_id, embedding and label; anchors are the rows where
    ``is_anchor`` holds. Scores are inner products in whole numbers (see ``vector_blocks``);
    higher ones come first, ties by smaller id. An anchor's positives are its first
    ``positives`` other rows of the same label. For each, the first ``negatives`` rows of other
    labels with a score from ``lowest`` to ``highest`` percent of the positive's are returned; a
    positive with a score below 0 has none. Only vectors of one length are compared. Repeated
    rows are rows of their own. Rows with a null id or label, and vectors that are null, empty
    or hold null or non-finite numbers, take no part.
    """
    rows = vector_blocks.rows_of(vectors.where("label is not null"), is_anchor)
    anchors = rows.where("asks")
    kind = "row long, slot int, vec_id long, score long"
    everything = F.array(F.lit(2**63 - 1))
    same = vector_blocks.compared(anchors.withColumn("limits", everything), rows,
                                  lambda asks, held: _best_by_slot(asks, held, positives, True), kind)
    chosen = tables.stored(
        _merged(same, positives).select("row", F.col("place").alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                                        _share("score", lowest, "ceil").alias("least"), _share("score", highest, "floor").alias("most")), "positives")

    limits = chosen.groupBy("row").agg(F.sort_array(F.collect_list("most"), asc=False).alias("limits"))
    other = vector_blocks.compared(anchors.join(limits, "row"), rows,
                                   lambda asks, held: _best_by_slot(asks, held, negatives, False), kind)
    # Sorted by (-1 - score, id), as -score may leave 64 bits.
    listed = (_merged(other, negatives).groupBy("row", "slot").agg(F.collect_list(F.struct((-1 - F.col("score")).alias("below"), "vec_id")).alias("best"))
              .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("slot", "best"))).alias("slots")))
    none = "cast(array() as array<struct<below: bigint, vec_id: bigint>>)"
    upwards = F.expr(f"""aggregate(sequence({positives}, 1, -1), array({none}), (answers, m) -> array_prepend(answers,
        slice(array_sort(concat(answers[0], coalesce(slots[m], {none}))), 1, {negatives})))""")
    answers = listed.select("row", upwards.alias("answers"))
    return (chosen.join(answers, "row").join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", "positive_score", "least",
                    F.posexplode(F.expr("answers[number - 1]")).alias("at", "n"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("n.vec_id").alias("negative_id"),
                    "positive_score", (-1 - F.col("n.below")).alias("negative_score"), "least")
            .where(F.col("negative_score") >= F.col("least")).drop("least"))
