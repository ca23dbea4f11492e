"""Quality classifier: naive-Bayes support vectors over byte n-grams.

A text is the set of its byte n-grams. Each n-gram is scaled by how much more often it
occurs in good texts than in bad ones (the log-count ratio of naive Bayes), each text to
unit length, and a linear model with hinge loss is fitted by dual coordinate descent.
A logistic curve, fitted on labelled texts that the model did not see, turns the
model's value into a probability of the good label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import tables, texts

# N-grams of these lengths, hashed into 2**FEATURE_BITS slots.
LENGTHS = (1, 2, 3)
FEATURE_BITS = 20
# The model is fitted on about this many labelled documents, drawn by hash. One task holds them.
FIT_DOCS = 12_000
COST = 1.0
PASSES = 12
SMOOTHING = 1.0
# The share of the drawn documents that fits the logistic curve instead of the model.
CURVE_SHARE = 0.2
LEAST_SCORE = 0.3


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted slots of the n-grams that occur in it."""
    data, offsets = texts.buffer_of(column)
    seen = np.zeros(1 << FEATURE_BITS, bool)
    for a, b in zip(offsets[:-1], offsets[1:]):
        # Texts are read in pieces that overlap by one n-gram less a byte.
        for at in range(a, b, texts.PIECE_BYTES):
            part = data[at:min(b, at + texts.PIECE_BYTES + max(LENGTHS) - 1)].astype(np.uint32)
            code = np.zeros(len(part), np.uint32)
            for n in range(1, max(LENGTHS) + 1):
                code = code[:len(part) - n + 1] * np.uint32(257) + part[n - 1:] + np.uint32(1)
                if n in LENGTHS:
                    seen[(code * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        yield found


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, sign: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of the linear hinge-loss model by dual coordinate descent over the scaled rows."""
    values = [scale[r] / max(np.linalg.norm(scale[r]), 1e-12) for r in rows]
    weights, dual, draw = np.zeros(len(scale)), np.zeros(len(rows)), np.random.default_rng(1)
    for _ in range(PASSES):
        for k in draw.permutation(len(rows)):
            if len(rows[k]):
                slope = sign[k] * (weights[rows[k]] @ values[k]) - 1
                new = min(max(dual[k] - slope, 0.0), cost[k])  # the rows have unit length
                weights[rows[k]] += (new - dual[k]) * sign[k] * values[k]
                dual[k] = new
    return weights


def margins(rows, scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.array([weights[r] @ scale[r] / max(np.linalg.norm(scale[r]), 1e-12) for r in rows])


def fit_curve(x: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton's method on slightly softened labels."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w, d = p * (1 - p) + 1e-9, target - p
        h = np.array([[(w * x * x).sum() + 1e-3, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-3]])
        step = np.linalg.solve(h, [(d * x).sum(), d.sum()])
        a, b = a + np.clip(step[0], -5, 5), b + np.clip(step[1], -5, 5)
    return float(a), float(b)


def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model as one row, from batches of (text, label)."""
    rows, good = [], []
    for batch in batches:
        rows += [r.astype(np.int32) for r in features(batch.column(0))]
        good += [x == 1 for x in batch.column(1).to_pylist()]
    good = np.array(good, bool)
    curve = np.random.default_rng(2).random(len(rows)) < CURVE_SHARE
    if len(set(good[~curve])) < 2 or not curve.any():  # too few documents to set some aside
        curve[:] = False
    learn = np.flatnonzero(~curve)
    counts = np.full((2, 1 << FEATURE_BITS), SMOOTHING)
    for k in learn:
        counts[int(good[k]), rows[k]] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    scale = np.log(counts[1] / counts[0])
    share = good[learn].mean() if len(learn) else 0.5
    cost = COST * np.where(good[learn], 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
    weights = fit_hinge([rows[k] for k in learn], scale, np.where(good[learn], 1, -1), cost)
    held = np.flatnonzero(curve) if curve.any() else learn
    a, b = fit_curve(margins([rows[k] for k in held], scale, weights), good[held]) if len(held) else (1.0, 0.0)
    yield pa.RecordBatch.from_pydict({"scale": [scale.astype(np.float32).tobytes()],
                                      "weights": [weights.astype(np.float32).tobytes()],
                                      "a": [a], "b": [b]})


def fitted(docs: DataFrame, labels: DataFrame, label: str = "quality", fit_docs: int = FIT_DOCS) -> Callable[[Column], Column]:
    """A function from a text column to the probability that the label is 1.

    ``docs`` has (doc_id, text), ``labels`` has doc_id and a 0/1 column ``label``. Documents
    held out by :func:`tables.is_held_out`, and null labels, are never learned from.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~tables.is_held_out(F.col("doc_id"))).select("doc_id", label)
    share = min(1.0, fit_docs / max(usable.count(), 1))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The drawn ids are bounded by fit_docs, so the texts need no shuffle to find theirs.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", label)
    model = (sample.repartition(1).sortWithinPartitions("doc_id").select("text", label)
             .mapInArrow(fit, "scale binary, weights binary, a double, b double").first())
    model = model or next(fit(iter([]))).to_pylist()[0]  # nothing to learn from: every score is 0.5
    sent = docs.sparkSession.sparkContext.broadcast(
        tuple(np.frombuffer(model[k], np.float32).astype(np.float64) for k in ("scale", "weights")))
    a, b = model["a"], model["b"]

    def score(column: pa.Array) -> pa.Array:
        value = a * margins(features(column), *sent.value) + b
        return pa.array(1 / (1 + np.exp(-np.clip(value, -500, 500))))

    return F.arrow_udf(score, "double").asNondeterministic()


def keep_good(docs: DataFrame, all_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least 0.3, by a model fitted on ``all_docs``, columns unchanged."""
    score = tables.free_name(docs, "score")
    return docs.withColumn(score, fitted(all_docs, labels)(F.col("text"))).where(F.col(score) >= LEAST_SCORE).drop(score)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; texts that are null or empty get the score of no n-grams."""
    docs = tables.read(spark, tables_dir, "documents")
    score = fitted(docs, tables.read(spark, tables_dir, "labels"))
    return (docs.select("doc_id", tables.is_held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int")))
