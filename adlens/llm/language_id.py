"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams. A text is compared with
each profile by the out-of-place distance: how far each of the text's own most frequent
n-grams lies from its rank in the profile, with a fixed distance for those it lacks.
The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm import tables

# Characters per n-gram; a word is padded with one space on each side.
LENGTHS = (1, 2, 3)
PROFILE_NGRAMS = 400
# Profiles are learned from about this many documents per language, drawn by hash.
FIT_DOCS = 4_000
# Profiles go to every task; more languages than this are an error, not a silent cut.
MAX_LANGUAGES = 5_000
UNKNOWN = "und"


def letters(text: str, known: dict[int, bool]) -> np.ndarray:
    """Code points of the lower-case words, one space before, between and after them."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    seen = np.unique(points)
    for p in seen:
        if int(p) not in known:
            known[int(p)] = chr(p).isalpha()
    keep = np.array([known[int(p)] for p in seen], bool)
    points = np.where(keep[np.searchsorted(seen, points)], points, 32) if len(seen) else points
    points = np.concatenate([[32], points, [32]]).astype(np.int64)
    return points[np.concatenate([[True], (points[1:] != 32) | (points[:-1] != 32)])]


def ngram_counts(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams, as 21 bits per character, with their counts."""
    codes, code = [], np.zeros(len(points), np.int64)
    for n in range(1, max(LENGTHS) + 1):
        code = (code[:max(len(points) - n + 1, 0)] << 21) | points[n - 1:]
        if n in LENGTHS:
            codes.append(code)
    codes, counts = np.unique(np.concatenate(codes), return_counts=True)
    lone = codes != 32
    return codes[lone], counts[lone]


def most_frequent(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The n-grams of the profile, most frequent first; ties go by code."""
    return codes[np.lexsort((codes, -counts))[:PROFILE_NGRAMS]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[int, bool] = {}
    for batch in batches:
        found: dict[str, list] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            found.setdefault(lang, []).append(ngram_counts(letters(text, known)))
        for lang, parts in found.items():
            codes, back = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([n for _, n in parts]), len(codes)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes), pa.string()), "ngram": codes, "n": counts})


def profiles(docs: DataFrame, fit_docs: int = FIT_DOCS) -> DataFrame:
    """(lang, ngram, rank) from rows of (doc_id, text, lang) that have both text and lang."""
    docs = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    if sizes.limit(MAX_LANGUAGES + 1).count() > MAX_LANGUAGES:
        raise ValueError(f"over {MAX_LANGUAGES} languages to learn")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) * F.col("docs") < fit_docs
    counts = (docs.join(F.broadcast(sizes), "lang").where(drawn).select("text", "lang")
              .mapInArrow(_count_by_language, "lang string, ngram long, n long")
              .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    return counts.withColumn("rank", F.row_number().over(first) - 1).where(F.col("rank") < PROFILE_NGRAMS).drop("n")


def fitted(docs: DataFrame, fit_docs: int = FIT_DOCS) -> Callable[[Column], Column]:
    """A function from a text column to a struct of (lang_pred, score).

    ``score`` is the share of the largest possible distance by which the nearest profile is
    closer than none at all. Null texts, texts without a letter, and all texts when
    nothing could be learned, are ``und`` with score 0. Equally near languages: the first
    in code-point order.
    """
    rows = profiles(docs, fit_docs).collect()  # at most PROFILE_NGRAMS for each of MAX_LANGUAGES
    langs = sorted({r["lang"] for r in rows})
    index = {lang: k for k, lang in enumerate(langs)}
    # One entry for each n-gram of each profile, by n-gram: the size grows with the profiles, not with languages times n-grams.
    entries = np.array(sorted((r["ngram"], index[r["lang"]], r["rank"]) for r in rows), np.int64).reshape(-1, 3)
    ngrams, starts = np.unique(entries[:, 0], return_index=True)
    ends, lang_of, rank_of = np.append(starts[1:], len(entries)), entries[:, 1].astype(np.int32), entries[:, 2].astype(np.int32)

    def distances(own: np.ndarray) -> np.ndarray:
        """The out-of-place distance of a text's profile to every language."""
        at = np.minimum(np.searchsorted(ngrams, own), len(ngrams) - 1)
        place = np.flatnonzero(ngrams[at] == own)
        first, last = starts[at[place]], ends[at[place]]
        sizes = last - first
        entry = np.repeat(last - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        nearer = PROFILE_NGRAMS - np.abs(rank_of[entry] - np.repeat(place, sizes))
        return PROFILE_NGRAMS * len(own) - np.bincount(lang_of[entry], nearer, len(langs)).astype(np.int64)

    def identify(column: pa.Array) -> pa.Array:
        known: dict[int, bool] = {}
        names, scores = [], []
        for text in column:
            points = letters(text.as_py() or "", known)
            name, score = UNKNOWN, 0.0
            if langs and len(points) > 1:
                own = most_frequent(*ngram_counts(points))
                apart = distances(own)
                best = int(apart.argmin())
                name, score = langs[best], 1 - apart[best] / (PROFILE_NGRAMS * len(own))
            names.append(name)
            scores.append(float(score))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    return F.arrow_udf(identify, "lang_pred string, score double").asNondeterministic()


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = tables.read(spark, tables_dir, "documents")
    held_out = tables.is_held_out(F.col("doc_id"))
    identify = fitted(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.*"))
