"""Alignment of two tokenizers: where their tokens end together, and which of them overlap.

Both tokenizers split the same bytes, so a token is known by the byte at which it ends.
The shorter list of ends is looked up in the longer one by galloping: each search starts
where the one before ended, doubles its step until it has passed the value, and then
halves it. Ends found in both lists cut the tokens into groups, and the differences of
neighbouring ranks say which tokens overlap.

How many documents hold a pair of overlapping tokens is counted over the whole corpus.
Documents are handled in blocks of a fixed size, and a block shuffles each of its
distinct pairs once, so a pair that occurs everywhere costs one row a block.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import tables, texts

BYTE_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# How byte-level vocabularies of this kind cut a text before they merge pairs.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A block holds documents of about this many bytes, read in pieces of about PIECE_BYTES.
BLOCK_BYTES = 8 << 20
PIECE_BYTES = 1 << 20
# So many searches follow each other from one starting point; all runs advance side by side.
RUN = 64

PER_DOCUMENT = ["n_a", "n_b", "n_groups", "n_links"]


class Aligned(NamedTuple):
    """Positions of tokens that end together, and of every overlapping pair, in both token lists."""

    common_a: np.ndarray
    common_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def ranks(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short``, how many values of ``long`` are smaller. Both ascend."""
    if not len(short) or not len(long):
        return np.zeros(len(short), np.int64)
    runs = np.pad(short, (0, -len(short) % RUN), "edge").reshape(-1, RUN)
    found = np.empty(runs.shape, np.int64)
    last = len(long) - 1
    at = np.searchsorted(long, runs[:, 0])
    for k in range(RUN):
        wanted = runs[:, k]
        low, high = at.copy(), np.full(len(at), last + 1)  # the rank lies from low to high
        going, step = np.arange(len(at)), 1
        while len(going):
            probe = low[going] + step - 1
            smaller = (probe <= last) & (long[np.minimum(probe, last)] < wanted[going])
            stopped = going[~smaller]
            high[stopped] = np.minimum(probe[~smaller], last + 1)
            going = going[smaller]
            low[going] += step
            step *= 2
        going = np.flatnonzero(low < high)
        while len(going):
            middle = (low[going] + high[going]) // 2
            smaller = long[middle] < wanted[going]
            low[going[smaller]] = middle[smaller] + 1
            high[going[~smaller]] = middle[~smaller]
            going = going[low[going] < high[going]]
        found[:, k] = at = low
    return found.ravel()[:len(short)]


def aligned(ends_a: np.ndarray, ends_b: np.ndarray) -> Aligned:
    """Align two lists of token ends that cover the same bytes."""
    if len(ends_a) > len(ends_b):
        b, a, link_b, link_a = aligned(ends_b, ends_a)
        return Aligned(a, b, link_a, link_b)
    rank = ranks(ends_a, ends_b)
    together = ends_b[rank] == ends_a if len(rank) else np.zeros(0, bool)
    # A token overlaps those from the first that ends behind its start to the one that covers its last byte.
    first = np.concatenate([[0], (rank + together)[:-1]])[:len(rank)]
    many = rank - first + 1
    link_a = np.repeat(np.arange(len(rank)), many)
    link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(many) - many - first, many)
    return Aligned(np.flatnonzero(together), rank[together], link_a, link_b)


class Tokens:
    """A tokenizer's tokens of some texts, one after the other, and the bytes of every id."""

    def __init__(self, spelled: list[bytes]):
        self.spelled = np.array(spelled, object)
        self.size = np.array([len(x) for x in spelled], np.int64)

    def is_exact(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(self.spelled[ids].tolist()) == text


def byte_vocabulary(model: str) -> dict[bytes, int]:
    """Bytes and id of each token of a byte-level vocabulary file whose ids are its merge ranks."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}  # bytes written as their own character
    rest = [b for b in range(256) if b not in kept]
    byte_of = {chr(b): b for b in kept} | {chr(256 + k): b for k, b in enumerate(rest)}
    held = json.loads(model)
    special = {x["id"] for x in held["added_tokens"]}
    ranks_of = {bytes(byte_of[c] for c in token): k for token, k in held["model"]["vocab"].items() if k not in special}
    merged = ("".join(m.split(" ") if isinstance(m, str) else m) for m in held["model"]["merges"])
    if any(held["model"]["vocab"][m] != 256 + k for k, m in enumerate(merged)):
        raise ValueError("the ids of this vocabulary are not its merge ranks")
    return ranks_of


class Pair:
    """Both tokenizers of a worker process, made from the contents of their files."""

    def __init__(self, byte_model: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        vocabulary = byte_vocabulary(byte_model)
        self.byte_level = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        spelled = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            spelled[k] = token
        self.a = Tokens(spelled)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        piece = self.pieces.id_to_piece
        self.b = Tokens([bytes([int(piece(k)[3:5], 16)]) if self.pieces.is_byte(k) else piece(k).replace("▁", " ").encode()
                         for k in range(self.pieces.get_piece_size())])
        # Each id as text with what follows it: another id of its side, or the end of the side.
        self.written = np.array([b"%d%s" % (k, end) for t, ends in ((self.a, b",|"), (self.b, b",;"))
                                 for k in range(len(t.size)) for end in (ends[:1], ends[1:])], object)

    def encode(self, rows: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of the texts by both tokenizers; none where either does not spell the text exactly."""
        none = np.zeros(0, np.int64)
        a, b = [], []
        for text, own in zip(rows, self.pieces.encode(rows, num_threads=1)):
            ids_a = self.byte_level.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64) if text else none
            ids_b = np.array(own, np.int64)
            spelled = (" " + text).encode()
            if text and self.a.is_exact(ids_a, spelled) and self.b.is_exact(ids_b, spelled):
                a.append(ids_a)
                b.append(ids_b)
            else:
                a.append(none)
                b.append(none)
        return a, b

    def groups(self, a: np.ndarray, b: np.ndarray, found: Aligned) -> tuple[np.ndarray, np.ndarray]:
        """The ids in written form, group by group, and where each group ends."""
        ends_a, ends_b = found.common_a + 1, found.common_b + 1
        is_a = np.repeat(np.tile([True, False], len(ends_a)),
                         np.stack([np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)], axis=1).ravel())
        codes = np.empty(len(is_a), np.int64)
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[found.common_a] = closes_b[found.common_b] = 1
        codes[is_a] = 2 * a + closes_a
        codes[~is_a] = 2 * (b + len(self.a.size)) + closes_b
        return self.written[codes], ends_a + ends_b


def _piece(pair: Pair, rows: list[str]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Figures per text, and the pair of ids and the text of every link."""
    ids_a, ids_b = pair.encode(rows)
    of_a, of_b = (np.repeat(np.arange(len(rows)), [len(x) for x in ids]) for ids in (ids_a, ids_b))
    a, b = np.concatenate(ids_a), np.concatenate(ids_b)
    found = aligned(np.cumsum(pair.a.size[a]), np.cumsum(pair.b.size[b]))
    written, group_ends = pair.groups(a, b, found)
    n_groups = texts.per_text(of_a[found.common_a], len(rows))
    link_text = of_a[found.link_a]
    ends = np.concatenate([[0], group_ends])[np.concatenate([[0], np.cumsum(n_groups)])]
    digests = [hashlib.sha256(b"".join(written[x:y].tolist())[:-1]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:])]
    figures = {"n_a": [len(x) for x in ids_a], "n_b": [len(x) for x in ids_b], "n_groups": n_groups.tolist(),
               "n_links": texts.per_text(link_text, len(rows)).tolist(), "groups_sha256": digests}
    return figures, a[found.link_a] * len(pair.b.size) + b[found.link_b], link_text


def _block(kept: pa.Table, figures: list[dict[str, list]], pairs: list[np.ndarray], held_in: list[np.ndarray]) -> pa.RecordBatch:
    """One row: the block's documents, its distinct pairs, and in which documents each pair stands how often."""
    n = len(kept)
    entries, times = np.unique(np.concatenate(pairs) * n + np.concatenate(held_in), return_counts=True)
    own, holders = np.unique(entries // n, return_counts=True)
    row = {name: kept[name].combine_chunks() for name in kept.column_names}
    row |= {name: pa.array([x for f in figures for x in f[name]], pa.int64()) for name in PER_DOCUMENT}
    row |= {"groups_sha256": pa.array([x for f in figures for x in f["groups_sha256"]], pa.string()),
            "pairs": pa.array(own), "holders": pa.array(holders.astype(np.int32)),
            "held_in": pa.array((entries % n).astype(np.int32)), "times": pa.array(times.astype(np.int32))}
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in row.values()], list(row))


def _blocks(batches: Iterator[pa.RecordBatch], pair: Pair) -> Iterator[pa.RecordBatch]:
    kept, figures, pairs, held_in, size = [], [], [], [], 0
    for batch in batches:
        _, offsets = texts.buffer_of(batch["text"])
        for start, end in texts.groups_of_texts(offsets, PIECE_BYTES):
            own = batch.slice(start, end - start)
            of_texts, of_links, link_text = _piece(pair, [t or "" for t in own["text"].to_pylist()])
            held_in.append(link_text + sum(map(len, kept)))
            kept.append(own.drop_columns(["text"]))
            figures.append(of_texts)
            pairs.append(of_links)
            size += offsets[end] - offsets[start]
            if size >= BLOCK_BYTES:
                yield _block(pa.Table.from_batches(kept), figures, pairs, held_in)
                kept, figures, pairs, held_in, size = [], [], [], [], 0
    if kept:
        yield _block(pa.Table.from_batches(kept), figures, pairs, held_in)


def _summed(block: pa.Table) -> pa.Table:
    """Figures per document of a block whose pairs have corpus-wide counts."""
    row = {name: block[name].combine_chunks().flatten() for name in block.column_names if name not in ("block", "counts")}
    counts = block["counts"].combine_chunks().flatten()
    held_in, times, n = np.asarray(row["held_in"]), np.asarray(row["times"]), len(row["n_a"])
    holders = np.asarray(row["holders"])
    docs, best = (np.repeat(np.asarray(counts.field(name)), holders) for name in ("docs", "best"))
    # The sum of whole numbers in double precision is exact below 2**53.
    row |= {"n_best": pa.array(texts.per_text(held_in, n, times * best)), "count_sum": pa.array(texts.per_text(held_in, n, times * docs))}
    for name in ("holders", "held_in", "times"):
        del row[name]
    return pa.table(row)


def alignments(docs: DataFrame, keep: list[str], byte_model: str, piece_model: str, text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the alignment of both tokenizations of each text.

    The tokenizers (files ``byte_model``, a, and ``piece_model``, b) encode the text with one
    space before it, without special tokens. Added columns: n_a and n_b, the numbers of
    tokens; n_groups, cut where both end; n_links, the pairs of overlapping tokens; n_best, the
    links whose pair of ids stands in as many documents as any pair with that id of a;
    count_sum, the sum of those document counts over the links; groups_sha256, the digest of the
    ids by group (``1,2|3;4|5``).

    Texts that are null or empty, or that a tokenizer does not spell exactly (as if they hold
    the character U+2581), have no tokens: all figures are 0 and the digest is ''. Every row
    is returned and counts as a document of its own, repeated ones too.
    """
    with open(byte_model, encoding="utf-8") as a, open(piece_model, "rb") as b:
        sent = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _blocks(batches, Pair(*sent.value))

    wanted = docs.select(*keep, F.col(text).alias("text"))
    kinds = {c: wanted.schema[c].dataType.simpleString() for c in keep} | dict.fromkeys(PER_DOCUMENT, "long") | {"groups_sha256": "string"}
    rows = ", ".join(f"`{name}` array<{kind}>" for name, kind in kinds.items())
    blocks = tables.stored(
        wanted.mapInArrow(blocks_of, f"{rows}, pairs array<long>, holders array<int>, held_in array<int>, times array<int>")
        .select(F.monotonically_increasing_id().alias("block"), "*"), "token_blocks")

    n_pieces = Pair(*sent.value).pieces.get_piece_size()
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("at", "p")).select("block", "at", "p.pairs", "p.holders")
    counts = pairs.groupBy("pairs").agg(F.sum("holders").alias("docs")).withColumn("a", F.expr(f"pairs div {n_pieces}"))
    counts = tables.stored(counts, "pair_counts")
    weighed = (counts.join(counts.groupBy("a").agg(F.max("docs").alias("most")), "a")
               .select("pairs", "docs", (F.col("docs") == F.col("most")).cast("int").alias("best")))
    told = (pairs.join(weighed, "pairs").groupBy("block")
            .agg(F.sort_array(F.collect_list(F.struct("at", "docs", "best"))).alias("counts")))
    out = ", ".join(f"`{name}` {kind}" for name, kind in (kinds | {"n_best": "long", "count_sum": "long"}).items())
    return (blocks.drop("pairs").join(told, "block", "left")
            .groupBy("block").applyInArrow(_summed, out))


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return (alignments(tables.read(spark, tables_dir, "documents"), ["doc_id"], os.path.join(folder, BYTE_MODEL), os.path.join(folder, PIECE_MODEL))
            .select("doc_id", *PER_DOCUMENT, "n_best", "count_sum", "groups_sha256"))
