"""SentencePiece encoding and decoding as a parallel max-plus scan.

An encoding is the sequence of vocabulary pieces that spells the text with the highest
total score. Long texts are cut into chunks at any character. What a chunk must know of
its surroundings is only how far a piece reaches across its borders, so each chunk
yields a matrix: the best score for every number of its characters that a piece from the
left already covers and every number of characters its own last piece covers on the
right. Matrices combine by (max, +), which is associative; combining them fixes the
reach at every border, and each chunk then finds its own pieces without the others.
Scores are whole numbers, so sums do not depend on where a text is cut.

Two neighbouring characters that no piece holds side by side always end up in different
pieces. The stretches between such places (mostly words) are encoded alone, and each
distinct one once per worker process, as long as the memory set aside for them lasts.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import tables, texts

MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 1 << 16
UNIT = 1 << 20  # scores are held in this fraction of a natural logarithm
NEVER = -(1 << 60)
CACHE_BYTES = 1 << 25  # what the stretches that a worker remembers may take
ENTRY_BYTES = 220  # of a remembered stretch, besides its characters and ids
PAIR_BITS = 22


class Vocabulary(NamedTuple):
    """Pieces (with plain spaces) and their ids and scores, byte-piece ids, and the bytes of every id."""

    ids: dict[str, int]
    scores: dict[str, int]
    byte_ids: list[int]
    byte_score: int
    longest: int
    spelled: list[bytes]


def load_vocabulary(path: str, by_rank: bool = True) -> Vocabulary:
    """The pieces of a SentencePiece model file that has byte pieces.

    Files made by merging pairs store merge ranks instead of log-probabilities;
    ``by_rank`` turns ranks into log-probabilities by Zipf's law. For a unigram file pass
    False to use its own scores.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda k: model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k)
    usual = [k for k in range(model.get_piece_size()) if not special(k)]
    text = {k: model.id_to_piece(k).replace("▁", " ") for k in usual}
    scores = {text[k]: round((-math.log(n + 2) if by_rank else model.get_score(k)) * UNIT) for n, k in enumerate(usual)}
    single = {int(model.id_to_piece(k)[3:5], 16): k for k in range(model.get_piece_size()) if model.is_byte(k)}
    if len(single) != 256:
        raise ValueError("the model has no byte pieces, so it cannot spell every text")
    spelled = {k: t.encode() for k, t in text.items()} | {k: bytes([b]) for b, k in single.items()}
    return Vocabulary({t: k for k, t in text.items()}, scores, [single[b] for b in range(256)],
                      min(scores.values()) - 10 * UNIT, max(map(len, scores)),
                      [spelled.get(k, b"") for k in range(model.get_piece_size())])


def _hashed_pairs(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (points[:-1] * np.uint32(2654435761) + points[1:] * np.uint32(2246822519)) >> np.uint32(32 - PAIR_BITS)


class Encoder:
    """Encodes texts, or chunks of texts, with one vocabulary. Ids are held as 32-bit numbers in bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self.side_by_side = np.zeros(1 << PAIR_BITS, bool)  # a false hit only makes a stretch longer
        self.reach: dict[str, int] = {}  # the longest piece by its first two characters
        for piece in vocabulary.ids:
            self.side_by_side[_hashed_pairs(piece)] = True
            self.reach[piece[:2]] = max(len(piece), self.reach.get(piece[:2], 1))

    def best(self, text: str, start: int, end: int) -> tuple[list[int], list[int]]:
        """Best score of reaching each place from ``start`` with pieces that begin before ``end``,
        and where the last of those pieces begins."""
        scores, reach, size = self.v.scores, self.reach, len(text)
        best, back = [NEVER] * (size + 1), [-1] * (size + 1)
        best[start] = 0
        for at in range(start, end):
            so_far = best[at]
            if so_far == NEVER:
                continue
            for to in range(at + 1, min(at + reach.get(text[at:at + 2], 1), size) + 1):
                score = scores.get(text[at:to])
                if score is None:
                    if to > at + 1:
                        continue
                    score = self.v.byte_score
                if so_far + score > best[to]:
                    best[to], back[to] = so_far + score, at
        return best, back

    def spelled(self, text: str, back: list[int], start: int, end: int) -> bytes:
        """The ids on the best way from ``start`` to ``end``."""
        out: list[int] = []
        while end > start:
            piece = text[back[end]:end]
            if piece in self.v.ids:
                out.append(self.v.ids[piece])
            else:
                out += [self.v.byte_ids[b] for b in reversed(piece.encode())]
            end = back[end]
        return np.array(out[::-1], np.int32).tobytes()

    def stretch(self, text: str) -> bytes:
        """The ids of a stretch that no piece leaves."""
        found = self.known.get(text)
        if found is None:
            found = self.spelled(text, self.best(text, 0, len(text))[1], 0, len(text))
            if len(text) < 64:
                self.known_bytes += ENTRY_BYTES + 4 * len(text) + len(found)
                if self.known_bytes > CACHE_BYTES:
                    self.known.clear()
                    self.known_bytes = 0
                self.known[text] = found
        return found

    def breaks(self, text: str, size: int) -> list[int]:
        """The places from 1 to ``size`` that no piece crosses; the end of the text is one."""
        found = (np.flatnonzero(~self.side_by_side[_hashed_pairs(text)]) + 1).tolist() + [len(text)]
        return [at for at in found if at <= size]

    def matrix(self, text: str, size: int) -> np.ndarray:
        """The chunk's transfer matrix. ``text``: its ``size`` characters and those a last piece can cover.

        What lies between the first and the last place that no piece crosses is part of
        every way through the chunk. Its score is left out, as it cannot change a choice.
        """
        reach = self.v.longest
        out = np.full((reach, reach), NEVER)
        breaks = self.breaks(text, size)
        first, last = (breaks[0], breaks[-1]) if breaks else (size, size)
        right = self.best(text, last, size)[0] if breaks else None
        for a in range(min(reach, len(text) + 1)):
            if a >= size:
                out[a, a - size] = 0
            elif not breaks:
                own = self.best(text, a, size)[0][size:size + reach]
                out[a, :len(own)] = own
            elif a <= first:
                own = np.array(right[size:size + reach])
                head = self.best(text[:first], a, first)[0][first]
                out[a, :len(own)] = np.where(own == NEVER, NEVER, own + head)
        return out

    def chunk(self, text: str, size: int, enter: int, leave: int) -> bytes:
        """Ids of the pieces that begin in the chunk, given the reach at both of its borders."""
        if enter >= size:
            return b""
        breaks = [at for at in self.breaks(text, size) if at >= enter]
        if not breaks:
            return self.spelled(text, self.best(text, enter, size)[1], enter, size + leave)
        places = breaks if enter == breaks[0] else [enter, *breaks]
        out = [self.stretch(text[a:b]) for a, b in zip(places, places[1:])]
        if size + leave > breaks[-1]:
            out.append(self.spelled(text, self.best(text, breaks[-1], size)[1], breaks[-1], size + leave))
        return b"".join(out)


def combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The transfer matrix of two neighbouring chunks."""
    return np.maximum((a[:, :, None] + b[None, :, :]).max(axis=1), NEVER)


def border_reaches(matrices: list[np.ndarray]) -> list[int]:
    """How far a piece reaches across each border of a text's chunks, both ends (0) included."""
    before = [np.where(np.arange(len(matrices[0])) == 0, 0, NEVER)[None, :]]
    for m in matrices:
        before.append(combined(before[-1], m))
    reaches = [0]
    for m, so_far in zip(reversed(matrices), reversed(before[:-1])):
        reaches.append(int((so_far[0] + m[:, reaches[-1]]).argmax()))
    return reaches[::-1]


def _id_lists(rows: list[bytes | None]) -> pa.Array:
    ends = np.cumsum([0, *(len(r or b"") // 4 for r in rows)]).astype(np.int32)
    offsets = pa.array(ends, mask=np.array([*(r is None for r in rows), False]))
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join([r or b"" for r in rows]), np.int32)))


def _borders(group: pa.Table) -> pa.Table:
    group = group.sort_by("part")
    side = math.isqrt(len(group["matrix"][0].as_py()) // 8)
    reaches = border_reaches([np.frombuffer(m.as_py(), np.int64).reshape(side, side) for m in group["matrix"]])
    return pa.table({"row": group["row"], "part": group["part"], "enter": pa.array(reaches[:-1], pa.int32()),
                     "leave": pa.array(reaches[1:], pa.int32())})


def decoder(spark: SparkSession, vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A function from a column of ids to the text they spell."""
    sent = spark.sparkContext.broadcast(vocabulary)

    def decode(column: pa.Array) -> pa.Array:
        spelled = sent.value.spelled
        return pa.array([b"".join([spelled[k] for k in np.asarray(ids.values).tolist()])[1:].decode("utf-8", "replace")
                         if ids.is_valid else None for ids in column], pa.string())

    return F.arrow_udf(decode, "string").asNondeterministic()


def encoded(docs: DataFrame, vocabulary: Vocabulary, keep: list[str], text: str = "text",
            chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """The columns ``keep`` of ``docs``; ``ids``, the encoding of the text with one space put before it; and ``exact``.

    An empty text has no ids, a null text has null. Characters without a piece are spelled
    in bytes, so decoding gives back every text exactly; ``exact`` says whether it did. Repeated
    rows stay repeated.
    """
    # A worker process keeps the value it was sent, and with it the stretches it has seen.
    sent = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def whole(column: pa.Array) -> pa.Array:
        encode, spelled = sent.value.chunk, sent.value.v.spelled
        _, offsets = texts.buffer_of(column)
        lists, exact = [_id_lists([])], []
        for a, b in texts.groups_of_texts(offsets):
            own = column[a:b].to_pylist()
            rows = [None if t is None else encode(" " + t, len(t) + 1, 0, 0) if t else b"" for t in own]
            exact += [None if t is None else b"".join([spelled[k] for k in np.frombuffer(ids, np.int32).tolist()])[1:] == t.encode()
                      for t, ids in zip(own, rows)]
            lists.append(_id_lists(rows))
        return pa.StructArray.from_arrays([pa.concat_arrays(lists), pa.array(exact, pa.bool_())], ["ids", "exact"])

    def matrix(column: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([sent.value.matrix(t, n).tobytes() for t, n in zip(column.to_pylist(), sizes.to_pylist())], pa.binary())

    def part(column: pa.Array, sizes: pa.Array, enter: pa.Array, leave: pa.Array) -> pa.Array:
        return _id_lists([sent.value.chunk(*x) for x in zip(*(c.to_pylist() for c in (column, sizes, enter, leave)))])

    docs = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text") >= chunk_chars, F.lit(False))
    made = F.arrow_udf(whole, "ids array<int>, exact boolean").asNondeterministic()
    short = docs.where(~is_long).select("kept", made("text").alias("e")).select("kept", "e.ids", "e.exact")

    # Each chunk carries the start of the next one, which its last piece may cover.
    pieces = F.expr(f"regexp_extract_all(concat(' ', text), '(?s).{{1,{chunk_chars}}}', 0)")
    chunks = tables.stored(
        docs.where(is_long).select(F.struct("kept", F.xxhash64("text").alias("hash")).alias("kept"),
                                   F.monotonically_increasing_id().alias("row"), pieces.alias("c"))
        .select("kept", "row", F.posexplode(F.expr(
            f"transform(c, (x, k) -> struct(length(x) as size, concat(x, coalesce(left(get(c, k + 1), {vocabulary.longest - 1}), '')) as text))"))
            .alias("part", "c")).select("kept", "row", "part", "c.*").repartition("row", "part"), "text_chunks")
    borders = (chunks.select("row", "part", F.arrow_udf(matrix, "binary").asNondeterministic()("text", "size").alias("matrix"))
               .groupBy("row").applyInArrow(_borders, "row long, part int, enter int, leave int"))
    ids = F.arrow_udf(part, "array<int>").asNondeterministic()("text", "size", "enter", "leave")
    long = (chunks.join(borders, ["row", "part"]).select("kept", "row", F.struct("part", ids.alias("ids")).alias("c"))
            .groupBy("row").agg(F.first("kept").alias("kept"), F.sort_array(F.collect_list("c")).alias("c"))
            .select("kept", F.flatten("c.ids").alias("ids")))
    back = decoder(docs.sparkSession, vocabulary)(F.col("ids"))
    long = long.select("kept.kept", "ids", (F.xxhash64(back) == F.col("kept.hash")).alias("exact"))
    return short.unionByName(long).select("kept.*", "ids", "exact")


def encoded_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids, exact) for every document; ``exact``: decoding gives back the text."""
    vocabulary = load_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return (encoded(docs, vocabulary, ["doc_id"])
            .select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_tokens"), "ids", "exact"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece encoding of every document, and whether decoding gives it back."""
    return encoded_documents(tables.read(spark, tables_dir, "documents"))
