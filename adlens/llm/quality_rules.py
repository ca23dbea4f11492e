"""Quality rules: word and line statistics, and compression bands.

Text that compresses far better than prose repeats itself; text that barely
compresses is encoded data or noise. How well prose compresses depends on its
length, so the limits do too. Besides the whole text, fixed chunks are compressed on
their own, which finds repetition or noise that the rest of a long text hides. They are
cut from the start and again from the end, so that no part of a long text is left out.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import tables, texts


class Band(NamedTuple):
    """Allowed compressed share for texts of at least ``from_bytes`` UTF-8 bytes."""

    from_bytes: int
    lowest: float
    highest: float


# Shorter texts than the first band's are not judged by compression: the frame of the
# compressed format alone outweighs them.
BANDS = (Band(128, 0.22, 1.05), Band(512, 0.20, 0.85), Band(2048, 0.18, 0.75), Band(16384, 0.15, 0.70))
CHUNK_BYTES = 4096
CHUNK_BAND = Band(CHUNK_BYTES, 0.15, 0.75)
# A text is rejected when more than this share of its chunks lies outside the band.
MAX_BAD_CHUNKS = 0.2
ZSTD_LEVEL = 3
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "ratio double, bad_chunks double, base_failed boolean, kept boolean")


def _repeated_words(words: texts.Words, n: int) -> np.ndarray:
    """Per text, the words that lie in a five-word window found twice or more in that text."""
    at, hashes = texts.windows(words)
    _, back, count = np.unique(texts.mixed(hashes + words.text[at].astype(np.uint64)),
                               return_inverse=True, return_counts=True)
    first = at[count[back] > 1]
    change = np.zeros(len(words.hash) + 1, np.int32)
    change[first] += 1
    np.subtract.at(change, first + texts.WORDS_PER_SHINGLE, 1)
    return texts.per_text(words.text[np.cumsum(change[:-1]) > 0], n)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: texts.Words, n: int) -> np.ndarray:
    """Per text, the lines holding a word that equal an earlier line."""
    lines = texts.hashed_ranges(data, offsets, data != 10)
    worded = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
    text = lines.text[worded]
    _, first = np.unique(texts.mixed(lines.hash[worded] + text.astype(np.uint64)), return_index=True)
    return texts.per_text(text, n) - texts.per_text(text[first], n)


def _in_band(share: float, band: Band) -> bool:
    return band.lowest <= share <= band.highest


def _bad_chunks(raw: memoryview, start: int, packer: zstandard.ZstdCompressor) -> float:
    """Share of the full chunks from ``start`` on that lie outside their band."""
    chunks = [len(packer.compress(raw[k:k + CHUNK_BYTES])) / CHUNK_BYTES
              for k in range(start, len(raw) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    return sum(not _in_band(x, CHUNK_BAND) for x in chunks) / len(chunks) if chunks else 0.0


def _compression(raw: memoryview, packer: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Compressed share of the text, share of its chunks outside their band, and the verdict.

    The share is the larger one of the chunks cut from the start and those that end with the text.
    """
    size = len(raw)
    if not size:
        return 0.0, 0.0, True
    ratio = len(packer.compress(raw)) / size
    bad = max(_bad_chunks(raw, start, packer) for start in {0, size % CHUNK_BYTES})
    band = next((b for b in reversed(BANDS) if size >= b.from_bytes), None)
    return ratio, bad, (band is None or _in_band(ratio, band)) and bad <= MAX_BAD_CHUNKS


def judge(column: pa.Array) -> pa.Array:
    """The statistics and verdict of every text in an Arrow column."""
    data, offsets = texts.buffer_of(column)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    packer = zstandard.ZstdCompressor(level=ZSTD_LEVEL)
    out: list[list[np.ndarray]] = []
    for a, b in texts.groups_of_texts(offsets):
        part, own, n = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], b - a
        words = texts.words_of(part, own)
        n_words, repeated = texts.per_text(words.text, n), _repeated_words(words, n)
        letters, symbols = ~texts.is_space(part) & ((part & 0xC0) != 0x80), symbol[part]
        count = lambda flag: np.array([np.count_nonzero(flag[x:y]) for x, y in zip(own[:-1], own[1:])], np.int64)
        ratio, bad, fits = zip(*(_compression(memoryview(part[x:y]), packer) for x, y in zip(own[:-1], own[1:])))
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        out.append([n_words, count(letters), count(symbols), _repeated_lines(part, own, words, n), repeated,
                    np.array(ratio, float), np.array(bad, float), failed, np.array(fits, bool) & ~failed])
    names = [x.split()[0] for x in VERDICT.split(", ")]
    kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
    kinds = [kinds[x.split()[1]] for x in VERDICT.split(", ")]
    whole = [np.concatenate(x) for x in zip(*out)] if out else [[] for _ in names]
    return pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip(whole, kinds)], names)


def verdict(text: Column) -> Column:
    """The rules' statistics and verdict for a text column, as one struct.

    ``base_failed``: under 10 words, or over 20 % of the words in repeated five-word
    windows. ``kept``: not failed and within the compression bands. A null text counts
    as empty: it has no words and is not kept. Equal texts get equal verdicts.
    """
    return F.arrow_udf(judge, VERDICT).asNondeterministic()(text)


def quality_rules(docs: DataFrame, text: str = "text", into: str = "verdict") -> DataFrame:
    """``docs`` with the verdict struct as column ``into``, which replaces one of that name; no row is dropped."""
    return docs.withColumn(into, verdict(F.col(text)))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes the rules, with their columns unchanged."""
    into = tables.free_name(docs, "verdict")
    return quality_rules(docs, text, into).where(F.col(into)["kept"]).drop(into)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and verdict for every document."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules(docs).select("doc_id", "verdict.*")
