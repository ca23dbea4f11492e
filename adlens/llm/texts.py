"""Vectorised reading of words, lines and shingles from Arrow text columns.

A batch of texts is handled as one UTF-8 buffer with offsets, so the per-character
work is NumPy over whole buffers and never a Python loop over words. A word is a run
of characters other than space, tab, line feed, vertical tab, form feed and carriage
return; all of them are single bytes in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Buffers are handled in pieces of about this many bytes, which bounds the memory of
# the 8-byte-per-character intermediates whatever the size of an Arrow batch.
PIECE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
WORDS_PER_SHINGLE = 5


class Words(NamedTuple):
    """The words of some texts: 64-bit hash, byte range and index of the text of each."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def groups_of_texts(offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``size`` bytes; a longer text is a range of its own."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, min(to, n)
        at = to


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def mixed(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    p = np.full(n + 1, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, from prefix sums of a polynomial modulo 2**64."""
    n = len(data)
    up, down = powers(BASE, n), powers(pow(BASE, -1, 1 << 64), n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def ranges(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text indices of the runs where ``inside`` holds, cut at text borders."""
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    joined = inside[1:] & inside[:-1] & ~edge[1:n]
    start = np.flatnonzero(inside & ~np.concatenate([[False], joined])[:n])
    end = np.flatnonzero(inside & ~np.concatenate([joined, [False]])[:n]) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


def cuts(data: np.ndarray, offsets: np.ndarray, at_byte: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``size`` that end at a text border or after a byte marked in ``at_byte``."""
    at, n = 0, len(data)
    while at < n:
        to = min(at + size, n)
        if to < n:
            border = int(offsets[np.searchsorted(offsets, to, "right") - 1])
            marked = np.flatnonzero(at_byte[at:to])
            to = max(border, at + int(marked[-1]) + 1 if len(marked) else 0)
            if to <= at:  # one run longer than the piece: take it whole
                far = np.flatnonzero(at_byte[at + size:])
                to = min(int(offsets[np.searchsorted(offsets, at, "right")]),
                         at + size + int(far[0]) + 1 if len(far) else n)
        yield at, to
        at = to


def hashed_ranges(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, size: int = PIECE_BYTES) -> Words:
    """The runs where ``inside`` holds, with their hashes, found piece by piece."""
    found = []
    for at, to in cuts(data, offsets, ~inside, size):
        own = np.clip(offsets[np.searchsorted(offsets, at, "right") - 1:np.searchsorted(offsets, to) + 1], at, to) - at
        start, end, _ = ranges(data[at:to], own, inside[at:to])
        found.append((range_hashes(data[at:to], start, end), start + at, end + at))
    if not found:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none)
    h, start, end = (np.concatenate(x) for x in zip(*found))
    return Words(h, start, end, np.searchsorted(offsets, start, "right") - 1)


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    return hashed_ranges(data, offsets, ~is_space(data))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + np.uint8(32) * ((data >= 65) & (data <= 90))


def per_text(text: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Count (or sum ``weights``) by text index."""
    return np.bincount(text, weights, n).astype(np.int64)


def windows(words: Words, width: int = WORDS_PER_SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first word and hash of every run of ``width`` words within one text."""
    n = len(words.hash) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = mixed(total + words.hash[k:k + n] + np.uint64(k + 1))
    at = np.flatnonzero(words.text[:n] == words.text[width - 1:])
    return at, total[at]


def shingle_sets(column: pa.Array, width: int = WORDS_PER_SHINGLE) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its word shingles, letters A-Z in lower case.

    A text of fewer than ``width`` words has its whole word sequence as its only
    shingle; a text without words (or null) has an empty set.
    """
    data, offsets = buffer_of(column)
    for a, b in groups_of_texts(offsets):
        own = offsets[a:b + 1] - offsets[a]
        words = words_of(lower_ascii(data[offsets[a]:offsets[b]]), own)
        at, hashes = windows(words, width)
        ends = np.searchsorted(words.text[at], np.arange(b - a + 1))
        first = np.searchsorted(words.text, np.arange(b - a + 1))
        for k in range(b - a):
            if ends[k + 1] > ends[k]:
                yield np.unique(hashes[ends[k]:ends[k + 1]])
            elif first[k + 1] > first[k]:
                h = np.array([first[k + 1] - first[k]], np.uint64)
                for x in words.hash[first[k]:first[k + 1]]:
                    h = mixed(h + x)
                yield h
            else:
                yield np.zeros(0, np.uint64)
