"""Vectorised words, lines and their hashes over batches of UTF-8 texts.

Texts of an Arrow column lie end to end in one buffer, so words of many documents
are found and hashed by array operations.  All hashes are polynomials over the
integers modulo 2**64, taken from prefix sums, and then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once; a longer text is taken alone.
CHUNK_BYTES = 1 << 20
U64 = np.uint64
BYTES = np.arange(256)

BLANK = (BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D))
DIGIT = (BYTES >= 0x30) & (BYTES <= 0x39)
UPPER = (BYTES >= 0x41) & (BYTES <= 0x5A)
LOWER = (BYTES >= 0x61) & (BYTES <= 0x7A)
HIGH = BYTES >= 0x80
NOT_ALNUM = ~(DIGIT | UPPER | LOWER | HIGH)
NEWLINE = BYTES == 0x0A
LOWERED = np.where(UPPER, BYTES + 32, BYTES).astype(np.uint8)
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=U64)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> U64(32))) * U64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> U64(29))) * U64(0xBF58476D1CE4E5B9)
    return h ^ (h >> U64(32))


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse."""
    steps = np.full(n, base, U64), np.full(n, pow(base, -1, 1 << 64), U64)
    for s in steps:
        s[0] = 1
    return tuple(np.multiply.accumulate(s) for s in steps)


class Sums:
    """Hashes of any range of a sequence in constant time each."""

    def __init__(self, values: np.ndarray, base: int):
        size = 1 << max(10, int(len(values)).bit_length())
        powers, self.inverse = _powers(base, size)
        self.sums = np.zeros(len(values) + 1, U64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def chunks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with the bytes of their texts and the offsets of each; NULL is empty."""
    texts = batch.column(column)
    texts = texts.cast(pa.large_string() if pa.types.is_string(texts.type) else texts.type).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(at, at[low] + CHUNK_BYTES, "right")) - 1)
        yield batch.slice(low, high - low), data[at[low] : at[high]], at[low : high + 1] - at[low]
        low = high


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of True that doesn't cross one of ``offsets``."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    inner = offsets[offsets < len(inside)]
    first[inner] = inside[inner]
    inner = offsets[offsets > 0] - 1
    last[inner] = inside[inner]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def spread_docs(first: np.ndarray) -> np.ndarray:
    """The document of every word, from the first word of every document."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


class Words:
    """Words of a chunk: ``start``, ``end``, ``hash``; ``first`` word of each document and one more."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = BLANK, fold: bool = False):
        self.start, self.end = runs(~blank[data], offsets)
        self.first = np.searchsorted(self.start, offsets)
        self.bytes = Sums((BYTE_CODES[LOWERED] if fold else BYTE_CODES)[data], 0x2545F4914F6CDD1D)
        self.hash = self.bytes.ranges(self.start, self.end)
        self.sums = Sums(self.hash, 0xD1342543DE82EF95)

    def run_hashes(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on, also across documents."""
        at = np.arange(max(0, len(self.hash) - n + 1))
        return self.sums.ranges(at, at + n)

    def room(self) -> np.ndarray:
        """Words from each word to the end of its document."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hash))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal an earlier one, and which equal any other."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


class Lines:
    """Lines of a chunk: ``start``, ``end``, ``doc``; ``first`` line of each document and one more.

    Every text has at least one line, which may be empty.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, words: Words):
        self.data, self.words = data, words
        breaks = np.flatnonzero(data == 0x0A)
        owner = np.searchsorted(offsets, breaks, "right") - 1
        docs = np.arange(len(offsets) - 1)
        self.doc = np.sort(np.concatenate([docs, owner]))
        self.first = np.searchsorted(self.doc, np.arange(len(offsets)))
        self.start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        self.end = np.sort(np.concatenate([breaks, offsets[1:]]))
        self.word_start = np.searchsorted(words.start, self.start)
        self.n_words = np.searchsorted(words.start, self.end) - self.word_start

    def count(self, kind: np.ndarray) -> np.ndarray:
        """Bytes of ``kind``, a table over all byte values, in each line."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(kind[self.data], out=sums[1:])
        return sums[self.end] - sums[self.start]

    def stutters(self) -> np.ndarray:
        """Words in each line that equal the word before them."""
        hashes = self.words.hash
        sums = np.concatenate([[0], np.cumsum(np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)])])
        low = np.minimum(self.word_start + 1, self.word_start + self.n_words)
        return sums[self.word_start + self.n_words] - sums[low]

    def repeats(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their document."""
        hashes = self.words.bytes.ranges(self.start, self.end)
        keys = mix(hashes + (self.end - self.start).astype(U64) * U64(0x9E3779B97F4A7C15) + self.doc.astype(U64) * U64(0xC2B2AE3D27D4EB4F))
        return repeated(keys)[0] & (self.n_words > 0)


def repeat_cover(words: Words, n: int) -> np.ndarray:
    """Words inside a run of ``n`` words that their document holds twice or more."""
    at = np.flatnonzero(words.room() >= n)
    doc = spread_docs(words.first)[at].astype(U64)
    shared = at[repeated(mix(words.sums.ranges(at, at + n) + doc * U64(0xC2B2AE3D27D4EB4F)))[1]]
    edges = np.zeros(len(words.hash) + 1, np.int64)
    edges[shared] += 1
    edges[shared + n] -= 1
    return np.cumsum(edges)[:-1] > 0


def per_doc(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the documents that start at ``first``."""
    sums = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]
