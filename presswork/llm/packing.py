"""Harmonic packing of tokenised documents into training sequences.

A sequence has room for ``capacity`` tokens.  Lengths fall into reciprocal classes:
class j holds lengths of up to capacity / j, and j pieces of it fill a sequence.  A
document longer than a sequence is cut into whole ones and a rest.  The rest is cut
once or twice more where that saves more padding than a cut is worth.  Every task
fills the sequences of its classes by itself, and at its end puts the pieces of the
unfinished ones together, largest first, where they fit best.  So nothing is shuffled.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

CAPACITY = 2048
# Padding, in tokens, that one more cut of a document must save.
CUT_COST = 16
# Tokens that a task holds back before it hands rows on.
BUFFERED_TOKENS = 1 << 20
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern above has it.
LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{4096,}")


@lru_cache(maxsize=2)
def byte_pair_encoding(ranks: str) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file: a token in base 64 and its id on each line."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of ``text``; names of special tokens in it are ordinary text."""
    try:
        return encoding.encode_to_numpy(text)
    except ValueError:  # the pattern can't take a run of millions of blanks
        parts, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            # All of a run is one piece, but for a last blank that leads the next word.
            end = run.end() - (run.end() < len(text))
            parts += [encoding.encode_to_numpy(text[at : run.start()]), encoding._encode_single_piece(text[run.start() : end])]
            at = end
        return np.concatenate([*parts, encoding.encode_to_numpy(text[at:])]).astype(np.uint32)


def class_counts(capacity: int) -> list[int]:
    """Pieces to a sequence in each class: all small numbers, then about 3 % apart."""
    counts = [1]
    while counts[-1] < capacity:
        counts.append(max(counts[-1] + 1, counts[-1] * 33 // 32))
    return [j for j in counts if j <= capacity]


@lru_cache(maxsize=8)
def cutting_plan(capacity: int, cut_cost: int) -> tuple[list[int], list[list[int]]]:
    """For each length up to ``capacity``: the class of a piece, and the pieces to cut a rest into."""
    slots = [(capacity // j, j) for j in reversed(class_counts(capacity))]
    sizes = [size for size, _ in slots]
    classes, costs, pieces = [0], [0.0], [[]]
    for length in range(1, capacity + 1):
        fit = bisect_left(sizes, length)
        j = slots[fit][1]
        best, first = capacity / j - length, length
        for size, k in slots[:fit]:
            cost = cut_cost + capacity / k - size + costs[length - size]
            if cost < best:
                best, first = cost, size
        classes.append(j)
        costs.append(best)
        pieces.append([first, *pieces[length - first]])
    return classes, pieces


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    """A bin for each length, largest first, each into the fullest bin with room for it."""
    bins, room, used = [0] * len(lengths), [], 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[i], 0))
        free, bins[i] = room.pop(at) if at < len(room) else (capacity, used)
        used = max(used, bins[i] + 1)
        insort(room, (free - lengths[i], bins[i]))
    return bins


class Packer:
    """The open sequences of one task, and rows that are ready."""

    def __init__(self, first_id: int, capacity: int, cut_cost: int):
        self.capacity, self.next_id = capacity, first_id
        self.classes, self.pieces = cutting_plan(capacity, cut_cost)
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []
        self.buffered = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        whole, rest = divmod(len(ids), self.capacity)
        start = 0
        for length in [self.capacity] * whole + self.pieces[rest]:
            j = self.classes[length]
            piece = (doc_id, start, length, ids[start : start + length].tobytes(), len(ids))
            self.open.setdefault(j, []).append(piece)
            if len(self.open[j]) == j:
                self.close(self.open.pop(j))
            start += length

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.buffered += offset
        self.next_id += 1

    def finish(self) -> None:
        left = [piece for pieces in self.open.values() for piece in pieces]
        together: dict[int, list[tuple]] = {}
        for piece, at in zip(left, best_fit([piece[2] for piece in left], self.capacity), strict=True):
            together.setdefault(at, []).append(piece)
        for pieces in together.values():
            self.close(pieces)

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [[]] * len(schema)
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
        self.rows, self.buffered = [], 0
        return batch


def pack_documents(docs: DataFrame, ranks: str, end_id: int = 1, capacity: int = CAPACITY, cut_cost: int = CUT_COST) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text): its tokens and its place in a sequence.

    ``ranks`` is the text of a byte-pair rank file.  Every document ends with
    ``end_id``; a NULL or empty text is that token alone.  Columns: doc_id, start (tokens
    of the document before the piece), length, ids (unsigned 32-bit little-endian
    integers), doc_tokens, sequence_id and offset (tokens of the sequence before the
    piece).  The pieces of a document cover it once; those of a sequence leave no gaps.
    Repeated rows and rows without id are packed like others.  Other columns are not
    read.  No rows give no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_pair_encoding(ranks)
        packer, schema = Packer(TaskContext.get().partitionId() << 33, capacity, cut_cost), None
        for batch in batches:
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            schema = pa.schema([("doc_id", batch.schema.field("doc_id").type), *zip(names, kinds, strict=True)])
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                packer.add(doc_id.as_py(), np.append(encode(encoding, text.as_py() or ""), [end_id]).astype("<u4"))
                if packer.buffered > BUFFERED_TOKENS:
                    yield packer.take(schema)
        if schema is not None:
            packer.finish()
            yield packer.take(schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(pack, columns)
