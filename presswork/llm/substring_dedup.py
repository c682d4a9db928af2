"""Remove passages that an earlier document has already.

A passage is a window of ``window`` consecutive words.  Windows are found by doubling,
level by level: short runs that more than one document holds are extended to twice
their length, those of them that repeat again are doubled in turn, and so on up to
whole windows.  All other runs are dropped before anything else is kept of them.

Not every run needs a row.  On each level, a window is represented by the run with the
least hash among those inside it, a choice that depends on the window's words alone, so
equal windows meet at equal runs.  Neighbouring windows with the same runs form a
span.  A span that an earlier document holds word for word is removed as it is;
where a repeated run stands in different surroundings, the spans' single windows
are compared, each identified by the hashes of its two halves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.tables import written
from presswork.llm.words import U64, Words, chunks, spread_docs

KEYS = ["doc_id", "text_key"]
# Shorter runs are too common to rule anything out.
LEAST_RUN = 12


def run_lengths(window: int) -> list[int]:
    """Words of the runs on each level below ``window``, shortest first."""
    lengths = [(window + 1) // 2]
    while (lengths[0] + 1) // 2 >= LEAST_RUN:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def least_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the least of ``width`` hashes from each position on; the first wins ties."""
    low = (hashes & U64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=U64)
    reach = 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:]) if len(low) > reach else low[:0]
        reach *= 2
    if width > reach:
        low = np.minimum(low[: -(width - reach)], low[width - reach :]) if len(low) > width - reach else low[:0]
    return (low & U64(0xFFFFFFFF)).astype(np.int64)


def spans_of(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Document, first window, number of windows and span hash of every span, then its run's hash on each level."""
    levels = [(words.run_hashes(n), n) for n in run_lengths(window)]
    least = [least_runs(hashes, window - n + 1) for hashes, n in levels]
    starts = np.flatnonzero(words.room()[: len(least[0])] >= window)
    if not len(starts):
        return (np.zeros(0, np.int64),) * (4 + len(levels))
    runs = [low[starts] for low in least]
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] != starts[:-1] + 1
    for run in runs:
        new[1:] |= run[1:] != run[:-1]
    at = np.flatnonzero(new)
    n = np.diff(np.append(at, len(starts)))
    start = starts[at]
    doc = spread_docs(words.first)[start]
    span = words.sums.ranges(start, start + n + window - 1)
    return doc, start - words.first[doc], n, span.view(np.int64), *[hashes[run[at]].view(np.int64) for (hashes, _), run in zip(levels, runs, strict=True)]


def find_spans(window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                doc, start, n, span, *runs = spans_of(Words(data, offsets), window)
                ids = [part.column(k).take(pa.array(doc)) for k in KEYS]
                yield pa.RecordBatch.from_arrays(
                    [*ids, *map(pa.array, (start.astype(np.int32), n.astype(np.int32), span, *runs))],
                    [*KEYS, "start", "n", "span", *[f"run{words}" for words in run_lengths(window)]],
                )

    return scan


def open_windows(window: int):
    """The windows of the given ``spans`` (structs of start and n) of each text."""
    half = (window + 1) // 2

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                words = Words(data, offsets)
                hashes = words.run_hashes(half).view(np.int64)
                spans = part.column("spans")
                doc = np.repeat(np.arange(len(part)), spans.value_lengths().to_numpy(zero_copy_only=False))
                flat = spans.flatten()
                start = flat.field("start").to_numpy().astype(np.int64) + words.first[doc]
                n = flat.field("n").to_numpy().astype(np.int64)
                first = np.repeat(start - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                doc = np.repeat(doc, n)
                ids = [part.column(k).take(pa.array(doc)) for k in KEYS]
                place = (first - words.first[doc]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*ids, *map(pa.array, (place, hashes[first], hashes[first + window - half]))],
                    [*KEYS, "start", "left", "right"],
                )

    return scan


def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kept words of each text, joined by one space, after its ``passages`` are gone."""
    for batch in batches:
        for part, data, offsets in chunks(batch, "text"):
            n_words, n_removed, kept, digests = [], [], [], []
            raw = data.tobytes()
            passages = part.column("passages")
            for i in range(len(part)):
                words = raw[offsets[i] : offsets[i + 1]].split()
                total = len(words)
                if passages[i].is_valid:
                    left, done = [], 0
                    for start, length in sorted((p["start"], p["length"]) for p in passages[i].as_py()):
                        left += words[done:start]
                        done = max(done, start + length)
                    words = left + words[done:]
                text = b" ".join(words)
                n_words.append(total)
                n_removed.append(total - len(words))
                kept.append(text)
                digests.append(hashlib.sha256(text).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(n_words, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``passages`` (structs of start and length, in words) that an earlier document holds.

    A row per document with at least one, by doc_id and ``text_key``.  ``docs`` has
    doc_id, text and text_key, a hash of the text.  Earlier means a smaller doc_id;
    rows without doc_id are neither earlier nor later than others.
    """
    spark_type = docs.schema["doc_id"].dataType.simpleString()
    ids = f"doc_id {spark_type}, text_key long"
    docs = docs.select(*KEYS, "text").filter("doc_id IS NOT NULL")
    levels = [f"run{words}" for words in run_lengths(window)]
    # Texts are scanned twice for the first level: most runs stand in one document only,
    # so storing all spans costs more.
    found = docs.mapInArrow(find_spans(window), f"{ids}, start int, n int, span long, {', '.join(f'{run} long' for run in levels)}")
    for run in levels:
        runs = found.groupBy(run).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        runs = written(runs.filter("high > low").select(run), "repeated-runs")
        found = written(found.join(runs, run, "left_semi"), "repeated-spans")
    found = found.select(*KEYS, "start", "n", "span", F.col(levels[-1]).alias("run"))
    # One row per different span: its earliest occurrence, and whether others follow.
    spans = found.groupBy("run", "span").agg(
        F.min(F.struct(*KEYS, "start", "n")).alias("origin"), F.max("doc_id").alias("last")
    )
    spans = written(spans, "distinct-spans")
    whole = (
        found.join(spans.filter("last > origin.doc_id"), ["run", "span"])
        .filter("doc_id > origin.doc_id")
        .select(*KEYS, "start", (F.col("n") + window - 1).alias("length"))
    )
    mixed = (
        spans.groupBy("run")
        .agg(F.count("*").alias("n"), F.min("origin.doc_id").alias("low"), F.max("origin.doc_id").alias("high"))
        .filter("n > 1 AND high > low")
    )
    # A document may hold its span at several places, and each must go if an earlier one has its windows.
    unclear = spans.join(mixed.select("run"), "run").select("run", "span", "origin.doc_id")
    unclear = found.join(unclear, ["run", "span", "doc_id"])
    unclear = written(unclear.groupBy(*KEYS).agg(F.collect_set(F.struct("start", "n")).alias("spans")), "unclear-spans")
    windows = docs.join(unclear, KEYS).select(*KEYS, "text", "spans")
    windows = written(windows.mapInArrow(open_windows(window), f"{ids}, start int, left long, right long"), "windows")
    first = windows.groupBy("left", "right").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    single = (
        windows.join(first.filter("last > first"), ["left", "right"])
        .filter("doc_id > first")
        .select(*KEYS, "start", F.lit(window).alias("length"))
    )
    return whole.union(single).groupBy(*KEYS).agg(F.collect_set(F.struct("start", "length")).alias("passages"))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and kept_text of every document.

    Words are runs without ASCII white space.  Every word inside a window that also
    starts in a document with a smaller doc_id goes; windows are judged on the
    given texts, not on what is left of them.  NULL and empty texts have no words;
    a text of fewer than ``window`` words stays whole.  Repeated rows share their
    doc_id, so they don't remove each other.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    passages = written(repeated_passages(keyed, window), "passages")
    joined = keyed.join(passages, KEYS, "left").select("doc_id", "text", "passages")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(
        cut_passages, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
