"""Language of a text by string-kernel ridge regression.

The blended spectrum of a text is the set of byte runs of one to four letters that
occur in it; the kernel of two texts is the number of runs they share over the
geometric mean of their numbers of runs.  A Nyström map compares every text with a
few landmark texts only, and one ridge regression for each language scores the
result.  Texts are scored in segments, so that a long one doesn't hold every run,
and a batch of segments takes two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.words import BYTES, DIGIT, HIGH, LOWER, LOWERED, U64, UPPER, chunks

# Hashed runs; bytes of a segment; longest run.
SPECTRUM = 1 << 13
SEGMENT = 4096
RUN = 4
# Training segments of each language; landmarks in all, or two for each language if that is more.
TRAINING_SEGMENTS = 400
LANDMARKS = 128
PENALTY = 1e-3
# Segments of one matrix product, in use and in training.
BLOCK = 128
TRAINING_BLOCK = 4096

SPACED = np.where(UPPER | LOWER | HIGH, LOWERED, 0x20).astype(np.uint32)


def segments(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each segment, and the first segment of each text and one more."""
    n = np.maximum(1, -(-np.diff(offsets) // SEGMENT))
    first = np.concatenate([[0], np.cumsum(n)])
    doc = np.repeat(np.arange(len(n)), n)
    start = offsets[doc] + (np.arange(first[-1]) - first[doc]) * SEGMENT
    return start, np.minimum(start + SEGMENT, offsets[doc + 1]), first


def spectra(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which hashed runs of one to ``RUN`` bytes occur in each of adjacent segments, as 0 or 1."""
    codes = SPACED[data[start[0] : end[-1]]]
    row = np.repeat(np.arange(len(start), dtype=np.int32), end - start)
    found = np.zeros((len(start), SPECTRUM), np.float32)
    run = np.zeros(len(codes), np.uint32)
    for n in range(1, RUN + 1):
        if len(codes) < n:
            break
        run = (run[: len(codes) - n + 1] << np.uint32(8)) | codes[n - 1 :]
        inside = row[: len(run)] == row[n - 1 :]
        bucket = ((run.astype(U64) + U64(n << 40)) * U64(0x9E3779B97F4A7C15)) >> U64(51)
        found[row[: len(run)][inside], bucket[inside].astype(np.int64)] = 1
    return found


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared runs of every row of ``a`` and of ``b``, normalised; 0 for empty ones."""
    sizes = np.sqrt(np.outer(np.maximum(a.sum(axis=1), 1), np.maximum(b.sum(axis=1), 1)))
    return (a @ b.T) / sizes


@dataclass(frozen=True)
class LanguageModel:
    """Spectra of the landmarks and one column of weights for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, found: np.ndarray) -> np.ndarray:
        return kernel(found, self.landmarks.astype(np.float32)) @ self.weights


def unpacked(bits: np.ndarray) -> np.ndarray:
    return np.unpackbits(bits, axis=1).astype(np.float32)


def fit(bits: np.ndarray, labels: list[str]) -> LanguageModel:
    """One-versus-rest ridge regression on the kernels with evenly chosen landmarks.

    ``bits`` has a packed spectrum in each row.  They are unpacked in blocks, which take
    far less memory than all at once.
    """
    languages, own = np.unique(np.array(labels, object), return_inverse=True)
    # Rows come in no order of content, so the first of each language are a fair choice.
    sizes, order = np.bincount(own), np.argsort(own, kind="stable")
    turn = np.zeros(len(own), np.int64)
    turn[order] = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    chosen = np.lexsort((own, turn))[: max(LANDMARKS, 2 * len(languages))]
    landmarks = unpacked(bits[chosen])
    left = PENALTY * (kernel(landmarks, landmarks).astype(np.float64) + 1e-3 * np.eye(len(chosen)))
    right = np.zeros((len(chosen), len(languages)))
    for k in range(0, len(own), TRAINING_BLOCK):
        part = own[k : k + TRAINING_BLOCK]
        near, share = kernel(unpacked(bits[k : k + TRAINING_BLOCK]), landmarks).astype(np.float64), 1 / sizes[part][:, None]
        left += near.T @ (near * share)
        right += near.T @ (np.where(part[:, None] == np.arange(len(languages)), 1.0, -1.0) * share)
    return LanguageModel(languages.tolist(), landmarks.astype(np.uint8), np.linalg.solve(left, right).astype(np.float32))


def _spectra_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One segment of each text, from its middle, as packed bits."""
    for batch in batches:
        for part, data, offsets in chunks(batch, "text"):
            start, end, first = segments(offsets)
            rows = []
            for k in ((first[:-1] + first[1:] - 1) // 2).tolist():
                rows.append(np.packbits(spectra(data, start[k : k + 1], end[k : k + 1])[0].astype(bool)).tobytes())
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(rows, pa.binary())], ["lang", "bits"])


def train(docs: DataFrame) -> LanguageModel | None:
    """Fit to a sample of ``docs`` (doc_id, text, lang); None if no text has a language.

    About ``TRAINING_SEGMENTS`` different texts of every language are chosen by a hash of the
    text, and one segment of each is used.
    """
    known = docs.filter("lang IS NOT NULL AND trim(text) != ''").select("lang", "text")
    share = F.least(F.lit(1.0), F.lit(TRAINING_SEGMENTS) / F.approx_count_distinct("text"))
    bounds = known.groupBy("lang").agg((share * (1 << 30)).alias("bound"))
    chosen = known.join(F.broadcast(bounds), "lang").filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("bound"))
    chosen = chosen.select("lang", "text").dropDuplicates(["text", "lang"])
    rows = chosen.mapInArrow(_spectra_of, "lang string, bits binary").orderBy(F.xxhash64("bits"), "lang").collect()
    if not rows:
        return None
    return fit(np.stack([np.frombuffer(r.bits, np.uint8) for r in rows]), [r.lang for r in rows])


def has_letters(data: np.ndarray) -> bool:
    """Whether UTF-8 text holds a letter of any script."""
    if (LOWER | UPPER)[data].any():
        return True
    return bool(HIGH[data].any()) and any(c.isalpha() for c in data.tobytes().decode("utf-8", "replace"))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs`` (doc_id, text).

    A text's scores are the means of its segments', weighted by length.  A NULL text,
    or one without letters, is ``und`` with score 0, as is every text without a model.
    Repeated rows, and rows without id, each get their row.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                start, end, first = segments(offsets)
                if model is None:
                    best, score = np.zeros(len(part), np.int64), np.zeros(len(part))
                else:
                    blocks = range(0, len(start), BLOCK)
                    found = np.concatenate([model.scores(spectra(data, start[k : k + BLOCK], end[k : k + BLOCK])) for k in blocks])
                    length = np.maximum(end - start, 1)[:, None].astype(np.float64)
                    means = np.add.reduceat(found * length, first[:-1]) / np.add.reduceat(length, first[:-1])
                    best, score = means.argmax(axis=1), np.clip((means.max(axis=1) + 1) / 2, 0, 1).round(5)
                letters = [model is not None and has_letters(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                names = [model.languages[k] if ok else "und" for k, ok in zip(best.tolist(), letters, strict=True)]
                arrays = [part.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
