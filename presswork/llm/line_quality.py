"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its evidence is the shape of the line and of both its
neighbours: lengths, capitals, digits, symbols, marks and repeats.  Transition
weights tie adjacent lines together.  The forward-backward algorithm gives each
line its probability of being good, and their mean, weighted by length, is the
score of the document.  Training lines carry the label of their document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.tables import sampled
from presswork.llm.words import BYTES, DIGIT, HIGH, LOWER, UPPER, Lines, Words, chunks, repeat_cover

# Bounds of the training sample: labelled documents, and neighbouring lines of each.
# Their features take up to 80 MB.
TRAINING_DOCS = 6_000
TRAINING_LINES = 64
STEPS = 300
RATE = 0.05
PENALTY = 1e-4
# Least score of a good document.
THRESHOLD = 0.7

GROUPS = {
    "letters": LOWER | UPPER | HIGH,
    "capitals": UPPER,
    "digits": DIGIT,
    "symbols": np.isin(BYTES, list(b"#*$%&<>=_~^\\{}[]")),
    "bars": BYTES == ord("|"),
    "shouts": BYTES == ord("!"),
    "stops": np.isin(BYTES, list(b".?")),
    "pauses": np.isin(BYTES, list(b",;:")),
    "links": np.isin(BYTES, list(b"/@")),
}


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Lines]:
    """One row of features for every line, its neighbours' included."""
    words = Words(data, offsets)
    lines = Lines(data, offsets, words)
    n, size = lines.n_words, lines.end - lines.start
    covered = np.concatenate([[0], np.cumsum(repeat_cover(words, 4))])
    columns = [
        np.log1p(n),
        size / np.maximum(n, 1) / 8,
        n == 0,
        n <= 3,
        lines.repeats(),
        lines.stutters() / np.maximum(n, 1),
        (covered[lines.word_start + n] - covered[lines.word_start]) / np.maximum(n, 1),
    ]
    columns += [lines.count(kind) / np.maximum(n if name not in ("letters", "capitals") else size, 1) for name, kind in GROUPS.items()]
    own = np.minimum(np.column_stack(columns), 8).astype(np.float32)
    own = np.column_stack([own, np.ones(len(own), np.float32)])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[lines.first[:-1]] = 0
    after[lines.first[1:] - 1] = 0
    return np.column_stack([own, before, after]), lines


@dataclass(frozen=True)
class LineModel:
    """Weights of the features for "good", and of the step from a label to the next."""

    weights: np.ndarray
    steps: np.ndarray


def forward_backward(model: LineModel, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected counts of all label steps.

    The chains of all documents advance together, longest first.
    """
    good = np.clip(features @ model.weights, -30, 30).astype(np.float64)
    emit = np.column_stack([1 / (1 + np.exp(good)), 1 / (1 + np.exp(-good))])
    steps = np.exp(model.steps)
    sizes = np.diff(first)
    heads = first[:-1][np.argsort(-sizes, kind="stable")]
    active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(1, sizes.max(initial=0) + 1))
    ahead, back = emit.copy(), np.ones_like(emit)
    for t, n in enumerate(active[1:].tolist(), 1):
        at = heads[:n] + t
        now = (ahead[at - 1] @ steps) * emit[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t, n in reversed(list(enumerate(active[1:].tolist(), 1))):
        at = heads[:n] + t
        now = (emit[at] * back[at]) @ steps.T
        back[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    inner = np.delete(np.arange(len(emit)), first[:-1])
    pairs = ahead[inner - 1][:, :, None] * steps * (emit[inner] * back[inner])[:, None, :]
    return both[:, 1] / both.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> LineModel:
    """Maximise the penalised likelihood of line ``labels`` (0 or 1) by Adam steps."""
    width = features.shape[1]
    inner = np.delete(np.arange(len(labels)), first[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
    theta, mean, power = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, STEPS + 1):
        p, expected = forward_backward(LineModel(theta[:width], theta[width:].reshape(2, 2)), features, first)
        slope = np.concatenate([features.T @ (labels - p), (seen - expected).ravel()]) / max(1, len(labels)) - PENALTY * theta
        mean, power = 0.9 * mean + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        theta = theta + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:width], theta[width:].reshape(2, 2))


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in chunks(batch, "text"):
            features, lines = line_features(data, offsets)
            rows = []
            for k, (first, end) in enumerate(zip(lines.first[:-1].tolist(), lines.first[1:].tolist(), strict=True)):
                room = max(0, end - first - TRAINING_LINES)
                start = first + zlib.crc32(data[offsets[k] : offsets[k + 1]]) % (room + 1)
                rows.append(features[start : min(end, start + TRAINING_LINES)].tobytes())
            yield pa.RecordBatch.from_arrays([part.column("label").cast(pa.int32()), pa.array(rows, pa.binary())], ["label", "features"])


def train(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit the field to a sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, label 0 or 1).

    At most about ``TRAINING_DOCS`` documents, chosen by a hash of their id, are used, and
    of each a run of ``TRAINING_LINES`` lines, anywhere by a hash of the text.  Without labels all scores are 0.5.
    """
    chosen = sampled(labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label")), TRAINING_DOCS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = texts.select("doc_id", "text", "label").sort("doc_id").select("text", "label").mapInArrow(_features_of, "label int, features binary").collect()
    width = line_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    parts = [np.frombuffer(r.features, np.float32).reshape(-1, width) for r in rows]
    sizes = np.array([len(p) for p in parts], np.int64)
    if not len(sizes):
        return LineModel(np.zeros(width), np.zeros((2, 2)))
    return fit(np.concatenate(parts), np.concatenate([[0], np.cumsum(sizes)]), np.repeat([r.label for r in rows], sizes))


def document_scores(model: LineModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean probability of the lines of each text, weighted by length."""
    features, lines = line_features(data, offsets)
    good, _ = forward_backward(model, features, lines.first)
    weight = (lines.end - lines.start + 1).astype(np.float64)
    return np.clip(np.add.reduceat(weight * good, lines.first[:-1]) / np.add.reduceat(weight, lines.first[:-1]), 0, 1).round(9)


def score_texts(docs: DataFrame, model: LineModel) -> DataFrame:
    """doc_id and ``score``, from 0 to 1, of every row of ``docs`` (doc_id, text).

    NULL counts as an empty text, which is one empty line.  Equal texts get equal
    scores.  Repeated rows, and rows without id, each get their row.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(document_scores(model, data, offsets))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: LineModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` whose text scores ``threshold`` or more; all columns stay."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                yield part.filter(pa.array(document_scores(model, data, offsets) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
