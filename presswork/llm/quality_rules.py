"""Clean texts line by line, then reject those that lose too much text.

Each line is judged alone, before anything is decided about its document:

* symbols: one of ``#*$%&|<>`` for every two words or more;
* shouting: most letters are capitals, with an exclamation mark for every two words;
* navigation: short entries between bars, arrows or bullets, or an entry alone;
* punctuation: over ``RUN_ON_WORDS`` words without any sentence or clause mark;
* stutter: half of the words or more equal the word before them;
* boilerplate: a short line with a phrase of site furniture, such as a cookie notice.

Failing lines are removed.  A document goes if less than ``MIN_KEPT`` of its words
are left, or if it fails the base rules: too few words, or too many in passages
that it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from presswork.llm.words import BLANK, BYTES, HIGH, LOWER, LOWERED, UPPER, Lines, Words, chunks, per_doc, repeat_cover

MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_REPEATED = 0.3
MIN_KEPT = 0.5
RUN_ON_WORDS = 60
BOILERPLATE_WORDS = 25
ENTRY_WORDS = 4

SYMBOLS = np.isin(BYTES, list(b"#*$%&|<>"))
MARKS = np.isin(BYTES, list(b".,;:!?"))
STOPS = np.isin(BYTES, list(b".!?:;,\"')"))
BARS = np.isin(BYTES, list(b"|>"))
SHOUTS = BYTES == ord("!")
CODE_POINTS = ~BLANK & ~((BYTES >= 0x80) & (BYTES < 0xC0))

# Phrases of site furniture, in lower case.
BOILERPLATE = [
    "all rights reserved", "accept cookies", "accept all cookies", "uses cookies", "cookie policy", "cookie settings",
    "privacy policy", "terms of use", "terms of service", "terms and conditions", "enable javascript", "click here",
    "read more", "sign in", "sign up", "log in", "login", "subscribe now", "subscribe to our", "share this", "share on",
    "follow us", "back to top", "skip to content", "lorem ipsum", "page not found", "add to cart", "add to basket",
    "powered by", "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados",
]


def places(text: bytes, phrase: bytes) -> Iterator[int]:
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, kept_words long, clean_text string"
)


def failing_lines(lines: Lines) -> np.ndarray:
    """Lines that a line rule removes; lines without words never fail."""
    n, size = lines.n_words, lines.end - lines.start
    shouts, upper, lower = lines.count(SHOUTS), lines.count(UPPER), lines.count(LOWER | HIGH)
    ends = np.zeros(len(n), bool)
    some = n > 0
    last = lines.words.end[(lines.word_start + n - 1)[some]] - 1
    ends[some] = STOPS[lines.data[last]] | HIGH[lines.data[last]]
    failed = 2 * lines.count(SYMBOLS) >= n
    failed |= (2 * shouts >= n) & (upper > lower) & (n > 2)
    failed |= (ENTRY_WORDS * lines.count(BARS) >= n) & (lines.count(BARS) > 0)
    failed |= (n <= ENTRY_WORDS) & ~ends
    failed |= (n > RUN_ON_WORDS) & (lines.count(MARKS) == 0) & (lines.count(HIGH) * 2 < size)
    failed |= (2 * lines.stutters() >= n) & (n > 2)
    folded = LOWERED[lines.data].tobytes()
    hits = np.array([at for phrase in BOILERPLATE for at in places(folded, phrase.encode())], np.int64)
    at = np.searchsorted(lines.start, hits, "right") - 1
    failed[at[n[at] <= BOILERPLATE_WORDS]] = True
    return failed & some


def judge_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in chunks(batch, "text"):
            words = Words(data, offsets)
            lines = Lines(data, offsets, words)
            n_words = np.diff(words.first)
            n_repeat = per_doc(repeat_cover(words, REPEAT_WORDS), words.first)
            failed = failing_lines(lines)
            kept_words = per_doc(np.where(failed, 0, lines.n_words), lines.first)
            base_failed = (n_words < MIN_WORDS) | (n_repeat > MAX_REPEATED * n_words + 1e-9)
            kept = ~base_failed & (kept_words >= MIN_KEPT * n_words)
            raw, texts = data.tobytes(), []
            for low, high in zip(lines.first[:-1].tolist(), lines.first[1:].tolist(), strict=True):
                good = low + np.flatnonzero(~failed[low:high])
                texts.append(b"\n".join(raw[a:b] for a, b in zip(lines.start[good].tolist(), lines.end[good].tolist(), strict=True)))
            columns = [
                n_words,
                per_doc(lines.count(CODE_POINTS), lines.first),
                per_doc(lines.count(SYMBOLS), lines.first),
                per_doc(lines.repeats(), lines.first),
                n_repeat,
                base_failed,
                kept,
                kept_words,
            ]
            arrays = [part.column("doc_id"), *map(pa.array, columns), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *(c.split()[0] for c in COLUMNS.split(", "))])


def screen_texts(docs: DataFrame) -> DataFrame:
    """Rule figures, verdict and cleaned text of every row of ``docs`` (doc_id, text).

    ``word_chars`` counts the characters of words, ``n_dup_lines`` lines equal to an
    earlier one, ``n_repeat_words`` words in runs of eight that the text repeats,
    ``kept_words`` words of lines that pass.  A NULL or empty text has no words and
    fails the base rules; its cleaned text is empty.  Repeated rows, and rows
    without id, each get their row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge_texts, f"doc_id {kind}, {COLUMNS}")
