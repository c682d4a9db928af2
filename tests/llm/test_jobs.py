"""Every column of the document jobs, against plain Python over small stored tables with odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from presswork.llm import jobs

BLANK_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def blank_words(text):
    return BLANK_WORDS.findall(text or "")


def letter_words(text):
    return LETTER_WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_documents(rng: random.Random) -> list:
    """Prose with shared passages, license lines, repeated lines, benchmark text, copies and odd texts."""
    vocabulary = [f"{stem}{end}" for stem in "stone river cloud étage Öl 漢字 x# <b> Mill".split() for end in ("", "s", ",", "7", "|")]

    def prose(n: int) -> str:
        return "".join(w + rng.choice([" ", " ", " ", "\n", "\t", "\x0b", " ", " - "]) for w in rng.choices(vocabulary, k=n))

    passages = [prose(rng.randrange(45, 130)) for _ in range(6)]
    lines = ["Under the MIT license.", "APACHE License, Version 2.0", "cc-by-nc CC BY NC", "under the\nmit-license", "\n| home | about |\n"]
    texts = [None, "", " \n\t", "word", "\x1c\x85", "same line\n" * 12, "one two three " * 40, prose(20_000)]
    for _ in range(150):
        parts = [prose(rng.randrange(1, 120)) for _ in range(rng.randrange(1, 4))]
        parts += rng.choices(passages, k=rng.choice([0, 0, 1, 2])) + rng.choices(lines, k=rng.choice([0, 0, 1, 3]))
        rng.shuffle(parts)
        texts.append(" ".join(parts))
    return [*texts, *texts[20:30]]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(21)
    folder = tmp_path_factory.mktemp("texts")
    texts = made_up_documents(rng)
    ids = rng.sample(range(10_000), len(texts))
    sources = rng.choices(["web", "Web", "books", "é", None], [60, 3, 20, 10, 7], k=len(texts))
    docs = [(i, t, "en", s, len(t or "")) for i, t, s in zip(ids, texts, sources, strict=True)]
    items = [(k, " ".join(letter_words(texts[k + 20])[5 : 5 + n]).upper()) for k, n in enumerate([13, 14, 40, 9, 1, 25, 100])]
    items += [(50, None), (51, ""), (52, items[0][1]), (100, "never seen anywhere at all")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), sorted(docs), items


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_repeated_passages(spark, tables):
    data_dir, docs, _ = tables
    found, first = by_id(jobs.substring_removal(spark, data_dir)), {}
    for i, text, *_ in docs:
        words, cut = blank_words(text), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                cut.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in cut)
        assert tuple(found.pop(i)) == (i, len(words), len(cut), hashlib.sha256(kept.encode()).hexdigest())
    assert not found


def test_quality_figures(spark, tables):
    data_dir, docs, _ = tables
    found = by_id(jobs.quality_screen(spark, data_dir))
    for i, text, *_ in docs:
        words, lines = blank_words(text), [line for line in (text or "").split("\n") if blank_words(line)]
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts = Counter(runs)
        again = {at for k, run in enumerate(runs) if counts[run] > 1 for at in range(k, k + 8)}
        r = found.pop(i)
        figures = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == figures
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert not found


def test_license_places(spark, tables):
    data_dir, docs, _ = tables
    found = by_id(jobs.license_labels(spark, data_dir))
    for i, text, *_ in docs:
        words = letter_words(text)
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts, base = [k for k, _ in places], {label for _, label in places}
        r = found.pop(i)
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(base)) and base <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert r.labels == ",".join(sorted(set(r.labels.split(","))))
    assert not found


def test_benchmark_hits(spark, tables):
    data_dir, docs, items = tables
    windows = {}
    for item, text in items:
        words = letter_words(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(item)
    found = by_id(jobs.benchmark_overlap(spark, data_dir))
    for i, text, *_ in docs:
        words, hit, held = letter_words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if own := windows.get(tuple(words[k : k + n])):
                    hit.update(range(k, k + n))
                    held |= own
        digest = hashlib.sha256(",".join(sorted(map(str, held))).encode()).hexdigest()
        assert tuple(found.pop(i))[:6] == (i, len(words), len(hit), len(held), digest, bool(hit) and 20 * len(hit) >= len(words))
    assert not found


def test_mixed_words(spark, tables):
    data_dir, docs, _ = tables
    sizes = Counter()
    for _, text, _, source, _ in docs:
        sizes[source] += len(blank_words(text))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, (s or "").encode())), [5, 2, 1] * 9))
    targets, left = {}, sum(sizes.values())
    while open_sources := {s: left * weights[s] / sum(weights[o] for o in sizes if o not in targets) for s in sizes if s not in targets}:
        full = {s: 3 * sizes[s] for s, share in open_sources.items() if share > 3 * sizes[s]} or open_sources
        targets |= full
        left -= sum(full.values())
    found, taken = by_id(jobs.source_mix(spark, data_dir)), Counter()
    for i, text, _, source, _ in docs:
        r, n = found.pop(i), len(blank_words(text))
        assert (r.size, r.source_size) == (n, sizes[source]) and r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 3 * n
        taken[source] += r.taken
    assert not found
    assert all(abs(taken[s] - targets[s]) <= max(5, 0.01 * targets[s]) for s in sizes)


def test_shards_and_slots(spark, tables):
    data_dir, docs, _ = tables
    found = by_id(jobs.training_shards(spark, data_dir))
    slots = sorted((r.shard, r.slot) for r in found.values())
    counts = Counter(shard for shard, _ in slots)
    assert slots == [(shard, k) for shard in sorted(counts) for k in range(counts[shard])] and set(counts) <= set(range(24))
    for i, text, *_ in docs:
        r, data = found.pop(i), (text or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 8, zlib.crc32(data), "key") and r.grown_shard in (r.shard, 24)
    assert not found


def test_near_copies_are_found_at_the_stated_similarity(spark, tmp_path):
    """Made-up originals with copies of 1 to 8 changed words: pairs of 0.8 or more belong together, others don't."""
    rng = random.Random(17)
    texts = []
    for _ in range(150):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 300))]
        texts.append(words)
        for _ in range(rng.randrange(4)):
            copy = words.copy()
            for at in rng.sample(range(len(words)), rng.randrange(1, 9)):
                copy[at] = f"edit{rng.randrange(10**6)}"
            texts.append(copy)
    spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    runs = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    found = by_id(jobs.near_duplicates(spark, str(tmp_path)))
    copies = [i for i, c in enumerate(expected) if c != i]
    assert len(copies) > 100 and sum(found[i].class_id == expected[i] for i in copies) >= 0.95 * len(copies)
    assert all(found[i].class_id == i and found[i].kept for i, c in enumerate(expected) if c == i)
