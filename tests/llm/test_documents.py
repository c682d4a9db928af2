"""Every document operator on small tables with odd rows, against plain Python."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from presswork.llm import decontamination, language, licenses, line_quality, mixing, near_dedup, quality_rules, sharding, substring_dedup

BLANK_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, shard int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta omega sigma kappa theta lambda river stone cloud".split()) + str(rng.randrange(90)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: prose, an exact and a near copy, a shared passage, junk, NULL, empty and very long ones."""
    rng = random.Random(5)
    texts = [sentence(rng, 80) for _ in range(12)]
    words = texts[0].split()
    texts += [texts[0], " ".join([*words[:40], "changed", *words[41:]]), sentence(rng, 20) + " " + " ".join(texts[1].split()[5:70])]
    texts += [None, "", " \n\t ", "short", "one line. " * 30, "\n".join(["A | b | c"] * 9), "x### y### " * 30, sentence(rng, 30_000), "été Öl 漢字 " * 9]
    out = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", "mine", 7) for i, t in enumerate(texts)]
    return [*out, out[3], (None, "no id here", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def without_repeats(rows):
    """What is left of (doc_id, text) rows, in order of doc_id, by comparing every window."""
    seen, expected = {}, set()
    for i, text in rows:
        words = BLANK_WORDS.findall(text or "")
        cut = set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k : k + 50]), i) < i:
                cut.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in cut)
        expected.add((i, len(words), len(cut), hashlib.sha256(kept.encode()).hexdigest()))
    return expected


def test_repeated_passages_are_cut(docs, rows, nothing):
    found = {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in substring_dedup.remove_repeats(docs.filter("doc_id IS NOT NULL")).collect()}
    assert found == without_repeats([r[:2] for r in rows if r[0] is not None])
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_a_passage_goes_from_every_place_in_a_document(spark):
    rng = random.Random(12)
    passage, other = sentence(rng, 60), sentence(rng, 60)
    texts = [(1, passage), (2, " ".join([passage] * 5)), (3, f"{other} {sentence(rng, 9)}")]
    texts += [(4, f"{sentence(rng, 9)} {other} {tail}") for tail in ("one end", "another end")]
    found = substring_dedup.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in found} == {1: 0, 2: 300, 3: 0, 4: 60}
    assert {tuple(r)[:4] for r in found} == without_repeats(texts)


def test_line_rules_count_and_clean(docs, rows, nothing):
    found = quality_rules.screen_texts(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, text, *_ in rows:
        words = BLANK_WORDS.findall(text or "")
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        r = by_id[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert by_id[1].kept and by_id[1].clean_text == rows[1][1]
    assert quality_rules.screen_texts(nothing).count() == 0


def test_failing_lines_leave_the_text(spark):
    prose = "This sentence is long enough to be taken as the prose of a page, with a full stop. " * 3
    text = f"Home | News | Sport | More\n{prose}\nWe use cookies. Read our cookie policy.\n{prose}2"
    kept = quality_rules.screen_texts(spark.createDataFrame([("a", text)], "doc_id string, text string")).first()
    assert kept.clean_text.split("\n") == [prose, f"{prose}2"]


def test_near_copies_share_a_class(docs, nothing):
    classes = near_dedup.near_duplicate_classes(docs)
    found = {r.doc_id: r.class_id for r in classes.collect()}
    assert found[12] == found[13] == 0
    assert found[16] == found[16] and found[15] == 15 and found[None] is None
    assert found[14] == 14 and found[1] == 1
    kept = near_dedup.keep_one_of_each(docs, classes)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and not {12, 13} & set(ids) and {0, 3, 15, None} <= set(ids)
    assert near_dedup.near_duplicate_classes(nothing).count() == 0


def test_many_texts_around_a_common_passage_stay_apart(spark):
    rng = random.Random(8)
    passage = sentence(rng, 60)
    texts = [(i, f"{passage} {sentence(rng, 40)}") for i in range(60)]
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert all(r.class_id == r.doc_id for r in found)


def test_blocks_link_what_pairwise_alignment_links(spark):
    rng = random.Random(9)
    base = sentence(rng, 100).split()
    texts = []
    for i in range(300):
        own = base.copy()
        for k in rng.sample(range(100), rng.choice([1, 2, 6, 9])):
            own[k] = f"edit{rng.randrange(10**6)}"
        texts.append((i, " ".join(own)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    members = docs.select("doc_id", docs["doc_id"].alias("class_id"))
    shared = near_dedup.rare_runs(members, docs)
    links = near_dedup.block_links(shared.join(near_dedup.split_buckets(shared, 0), ["band", "key"]), docs)
    found = {r.doc_id: r.class_id for r in near_dedup.components(near_dedup.written(links, "links")).collect()}
    runs = [[" ".join(t.split()[k : k + 5]) for k in range(96)] for _, t in texts]
    classes = list(range(300))
    for a in range(300):
        for b in range(a):
            same = len(set(runs[a]) & set(runs[b]))
            if same / (192 - same) >= 0.8 and classes[a] != classes[b]:
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    assert 1 < len(set(classes)) < 300
    assert [found.get(i, i) for i in range(300)] == classes


def test_line_chains_learn_and_score(spark, docs, rows, nothing):
    rng = random.Random(3)
    good = [(i, "\n".join(sentence(rng, 12) for _ in range(4))) for i in range(0, 120, 2)]
    bad = [(i, "\n".join("| ".join(sentence(rng, 1) for _ in range(6)) for _ in range(4))) for i in range(1, 120, 2)]
    texts = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)] + [(3, 0), (None, 1), (5, None)], "doc_id long, label int")
    model = line_quality.train(texts, labels)
    held_out = [(r.doc_id, r.score) for r in line_quality.score_texts(texts, model).collect() if r.doc_id >= 80]
    assert all((score > 0.7) == (i % 2 == 0) for i, score in held_out)
    assert line_quality.keep_good(texts, model).count() == 60
    assert all(0 <= r.score <= 1 for r in line_quality.score_texts(docs, model).collect())
    assert line_quality.score_texts(docs, model).count() == len(rows)
    untrained = line_quality.train(nothing, labels)
    assert {r.score for r in line_quality.score_texts(docs, untrained).collect()} == {0.5}


def test_license_notices(spark, docs, rows):
    notices = [
        (1, "Released under the MIT License.", ["mit"], ["mit"], 1, 1),
        (2, "GNU Lesser General Public License, version 3", [], ["lgpl-3"], 0, None),
        (3, "see cc-by-nc, Apache License Version 2.0; CC BY NC", ["apache-2", "cc-by-nc"], ["apache-2", "cc-by-nc"], 3, 1),
        (4, "komm mit, license", [], [], 0, None),
    ]
    found = licenses.label_licenses(spark.createDataFrame([n[:2] for n in notices], "doc_id long, text string")).collect()
    got = [(r.doc_id, r.base_labels, r.labels, r.n_base, r.first_word) for r in sorted(found)]
    assert got[0] == (1, ["mit"], ["mit"], 1, 1)
    assert got[1] == (2, [], ["lgpl-3"], 0, None)
    assert got[2] == (3, ["apache-2", "cc-by-nc"], ["apache-2", "cc-by-nc"], 3, 1)
    assert got[3][1] == [] and got[3][3] == 0
    assert licenses.label_licenses(docs).filter("size(labels) = 0 AND score = 0").count() == len(rows)


def test_every_spdx_tag_gives_its_license(spark):
    tags = {"MIT": "mit", "ISC": "isc", "Zlib": "zlib", "EPL-2.0": "epl-2", "BSL-1.0": "bsl", "OFL-1.1": "ofl", "GPL-3.0-or-later": "gpl-3"}
    tags |= {tag: label for label, identifiers in licenses.SPDX.items() for tag in identifiers.split()}
    texts = [(tag, f"# SPDX-License-Identifier: {tag}\nimport os") for tag in tags]
    found = licenses.label_licenses(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    # Basic phrases, such as "cc by nc", are always reported too.
    assert all(set(r.labels) == {tags[r.doc_id], *r.base_labels} and r.score == 1.0 for r in found)


def test_languages(spark, docs, nothing):
    rng = random.Random(4)
    speech = {"xx": "kora milu tane soba", "yy": "zwick pfarg stulm grenz", "zz": "été façon où garçon"}
    texts = [(i, " ".join(rng.choices(speech[lang].split(), k=30)), lang) for i in range(90) for lang in speech]
    model = language.train(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    probe = [(1, "soba soba milu kora", "xx"), (2, "GRENZ pfarg", "yy"), (3, "où façon", "zz"), (4, "12 !", "und"), (5, None, "und"), (6, "", "und")]
    found = language.identify(spark.createDataFrame([p[:2] for p in probe], "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in sorted(found)] == [p[2] for p in probe]
    assert all(0 <= r.score <= 1 for r in found)
    assert language.train(nothing) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_rare_languages_are_learned_too(spark):
    """Made-up languages, each with words of its own."""
    rng = random.Random(7)
    speech = {f"l{k:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(8)] for k in range(230)}
    texts = [(f"{lang}-{i}", " ".join(rng.choices(words, k=30)), lang) for lang, words in speech.items() for i in range(3)]
    docs = spark.createDataFrame(texts, "doc_id string, text string, lang string")
    found = language.identify(docs, language.train(docs)).collect()
    assert all(r.lang_pred == r.doc_id[:4] for r in found)


def test_a_language_of_few_texts_and_many_copies_is_learned(spark):
    texts = [(i, f"kora milu tane {i} soba", "xx") for i in range(300)] + [(i, "zwick pfarg stulm grenz", "yy") for i in range(20_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert language.train(docs).languages == ["xx", "yy"]


def test_benchmark_windows_are_found(spark, docs, rows, nothing):
    passage = " ".join(rows[4][1].split()[10:30]).upper()
    items = spark.createDataFrame([(1, passage), (2, "été öl"), (3, None), (4, "")], "item_id long, text string")
    scanned = decontamination.scan_documents(docs, items)
    found = {r.doc_id: r for r in scanned.collect()}
    assert sorted(found[4].hits) == list(range(10, 30)) and found[4].items == [1]
    assert len(found[5].hits) == 0 and len(found[15].hits) == 0
    kept = decontamination.drop_contaminated(docs, scanned)
    assert kept.columns == docs.columns and kept.filter("doc_id = 4").isEmpty() and kept.filter("doc_id = 5").count() == 1
    cut = decontamination.cut_hits(docs, scanned).filter("doc_id = 4").first().text
    assert len(cut.split()) == 60
    assert decontamination.scan_documents(nothing, items).count() == 0
    assert decontamination.scan_documents(docs, items.limit(0)).count() == len(rows)


def test_hits_cross_the_pieces_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 10)
    rng = random.Random(2)
    words = [f"w{rng.randrange(9)}" for _ in range(400)]
    passages = [words[at : at + length] for at, length in ((0, 13), (5, 20), (95, 14), (387, 13), (200, 3))]
    items = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)], "item_id long, text string")
    found = decontamination.scan_documents(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string"), items).first()
    windows = {tuple(p[k : k + 13]) for p in passages for k in range(max(1, len(p) - 12))}
    hit = {i for w in windows for at in range(len(words)) if tuple(words[at : at + len(w)]) == w for i in range(at, at + len(w))}
    assert found.hits == sorted(hit) and sorted(found["items"]) == [0, 1, 2, 3, 4]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(6)
    texts = [(i, f"s{i % 4}" if i % 4 else None, rng.randrange(1, 200)) for i in range(800)] + [(900, "s1", None), (901, "s1", 0)]
    docs = spark.createDataFrame(texts, "doc_id long, source string, target long")
    mixed = mixing.mix_sources(docs, F.col("target")).collect()
    assert sorted((tuple(r.row) for r in mixed), key=repr) == sorted(texts, key=repr)
    for source in {r.row.source for r in mixed}:
        own = [r for r in mixed if r.row.source == source]
        taken = sum((r["size"] or 0) * r.copies for r in own)
        assert abs(taken - own[0].target) <= 1 and max(r.copies for r in own) <= 3


def test_shards_are_gapless_and_grow_in_place(docs, rows, nothing):
    size = sharding.record_bytes(F.col("text"))
    dealt = sharding.shard_records(docs, size, shards=4, bucket_bytes=1000).collect()
    assert sorted((tuple(r.row) for r in dealt), key=repr) == sorted(rows, key=repr)
    for shard in range(4):
        slots = sorted(r.slot for r in dealt if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 4) for r in dealt)
    again = sharding.shard_records(docs.repartition(7, "text"), size, shards=4, bucket_bytes=1000).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, dealt))
    assert sharding.shard_records(nothing, size).count() == 0


def test_written_shards_hold_every_row_under_text_ids(spark, docs, rows, tmp_path):
    named = docs.withColumn("doc_id", F.concat(F.lit("doc "), "doc_id"))
    stored = sharding.write_shards(sharding.shard_records(named, F.length("text"), shards=3), str(tmp_path / "shards"))
    assert stored.count() == len(rows) and stored.select("shard", "slot").distinct().count() == len(rows)
    assert {f.name for f in (tmp_path / "shards").glob("shard=*")} == {"shard=0", "shard=1", "shard=2"}


def test_budgets_of_very_long_documents_fit_in_memory():
    sizes = [70_000 + 937 * k for k in range(2000)]
    total = sum(sizes)
    counts = pd.DataFrame({"source": "books", "size": sizes, "source_size": total, "target": 0.37 * total, "n": 1})
    tracemalloc.start()
    taken = mixing.fit_source(counts)
    assert tracemalloc.get_traced_memory()[1] < 300e6
    tracemalloc.stop()
    words = sum(taken["size"] * (taken["rounds"] * taken["n"] + taken["extra"]))
    assert abs(words - 0.37 * total) < 1e-4 * total
