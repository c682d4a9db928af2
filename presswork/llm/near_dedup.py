"""Near-duplicate classes by Order MinHash and banded alignment.

A text is its sequence of runs of five normalised words, each labelled with its
occurrence in the text so that repeats count.  One sketch takes the runs with the
least hashes under one hash function and keeps them in text order, so two texts
agree on it only if they share those runs in the same order.  Texts that agree on
a band of sketches are candidates.  A candidate pair is accepted when the best
alignment of both sequences, within the band of shifts that the threshold allows,
matches enough runs: ``matched / (runs of both - matched) >= threshold``.

Groups of thousands of copies stay cheap.  Equal texts are one candidate.  In each
bucket all members are compared with one of them, its hub, and what is similar
becomes a class.  Further hubs follow from the largest class for those outside it.
Once this leaves few pairs, or finds little more, the members that are still of
different classes are compared wherever they share one of their rarest runs, as
all similar texts do.  Texts of the same buckets form blocks of bounded size, and a
task compares two blocks at once: a matrix product counts the runs that each two
texts share, and only pairs that share enough are aligned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.tables import small, written
from presswork.llm.words import NOT_ALNUM, U64, Words, chunks, mix

RUN_WORDS = 5
THRESHOLD = 0.8
BANDS = 20
BAND_SKETCHES = 2
SKETCH_RUNS = 3
# Elements of one block of hashes: runs of a text times sketches.
BLOCK = 1 << 16
# Texts, and bytes of text, that a task compares with as many others at once.
BLOCK_TEXTS = 128
BLOCK_BYTES = 1 << 23


def labelled_runs(words: Words, k: int = RUN_WORDS) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, its runs of ``k`` words in order, numbered where they repeat.

    A text of fewer words is one run; a text without words has none.  With them
    comes whether each is the first of its words.
    """
    runs, out = words.run_hashes(k), []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if high - low < k:
            own = words.sums.ranges(np.array([low]), np.array([high])) if high > low else np.zeros(0, U64)
            out.append((own, np.ones(len(own), bool)))
            continue
        own = runs[low : high - k + 1]
        order = np.argsort(own, kind="stable")
        inner = own[order]
        again = inner[1:] == inner[:-1]
        fresh = np.ones(len(own), bool)
        if again.any():
            place = np.arange(len(own))
            first = np.maximum.accumulate(np.where(np.append(True, ~again), place, 0))
            labels = np.empty(len(own), U64)
            labels[order] = place - first
            fresh = labels == 0
            own = np.where(~fresh, mix(own + labels * U64(0x9FB21C651E98DF25)), own)
        out.append((own, fresh))
    return out


def band_keys(runs: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """One key for each band of sketches of a text with at least one run."""
    n = min(SKETCH_RUNS, len(runs))
    best = np.zeros((len(seeds), 0), np.uint32)
    places = np.zeros((len(seeds), 0), np.int64)
    step = max(n, BLOCK // len(seeds))
    for low in range(0, len(runs), step):
        part = runs[low : low + step]
        hashes = np.ascontiguousarray((part * seeds[:, None]).view(np.uint32)[:, 1::2])
        for _ in range(min(n, len(part))):
            at = hashes.argmin(axis=1)[:, None]
            best = np.concatenate([best, np.take_along_axis(hashes, at, 1)], axis=1)
            places = np.concatenate([places, at + low], axis=1)
            np.put_along_axis(hashes, at, np.uint32(0xFFFFFFFF), 1)
        if best.shape[1] > n:
            least = np.argsort(best, axis=1, kind="stable")[:, :n]
            best, places = np.take_along_axis(best, least, 1), np.take_along_axis(places, least, 1)
    ordered = runs[np.sort(places, axis=1)]
    sketch = np.zeros(len(seeds), U64)
    for column in range(ordered.shape[1]):
        sketch = mix(sketch * U64(3) + ordered[:, column])
    keys = sketch.reshape(-1, BAND_SKETCHES)
    band = np.arange(1, len(keys) + 1, dtype=U64)
    for column in range(BAND_SKETCHES):
        band = mix(band * U64(5) + keys[:, column])
    return band.view(np.int64)


def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seeds = np.random.default_rng(11).integers(0, 1 << 63, BANDS * BAND_SKETCHES, dtype=U64) * U64(2) + U64(1)
    for batch in batches:
        for part, data, offsets in chunks(batch, "text"):
            keys = [band_keys(r, seeds) if len(r) else None for r, _ in labelled_runs(Words(data, offsets, NOT_ALNUM, fold=True))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("digest"), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "digest", "bands"]
            )


def similarity(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray], threshold: float = THRESHOLD) -> float:
    """Share of runs that the best alignment of two texts matches; 0 where it can't reach ``threshold``.

    Labelled runs are distinct within a text, so the longest common subsequence is
    the longest rising sequence of matching places.  An alignment that matches
    enough runs never shifts by more than the runs it may leave out.  The texts must
    agree as much in their different runs, so that one line repeated throughout
    doesn't make two texts alike.
    """
    (a, fresh_a), (b, fresh_b) = one, two
    total = len(a) + len(b)
    need = threshold / (1 + threshold) * total
    if not total or min(len(a), len(b)) < need - 1e-9:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if fresh_a[at_a].sum() < threshold / (1 + threshold) * (fresh_a.sum() + fresh_b.sum()) - 1e-9:
        return 0.0
    inside = np.abs(at_a - at_b) <= max(len(a), len(b)) - need + 1e-9
    order = np.argsort(at_a[inside])
    places = at_b[inside][order]
    if len(places) < need - 1e-9:
        return 0.0
    matched = len(places)
    if matched > 1 and not (places[1:] > places[:-1]).all():
        tails: list[int] = []
        for p in places.tolist():
            at = bisect_left(tails, p)
            tails[at : at + 1] = [p]
        matched = len(tails)
    return matched / (total - matched) if matched >= need - 1e-9 else 0.0


def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similarity of the texts of each pair."""
    def runs(batch: pa.RecordBatch, column: str) -> list[tuple[np.ndarray, np.ndarray]]:
        return [r for _, data, offsets in chunks(batch, column) for r in labelled_runs(Words(data, offsets, NOT_ALNUM, fold=True))]

    for whole in batches:
        for low in range(0, len(whole), 256):
            batch = whole.slice(low, 256)
            found = [similarity(a, b) for a, b in zip(runs(batch, "text_a"), runs(batch, "text_b"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], ["a", "b", "similarity"])


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    left, right = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    kind = pairs.schema["a"].dataType.simpleString()
    aligned = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return aligned.mapInArrow(align_pairs, f"a {kind}, b {kind}, similarity double").filter(F.col("similarity") > 0)


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id that a chain of links reaches.

    Labels spread along links and then jump to the label of their label, so the
    number of rounds grows with the logarithm of the longest chain.
    """
    both = written(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("doc_id")).agg(F.least("doc_id", F.min("b")).alias("class_id")), "classes")
    while True:
        near = both.join(labels, F.col("b") == F.col("doc_id")).groupBy("a").agg(F.min("class_id").alias("near"))
        nearer = labels.join(near, F.col("doc_id") == F.col("a")).select(
            "doc_id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("label")
        )
        jump = labels.select(F.col("doc_id").alias("label"), F.col("class_id").alias("further"))
        moved = nearer.join(jump, "label").select("doc_id", F.least("label", "further").alias("class_id"), "old")
        moved = written(moved, "classes")
        if moved.filter("class_id != old").isEmpty():
            return moved.select("doc_id", "class_id")
        labels = moved.select("doc_id", "class_id")


def split_buckets(placed: DataFrame, turn: int) -> DataFrame:
    """Buckets whose members (band, key, doc_id, class_id, company) are of several classes.

    With the number of ``pairs`` between classes, and a ``hub`` from the largest
    class with its ``hub_class``: at first the text with most company in all its
    buckets, which tends to be the original, and in later turns any other.
    """
    rank = F.col("company") if turn == 0 else F.xxhash64("doc_id", F.lit(turn))
    one = F.max(F.struct(rank.alias("rank"), F.col("doc_id").alias("hub"), F.col("class_id").alias("hub_class")))
    sizes = placed.groupBy("band", "key", "class_id").agg(F.count("*").alias("n"), one.alias("one"))
    whole = sizes.groupBy("band", "key").agg(
        ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"), F.max(F.struct("n", "one"))["one"].alias("one")
    )
    return whole.filter("pairs > 0").select("band", "key", "pairs", "one.hub", "one.hub_class")


def hub_pairs(placed: DataFrame) -> DataFrame:
    """The hub of each bucket with every member of another class."""
    return placed.filter("class_id != hub_class").select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))


def shared_runs(runs: list[np.ndarray], columns: int = 1 << 14) -> np.ndarray:
    """Number of labelled runs that each two texts have in common."""
    owner = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    _, column, counts = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    common = counts > 1
    inside = np.flatnonzero(common[column])
    column = (np.cumsum(common) - 1)[column[inside]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[inside][order], column[order]
    total = np.zeros((len(runs), len(runs)), np.float32)
    for low in range(0, int(common.sum()), columns):
        part = slice(*np.searchsorted(column, [low, low + columns]))
        held = np.zeros((len(runs), min(columns, int(common.sum()) - low)), np.float32)
        held[owner[part], column[part] - low] = 1
        total += held @ held.T
    return total


def link_block(table: pa.Table) -> pa.Table:
    """Links that join the classes of similar texts of one group.

    Texts of one class, at first or by a link found here, aren't compared again.
    """
    batch = table.combine_chunks().to_batches()[0]
    runs = [r for _, data, offsets in chunks(batch, "text") for r in labelled_runs(Words(data, offsets, NOT_ALNUM, fold=True))]
    sizes = np.array([len(r) for r, _ in runs])
    need = THRESHOLD / (1 + THRESHOLD) * (sizes[:, None] + sizes[None, :])
    _, labels = np.unique(batch.column("class_id").to_numpy(zero_copy_only=False), return_inverse=True)
    found = []
    for a, b in np.argwhere(np.triu(shared_runs([r for r, _ in runs]) >= need - 1e-3, 1)).tolist():
        if labels[a] != labels[b] and (alike := similarity(runs[a], runs[b])):
            labels[labels == labels[b]] = labels[a]
            found.append((a, b, alike))
    left, right, alike = zip(*found, strict=True) if found else ((), (), ())
    ids = batch.column("doc_id")
    one, two = (ids.take(pa.array(side, pa.int64())) for side in (left, right))
    return pa.table({"a": one, "b": two, "similarity": pa.array(alike, pa.float64())})


def text_blocks(within: DataFrame, texts: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``block`` of the members of the buckets ``within``.

    Texts of a block share their fullest bucket, and all or none are of its largest class.
    """
    home = F.max(F.struct("pairs", "key", (F.col("class_id") == F.col("hub_class")).alias("main")))
    homes = within.groupBy("doc_id", "class_id").agg(home.alias("home")).select("doc_id", "class_id", "home.key", "home.main")
    homes = written(homes.join(texts.select("doc_id", F.octet_length("text").alias("bytes")), "doc_id"), "homes")
    blocks = F.ceil(F.count("*") / BLOCK_TEXTS + F.sum("bytes") / BLOCK_BYTES)
    counted = homes.groupBy("key", "main").agg(blocks.alias("blocks"))
    block = F.xxhash64("key", "main", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    return written(homes.join(counted, ["key", "main"]).select("doc_id", "class_id", block.alias("block")), "text-blocks")


def block_links(within: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between similar texts of different classes that share one of the buckets ``within``."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    blocks = text_blocks(within, texts)
    held = within.select("key", "doc_id").join(blocks, "doc_id").groupBy("key", "block")
    held = written(held.agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")), "bucket-blocks")
    one, two = (held.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("block", "low", "high"))) for side in "ab")
    pairs = one.join(two, "key").filter("block_a <= block_b AND least(low_a, low_b) < greatest(high_a, high_b)")
    pairs = written(pairs.select("block_a", "block_b").distinct(), "block-pairs")
    sides = pairs.select("block_a", "block_b", F.explode(F.array_distinct(F.array("block_a", "block_b"))).alias("block"))
    groups = sides.join(blocks, "block").join(texts, "doc_id").select("block_a", "block_b", "doc_id", "class_id", "text")
    return groups.groupBy("block_a", "block_b").applyInArrow(link_block, f"a {kind}, b {kind}, similarity double")


def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in chunks(batch, "text"):
            runs = [r[fresh].view(np.int64) for r, fresh in labelled_runs(Words(data, offsets, NOT_ALNUM, fold=True))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("class_id"), pa.array(runs, pa.list_(pa.int64()))], ["doc_id", "class_id", "runs"])


def rare_runs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``members`` (doc_id, class_id) in one bucket for each of their rarest runs.

    Two texts that agree in a share t of their different runs have one in common even if each
    leaves out its t most frequent runs but one.  So similar texts meet here, and
    texts that only share a passage with thousands of others don't.
    """
    kind = members.schema["doc_id"].dataType.simpleString()
    whole = texts.join(members, "doc_id").select("doc_id", "class_id", "text")
    runs = written(whole.mapInArrow(list_runs, f"doc_id {kind}, class_id {kind}, runs array<long>"), "runs")
    single = written(runs.select("doc_id", "class_id", F.explode("runs").alias("key")), "single-runs")
    counted = single.join(single.groupBy("key").agg(F.count("*").alias("n")), "key")
    size = F.size("runs")
    rare = (
        counted.groupBy("doc_id", "class_id")
        .agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("runs"))
        .select("doc_id", "class_id", F.explode(F.slice("runs", 1, (size - F.ceil(size * THRESHOLD - 1e-9) + 1).cast("int"))).alias("run"))
    )
    rare = rare.filter("run.n > 1").select(F.lit(0).alias("band"), "run.key", "doc_id", "class_id", F.lit(0).alias("company"))
    return written(rare, "rare-runs")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs`` (doc_id, text).

    ``class_id`` is the least doc_id among documents that a chain of similar texts
    connects.  Equal texts, empty ones too, share a class.  A NULL text is a class of its own,
    and so is any row without doc_id, with NULL as class.  Texts of fewer than five
    words are near-duplicates only if their words are equal.  Case, punctuation and
    white space don't count.  Rows that repeat an id with other texts are compared
    by the least of these texts.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    digest = F.when(F.col("doc_id").isNotNull(), F.md5("text")).alias("digest")
    scanned = docs.select("doc_id", "text", digest).mapInArrow(sketch_texts, f"doc_id {kind}, digest string, bands array<long>")
    scanned = written(scanned, "sketches")
    texts = written(
        scanned.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("head"), F.any_value("bands").alias("bands")),
        "different-texts",
    )
    spots = texts.select(F.col("head").alias("doc_id"), F.posexplode("bands").alias("band", "key"))
    spots = written(spots, "band-keys")
    filled = spots.groupBy("band", "key").agg(F.count("*").alias("n")).filter("n > 1")
    members = written(spots.join(filled, ["band", "key"]), "members")
    ids = small(written(members.select("doc_id").distinct(), "candidates"))
    suspects = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    suspects = written(suspects, "candidate-texts")
    company = written(members.groupBy("doc_id").agg(F.sum("n").alias("company")), "company")
    spots, bound = members.select("band", "key", "doc_id").join(company, "doc_id"), members.count()
    links = classes = None
    turn, before = 0, float("inf")
    while True:
        placed = spots.withColumn("class_id", F.col("doc_id"))
        if classes is not None:
            placed = spots.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
        split = written(split_buckets(placed, turn), "split-buckets")
        pairs_left = split.agg(F.sum("pairs")).first()[0] or 0
        if not pairs_left:
            break
        rest = turn > 0 and (pairs_left <= bound or pairs_left > 0.8 * before)
        within = placed.join(split, ["band", "key"])
        if rest:
            shared = rare_runs(written(within.select("doc_id", "class_id").distinct(), "members-left"), suspects)
            found = block_links(shared.join(split_buckets(shared, 0), ["band", "key"]), suspects)
        else:
            found = verified(written(hub_pairs(within).distinct(), "pairs"), suspects)
        found = written(found, "similar-pairs")
        links = found if links is None else links.union(found)
        if not links.isEmpty():
            classes = components(links)
        if rest:
            break
        turn, before = turn + 1, pairs_left
    if classes is None:
        classes = company.select("doc_id", F.col("doc_id").alias("class_id"))
    heads = texts.select("digest", F.col("head").alias("doc_id")).join(classes, "doc_id", "left")
    heads = heads.select("digest", F.coalesce("class_id", "doc_id").alias("class_id"))
    return scanned.select("doc_id", "digest").join(heads, "digest", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """One of ``docs`` for each class: the one whose id names it; all columns stay.

    Of rows that repeat an id any one stays.  Rows without id stay.
    """
    ids = classes.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n"), F.min("class_id").alias("class_id"))
    marked = written(ids.filter("n > 1 OR class_id != doc_id"), "later-copies")
    single = docs.join(small(marked.select("doc_id")), "doc_id", "left_anti").select(docs.columns)
    again = marked.filter("class_id = doc_id").select("doc_id")
    if again.isEmpty():
        return single
    return single.unionByName(docs.join(small(again), "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
