"""Find and remove benchmark passages in training documents.

A benchmark item is cut into windows of ``n`` normalised words; a shorter item is
one window.  Documents are scanned in two steps.  Any occurrence of a window of L
words holds a whole run of g = (L + 1) // 2 words that starts at a multiple of
L - g + 1, so the first step looks up only those sampled runs in a broadcast set of
hashes.  Documents with a match go on to the second step, which compares every
window of theirs with the benchmark's, word for word.  It takes them in pieces, so that
memory is bounded however long a text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.llm.tables import NOT_WORD, normalised_words, small, written

# Words of a document whose windows are written out at once.
PIECE_WORDS = 10_000


def _on_words(text: str, build) -> Column:
    """``build`` of the word array of ``text``, which is split once."""
    return F.element_at(F.transform(F.array(normalised_words(F.col(text))), build), 1)


def _runs(words: Column, length: int, stride: int, make) -> Column:
    """``make(start, run)`` of the runs of ``length`` words at every ``stride`` from 1."""
    steps = F.floor((F.size(words) - length) / stride).cast("int")
    starts = F.when(steps >= 0, F.sequence(F.lit(0), steps)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: make(i * stride + 1, F.slice(words, i * stride + 1, length)))


def benchmark_windows(items: DataFrame, n: int = 13) -> DataFrame:
    """Distinct windows (``length``, ``gram``) with the ``items`` that hold them."""
    words = items.select("item_id", normalised_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(n))
    return (
        words.select("item_id", "words", length.alias("length"))
        .select("item_id", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at"))
        .select("item_id", "length", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("gram"))
        .groupBy("length", "gram")
        .agg(F.collect_set("item_id").alias("items"))
    )


def scan_documents(docs: DataFrame, items: DataFrame, n: int = 13) -> DataFrame:
    """One row per document: doc_id, row_key, n_words, hits, items.

    ``hits`` lists the positions (from 0) of the words inside an occurrence of a
    benchmark window, ``items`` the ids of the items concerned; NULL ids are not
    listed.  A document without text or words has no hits.  Repeated rows each get
    their row.  No items, or items without words, hit nothing.  ``row_key`` hashes
    id and text, and ties the result to its document.
    """
    windows = written(benchmark_windows(items, n), "benchmark-windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # n values at most
    steps = [(length, (length + 1) // 2) for length in lengths]
    key = F.xxhash64("doc_id", "text").alias("row_key")

    def sampled(words: Column) -> Column:
        runs = [_runs(words, g, length - g + 1, lambda _, run, at=length: F.xxhash64(F.lit(at), run)) for length, g in steps]
        return F.struct(F.size(words).cast("long").alias("n_words"), F.concat(*runs, F.array().cast("array<bigint>")).alias("runs"))

    scanned = written(docs.select("doc_id", key, _on_words("text", sampled).alias("scan")).select("doc_id", "row_key", "scan.*"), "scanned")
    wanted = None
    for length, g in steps:
        grams = windows.filter(F.col("length") == length).select(F.split("gram", " ").alias("words"))
        part = grams.select(F.explode(_runs(F.col("words"), g, 1, lambda _, run, at=length: F.xxhash64(F.lit(at), run))).alias("run"))
        wanted = part if wanted is None else wanted.union(part)
    if wanted is None:
        none = F.array()
        return scanned.select("doc_id", "row_key", "n_words", none.cast("array<int>").alias("hits"), none.cast("array<bigint>").alias("items"))
    wanted = small(written(wanted.distinct(), "benchmark-runs"))
    suspects = scanned.select("row_key", F.explode("runs").alias("run")).join(wanted, "run", "left_semi").select("row_key").distinct()

    margin = n - 1

    def pieces(words: Column) -> Column:
        """Runs of words with those beside them that a window may take in."""

        def piece(k: Column) -> Column:
            first = k * PIECE_WORDS
            begin = F.greatest(first - margin, F.lit(0))
            return F.struct(first.alias("first"), begin.alias("begin"), F.slice(words, begin + 1, first - begin + PIECE_WORDS + margin).alias("words"))

        return F.transform(F.sequence(F.lit(0), F.floor((F.size(words) - 1) / PIECE_WORDS).cast("int")), piece)

    def window(length: int):
        return lambda start, run: F.struct(start.alias("start"), F.lit(length).alias("length"), F.array_join(run, " ").alias("gram"))

    cut = (
        docs.select(key, "text")
        .join(written(suspects, "suspects"), "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .select("row_key", F.inline(_on_words("text", pieces)))
    )
    at = F.col("begin") + F.col("start") - 1
    spans = F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1)))
    own = F.filter(spans, lambda i: (i >= F.col("first")) & (i < F.col("first") + PIECE_WORDS))
    found = (
        cut.select("row_key", "first", "begin", F.inline(F.concat(*[_runs(F.col("words"), length, 1, window(length)) for length in lengths])))
        .join(small(windows), ["length", "gram"])
        .groupBy("row_key", "first")
        .agg(F.collect_set(F.struct(at.alias("at"), "length")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .select("row_key", "items", F.array_distinct(own).alias("hits"))
        .groupBy("row_key")
        .agg(F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    )
    return scanned.drop("runs").join(found, "row_key", "left").select(
        "doc_id",
        "row_key",
        "n_words",
        F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("items", F.array().cast(found.schema["items"].dataType)).alias("items"),
    )


def contaminated(share: int = 20) -> Column:
    """True where at least one word in ``share`` is hit."""
    return (F.size("hits") > 0) & (F.size("hits") * share >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones; all columns stay."""
    bad = written(scanned.filter(contaminated()).select(F.col("row_key").alias("_key")), "contaminated")
    return docs.join(bad, F.xxhash64("doc_id", "text") == F.col("_key"), "left_anti")


def cut_hits(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """``docs`` with every hit word, and what follows it up to the next word, cut from the text."""
    word = "[^" + NOT_WORD[1:-2] + "]+"
    hits = written(scanned.filter(F.size("hits") > 0).select(F.col("row_key").alias("_key"), "hits").distinct(), "hits")
    head = F.regexp_extract("text", f"^({NOT_WORD})", 1)
    pieces = F.regexp_extract_all("text", F.lit(f"{word}(?:{NOT_WORD})?"), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.array_contains("hits", i))
    text = F.when(F.col("hits").isNull(), F.col("text")).otherwise(F.concat(head, F.array_join(kept, "")))
    joined = docs.join(hits, F.xxhash64("doc_id", "text") == F.col("_key"), "left")
    return joined.select(*[text.alias(c) if c == "text" else joined[c] for c in docs.columns])
