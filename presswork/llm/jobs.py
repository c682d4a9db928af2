"""Jobs over the training-text tables: each takes ``(spark, data_dir)``.

``data_dir`` holds documents, pages, benchmark and labels as Parquet.  Every job
applies one operator to its whole table and returns a row per input row, with ids
and digests in place of long texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm import (
    clustering,
    decontamination,
    language,
    licenses,
    line_quality,
    mixing,
    near_dedup,
    packing,
    quality_rules,
    sharding,
    substring_dedup,
    url_filters,
)
from presswork.llm.tables import word_count, written
from presswork.session import work_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """A quarter of all documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(~held_out()).select("doc_id", F.col("quality").alias("label"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting prefix rule and verdict of every page's URL."""
    pages = read(spark, data_dir, "pages")
    return url_filters.judge_urls(pages, url_filters.poor_pages(pages))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mixing.mix_sources(written(docs, "document-sizes"), F.col("words"))
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "row.source"
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and shuffled place of every document, read from the written shards."""
    docs = read(spark, data_dir, "documents")
    sharded = sharding.shard_records(docs, sharding.record_bytes(F.col("text")))
    stored = sharding.write_shards(sharded, work_dir(spark, "training-shards"))
    text = F.coalesce("row.text", F.lit(""))
    return stored.select(
        "row.doc_id",
        sharding.record_bytes(text).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items concerned."""
    scanned = decontamination.scan_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that repeat a passage of an earlier document, and a digest of what is left."""
    docs = read(spark, data_dir, "documents")
    return substring_dedup.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document; the first document of a class is kept."""
    classes = near_dedup.near_duplicate_classes(read(spark, data_dir, "documents"))
    return classes.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))


def quality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule figures of every document and whether it stays after line cleaning."""
    return quality_rules.screen_texts(read(spark, data_dir, "documents")).drop("clean_text")


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a model that never saw a quarter of them."""
    docs = read(spark, data_dir, "documents")
    scored = line_quality.score_texts(docs, line_quality.train(docs, quality_labels(spark, data_dir)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= line_quality.THRESHOLD).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    found = licenses.label_licenses(read(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model that never saw a quarter of them."""
    docs = read(spark, data_dir, "documents")
    return language.identify(docs, language.train(docs.filter(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens.

    ``tokenizer_dir`` holds byte_bpe_50k.tiktoken; by default it is ``$TOKENIZER_DIR``.
    """
    ranks = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_text()
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding after three exact rounds, with the inertia of clusters and of all."""
    return clustering.with_inertia(*clustering.cluster_vectors(read(spark, data_dir, "embeddings")))
