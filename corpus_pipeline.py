"""Training corpus from raw documents: filter, deduplicate, decontaminate, mix, shard.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, all
columns included and unchanged, whatever their names.  A NULL text counts as an empty
one, repeated rows are judged apart (but near-duplicate removal keeps one of them), and
no documents give none.  ``run`` writes every stage's documents as Parquet in the shared
folder and reads them again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm import decontamination, line_quality, mixing, near_dedup, sharding
from presswork.llm.jobs import quality_labels, read
from presswork.llm.tables import word_count, written


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose lines are mostly good."""
    return line_quality.keep_good(docs, line_quality.train(docs, quality_labels(spark, data_dir)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.keep_one_of_each(docs, near_dedup.near_duplicate_classes(docs))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't hold benchmark passages to a notable share."""
    return decontamination.drop_contaminated(docs, decontamination.scan_documents(docs, read(spark, data_dir, "benchmark")))


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the weighted mix of sources takes it; those without words as often as their source's whole rounds."""
    mixed = mixing.mix_sources(docs, word_count(F.col("text")))
    return mixed.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its training ``shard`` and its ``slot`` there.

    If the documents have columns of these names, the new ones end in ``_``.
    """
    sharded = sharding.shard_records(docs, sharding.record_bytes(F.col("text")))
    return sharded.select("row.*", *[F.col(name).alias(free_name(name, docs.columns)) for name in ("shard", "slot")])


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with as many ``_`` at its end as make it differ from all ``taken``, in any case."""
    while name.lower() in {other.lower() for other in taken}:
        name += "_"
    return name


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_by_weight),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, from ``documents`` to numbered rows of training shards."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
