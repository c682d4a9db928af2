"""Two-pass external shuffle of a corpus into training shards.

Pass one scatters rows into buckets that fit in memory.  The shard comes from a
rendezvous hash of the document id: every shard bids a hash and the highest bid
wins, so one more shard takes rows only into itself.  Within a shard a second
hash picks the bucket.  Pass two shuffles each bucket by Fisher-Yates (Spark's
``shuffle``) and numbers its rows after those of the shard's earlier buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET_BYTES = 16 << 20


def rendezvous(key: Column, shards: int) -> Column:
    bids = [F.struct(F.xxhash64(key, F.lit(i)).alias("bid"), F.lit(i).alias("shard")) for i in range(shards)]
    return (F.greatest(*bids) if shards > 1 else bids[0])["shard"]


def record_bytes(text: Column) -> Column:
    """Bytes of the text in UTF-8 plus eight for the id."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 8).cast("long")


def shard_records(docs: DataFrame, size: Column, shards: int = 24, seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``row`` (all columns of a row of ``docs``), ``shard``, ``slot`` and ``grown_shard``.

    ``size`` gives the bytes of each row.  ``slot`` numbers the rows of a shard from 0
    without gaps in shuffled order; ``grown_shard`` is the shard among one more.  Ids
    may be of any type; rows without ``doc_id`` are dealt by all their other hashable
    columns.  Equal input gives equal output, whatever its partitions.  No rows give
    no rows.
    """
    plain = [F.col(f"`{f.name}`") for f in docs.schema if f.dataType.typeName() not in ("map", "variant")]
    content = F.xxhash64(*plain)
    key = F.when(F.col("doc_id").isNull(), content).otherwise(F.xxhash64("doc_id"))
    total = docs.agg(F.sum(size)).first()[0] or 0
    per_shard = max(1, math.ceil(total / shards / bucket_bytes))
    dealt = docs.select(
        F.struct("*").alias("row"),
        rendezvous(key, shards).alias("shard"),
        rendezvous(key, shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(per_shard)).cast("int").alias("bucket"),
        content.alias("content"),
    )
    counts = dealt.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))

    def by_content(a: Column, b: Column) -> Column:
        return F.when(a["content"] < b["content"], -1).when(a["content"] > b["content"], 1).otherwise(0)

    # A task draws its random numbers for one bucket after another, so these are sorted.
    mixed = (
        dealt.repartition(shards * per_shard, "shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.collect_list(F.struct("content", "grown_shard", "row")).alias("rows"))
        .sortWithinPartitions("shard", "bucket")
        .select("shard", "bucket", F.posexplode(F.shuffle(F.array_sort("rows", by_content), F.lit(seed))).alias("place", "one"))
    )
    return mixed.join(F.broadcast(offsets), ["shard", "bucket"]).select(  # a row for each 16 MB of text
        "one.row", "shard", (F.col("offset") + F.col("place")).cast("long").alias("slot"), "one.grown_shard"
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write a folder ``shard=N`` per shard, in which every bucket is a file by a task of its own; returns the table."""
    sharded.sortWithinPartitions("shard", "slot").write.option("compression", "zstd").partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
