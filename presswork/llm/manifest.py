"""Merkle manifest of a dataset: a digest of every row, a root, and a proof for each row.

Rows of a source are ranked, and the ranks written in digits of base ``fan``.  Grouping
the lowest digit away makes a parent of up to ``fan`` neighbours, which keeps them as
nested structs; so one level after another goes.  That happens within blocks of
``fan ** DEPTH`` rows, so that a tree in one row is bounded.  The blocks of a source
are ranked nodes themselves and rolled up alike, and in the end so are the sources.
Then every tree is opened from the top, and each child takes its siblings along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from presswork.llm.tables import written

FAN = 3
DEPTH = 7
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# The siblings before and after a node, as joined digests, level by level.
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of all values, each as its bytes in UTF-8, a colon and itself, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def ranked(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """``nodes`` (tree, hash, ...) with ``rank``, from 0 within the tree in ``order``, and the tree's ``size``.

    Rows are dealt by range, so a large tree spreads over many tasks.  A small table
    with a row for each tree and task says how many rows come before.
    """
    keys = [F.col("tree").asc_nulls_first(), *order]
    n = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = nodes.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    dealt = written(dealt.withColumns({"at": F.monotonically_increasing_id(), "task": F.spark_partition_id()}), "ranked")
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    parts = dealt.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    parts = parts.select(
        F.col("tree").alias("_tree"), F.col("task").alias("_task"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    same = (F.col("task") == F.col("_task")) & F.col("tree").eqNullSafe(F.col("_tree"))
    return dealt.join(parts, same).withColumn("rank", F.col("at") + F.col("shift")).drop("_tree", "_task", "task", "at", "shift")


def rolled_up(nodes: DataFrame, fan: int, depth: int) -> DataFrame:
    """A row for each block of ``nodes`` (tree, size, rank, hash, item): tree, size, rank, hash and ``node``.

    ``node`` nests the block's nodes, ``depth`` levels deep.  A level with one node in
    the whole tree is the top: it passes on as it is.
    """
    rows = nodes.withColumn("rank", F.col("rank").cast("long")).select(
        "tree", "size", F.floor(F.col("rank") / fan**depth).alias("block"), "rank", F.struct("hash", "item").alias("node")
    )
    rows = rows.repartition("tree", "block")
    for _ in range(depth):
        by_rank = F.array_sort(F.collect_list(F.struct("rank", "node")), lambda a, b: (a["rank"] - b["rank"]).cast("int"))
        children = F.transform(by_rank, lambda c: c["node"])
        joined = F.array_join(F.transform("children", lambda c: c["hash"]), "")
        top = F.col("size") == 1
        rows = (
            rows.groupBy("tree", "size", "block", F.floor(F.col("rank") / fan).alias("parent"))
            .agg(children.alias("children"))
            .select(
                "tree",
                F.ceil(F.col("size") / fan).alias("size"),
                "block",
                F.col("parent").alias("rank"),
                F.struct(F.when(top, joined).otherwise(F.sha2(joined, 256)).alias("hash"), (~top).alias("hashed"), "children").alias("node"),
            )
        )
    return rows.select("tree", "size", F.col("block").alias("rank"), F.col("node.hash").alias("hash"), "node")


def opened(blocks: DataFrame, depth: int) -> DataFrame:
    """The items of ``blocks`` (node, path, ...), each with its path: its siblings up to the top."""
    kept = [c for c in blocks.columns if c not in ("node", "path")]

    def with_siblings(children: Column, hashed: Column, path: Column) -> Column:
        def digests(start, length):
            return F.array_join(F.transform(F.slice(children, start, length), lambda c: c["hash"]), "")

        def one(child: Column, i: Column) -> Column:
            level = F.array(F.struct(digests(F.lit(1), i).alias("before"), digests(i + 2, F.size(children)).alias("after")))
            return F.struct(child.alias("node"), F.when(hashed, F.concat(level, path)).otherwise(path).alias("path"))

        return F.transform(children, one)

    for _ in range(depth):
        blocks = blocks.select(*kept, F.inline(with_siblings(F.col("node.children"), F.col("node.hashed"), F.col("path"))))
    return blocks.select(*kept, "node.item", "path")


def grown(nodes: DataFrame, fan: int, depth: int) -> list[DataFrame]:
    """Blocks of ``nodes``, blocks of those, and so on up to one row for each tree."""
    tiers = []
    while True:
        tiers.append(written(rolled_up(nodes, fan, depth), "blocks"))
        if (tiers[-1].agg(F.max("size")).first()[0] or 1) == 1:
            return tiers
        nodes = tiers[-1].select("tree", "size", "rank", "hash", F.col("rank").alias("item"))


def descended(tiers: list[DataFrame], tops: DataFrame, depth: int) -> DataFrame:
    """``item`` and ``path`` of every node under ``tops`` (tree, path, ...), with all columns of its top."""
    above = tops.withColumn("item", F.lit(0).cast("long"))
    for blocks in reversed(tiers):
        below = blocks.select(F.col("tree").alias("_tree"), F.col("rank").alias("_rank"), "node")
        same = (F.col("item") == F.col("_rank")) & F.col("tree").eqNullSafe(F.col("_tree"))
        above = opened(below.join(above, same).drop("_tree", "_rank", "item"), depth)
    return above


def build_manifest(
    docs: DataFrame, current: Column | None = None, columns: tuple[str, ...] = COLUMNS, fan: int = FAN, depth: int = DEPTH
) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, leaf, current_leaf, subroot, root and path.

    ``columns`` enter the digest of a row, the leaf.  Leaves of a source ascend by
    doc_id (NULL first, then by digest); every ``fan`` neighbours make a parent, up to
    the source's ``subroot``, and these, by source, make the ``root``.  ``path`` holds
    the digests before and after the row's node at each level.  ``current_leaf`` has the
    text ``current`` in place of the stored one, if there is one to check.  Repeated rows each get their row.  Other columns are ignored.  No rows give no rows.
    """

    def digest(text: Column) -> Column:
        return leaf_digest([text if c == "text" else F.col(c) for c in columns])

    now = digest(F.col("text") if current is None else current)
    leaves = docs.select("doc_id", F.col("source").alias("tree"), digest(F.col("text")).alias("hash"), now.alias("now"))
    leaves = written(leaves, "leaves").select("tree", "hash", F.struct("doc_id", F.col("hash").alias("leaf"), F.col("now").alias("current_leaf")).alias("item"))
    sources = grown(ranked(leaves, [F.col("item.doc_id").asc_nulls_first(), F.col("hash")]), fan, depth)
    subroots = sources[-1].select(F.lit(0).alias("tree"), "hash", F.struct("tree", F.col("hash").alias("subroot")).alias("item"))
    whole = grown(ranked(subroots, [F.col("item.tree").asc_nulls_first()]), fan, depth)
    top = whole[-1].first()  # the one root, if there are rows
    start = whole[-1].select("tree", F.array().cast(PATH).alias("path"))
    tops = written(descended(whole, start, depth).select("item.*", "path"), "subroots")
    return descended(sources, tops, depth).select(
        "item.doc_id", F.col("tree").alias("source"), "item.leaf", "item.current_leaf", "subroot", F.lit(top and top["hash"]).cast("string").alias("root"), "path"
    )


def check_copy(docs: DataFrame, received: str) -> DataFrame:
    """Whether the texts in column ``received`` of ``docs`` are those of its manifest, row by row.

    Columns: doc_id, leaf, subroot, root, proof_sha256 (all siblings of the path, in
    order), folded_root (where the received text leads to along it) and verified.
    """
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    back = F.aggregate("path", F.col("current_leaf"), lambda h, level: F.sha2(F.concat(level["before"], h, level["after"]), 256))
    return build_manifest(docs, F.col(received)).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), back.alias("folded_root"), (back == F.col("root")).alias("verified")
    )
