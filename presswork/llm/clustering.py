"""Exact k-means over whole-number vectors, with dictionaries of subvectors.

Vectors are cut into blocks of a few dimensions.  Many vectors share the values of a
block, so each batch of them is stored once as the distinct subvectors of every block
and a code for each vector, which loses nothing.  In a round, a task works out the
distances from those few subvectors to the centroids and adds them up by code.  New
centroids come from the subvectors too, counted by cluster.  Only sums by cluster and
the centroids themselves leave the tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.tables import written

SCALE = 64
BLOCK = 2
# Scaled components beyond this count as this, so that distances fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(table: DataFrame, dims: int, scale: int = SCALE) -> DataFrame:
    """vec_id and ``vector`` (``dims`` whole numbers) of the usable rows of ``table`` (vec_id, embedding).

    Left out are NULL vectors, those of another length, and those with a NULL or
    non-finite component.
    """
    components = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(components, lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False)))  # NaN is above all
    scaled = F.transform(components, lambda x: F.floor(F.greatest(F.lit(-LARGEST / scale), F.least(F.lit(LARGEST / scale), x)) * scale))
    return table.filter((F.size("embedding") == dims) & finite).select("vec_id", scaled.cast("array<long>").alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors with the ``k`` smallest SHA-256 digests of ``seed:vec_id``; those without id come last."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "vector").select("vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


def encode_blocks(vectors: np.ndarray, block: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each block of dimensions: its distinct subvectors, and the code of every vector."""
    parts = [np.unique(vectors[:, i : i + block], axis=0, return_inverse=True) for i in range(0, vectors.shape[1], block)]
    return [words for words, _ in parts], [codes.ravel() for _, codes in parts]


def _encoded(dims: int, block: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words, codes = encode_blocks(batch.column("vector").flatten().to_numpy().reshape(-1, dims), block)
                ids = batch.column("vec_id")
                columns = [
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    pa.array([[w.tobytes() for w in words]], pa.list_(pa.binary())),
                    pa.array([[c.astype("<u4").tobytes() for c in codes]], pa.list_(pa.binary())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["ids", "words", "codes"])

    return encode


def _decoded(batch: pa.RecordBatch, dims: int, block: int) -> Iterator[tuple]:
    """Ids, subvectors and codes of each stored batch of vectors."""
    for row in range(batch.num_rows):
        widths = [min(block, dims - i) for i in range(0, dims, block)]
        words = [np.frombuffer(w, np.int64).reshape(-1, n) for w, n in zip(batch.column("words")[row].as_py(), widths, strict=True)]
        yield batch.column("ids")[row].values, words, [np.frombuffer(c, "<u4") for c in batch.column("codes")[row].as_py()]


def nearest(words: list[np.ndarray], codes: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of every vector, the first one on ties, and its squared distance."""
    total, at = np.zeros((len(codes[0]), len(centroids)), np.int64), 0
    for subvectors, own in zip(words, codes, strict=True):
        width = subvectors.shape[1]
        gaps = subvectors[:, None, :] - centroids[None, :, at : at + width]
        total += (gaps * gaps).sum(axis=2)[own]
        at += width
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _sums(centroids: np.ndarray, dims: int, block: int):
    """Vectors in each cluster (dimension -1) and their sum in each dimension."""
    k = len(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            for _, words, codes in _decoded(batch, dims, block):
                cluster, _ = nearest(words, codes, centroids)
                totals[:, 0] += np.bincount(cluster, minlength=k)
                at = 1
                for subvectors, own in zip(words, codes, strict=True):
                    uses = np.bincount(cluster * len(subvectors) + own, minlength=k * len(subvectors)).reshape(k, -1)
                    totals[:, at : at + subvectors.shape[1]] += uses @ subvectors
                    at += subvectors.shape[1]
        columns = [np.repeat(np.arange(k), dims + 1), np.tile(np.arange(-1, dims), k), totals.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "dimension", "total"])

    return add


def moved(stored: DataFrame, centroids: np.ndarray, dims: int, block: int) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors; one without vectors stays."""
    parts = stored.mapInArrow(_sums(centroids, dims, block), "cluster long, dimension long, total long")
    sums = parts.groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals = {(r.cluster, r.dimension): int(r.total) for r in sums.collect()}  # k * (dims + 1) rows
    out = centroids.copy()
    for c in range(len(centroids)):
        if n := totals.get((c, -1), 0):
            out[c] = [totals[c, d] // n for d in range(dims)]
    return out


def cluster_vectors(
    table: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, seed: int = 1, scale: int = SCALE, block: int = BLOCK
) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``table`` (vec_id, embedding): a row per usable vector, and the centroids.

    Components are multiplied by ``scale`` and rounded down.  Columns: vec_id, cluster
    and distance (squared, to the cluster's centroid).  Equal vectors share a cluster;
    repeated rows and rows without id each get their row.  With fewer than ``k``
    vectors each starts a cluster.  Other columns are not read.  No usable vectors give
    no rows and no centroids.
    """
    vectors = whole_vectors(table, dims, scale)
    centroids = first_centroids(vectors, k, seed).reshape(-1, dims)
    kind = table.schema["vec_id"].dataType.simpleString()
    layout = f"ids array<{kind}>, words array<binary>, codes array<binary>"
    stored = written(vectors.mapInArrow(_encoded(dims, block), layout), "subvectors")
    for _ in range(rounds):
        centroids = moved(stored, centroids, dims, block)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, words, codes in _decoded(batch, dims, block):
                cluster, distance = nearest(words, codes, centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return stored.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` with cluster_inertia, inertia and centroid_sha256 of each row's cluster.

    Inertia is the sum of distances over the cluster, or over all; NULL if it exceeds
    64 bits.  The digest is that of the centroid's components, joined by commas.
    """
    assigned = written(assigned, "assigned")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own")).collect()  # a row per centroid
    total = sum(int(r.own) for r in sums)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(r.cluster, *(n if n < 1 << 63 else None for n in (int(r.own), total)), digests[r.cluster]) for r in sums]
    layout = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return assigned.join(F.broadcast(assigned.sparkSession.createDataFrame(facts, layout)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
