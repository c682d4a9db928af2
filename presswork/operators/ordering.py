"""Order-dependent numbering and running sums that scale past one task.

A window without ``partitionBy`` (a global row index) or partitioned by a
hot key (a publisher holding a large share of the rows) runs in a single
task.  Both helpers here instead cut the rows into ranges, so that a hot
group spreads over many tasks, number rows or sum values inside each range,
and add offsets from a small stored table with one row per range and group.

``sequence_numbers`` checkpoints the ranged rows into the shared folder first.
Offsets and rows then come from one materialised copy, whatever the sampling
of range bounds or the task order on recomputation, and a lost executor does
not replay the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.session import checkpoint_base, stored

_PID = "_pid"
_MID = "_mid"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, keys: Sequence[Column], num_partitions: int | None) -> DataFrame:
    n = _partitions(df, num_partitions)
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def _group_cols(group_cols: Sequence[str] | None) -> list[str]:
    return list(group_cols or [])


def sequence_numbers(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    start: int = 0,
    group_cols: Sequence[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Gap-free position of every row in ``order``, per group when ``group_cols`` is given.

    Ties in ``order`` are numbered in an arbitrary but fixed order; give
    enough columns to make the order total where that matters.
    """
    groups = _group_cols(group_cols)
    checkpoint_base(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    tagged = (
        _ranged(df, keys, num_partitions)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    segments = tagged.groupBy(_PID, *groups).agg(
        F.min(_MID).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.select(
        _PID, *groups, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    joined = tagged.join(stored(segments, "segments"), [_PID, *groups], "inner")
    position = F.col("_before") + (F.col(_MID) - F.col("_first")) + F.lit(start)
    return joined.withColumn(name, position).drop(_PID, _MID, "_first", "_before")


def running_sums(
    df: DataFrame,
    order: str,
    value_cols: Sequence[str],
    group_cols: Sequence[str] | None = None,
    prefix: str = "cum_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Inclusive running sums of ``value_cols`` by descending ``order``, per group.

    Adds ``<prefix><value>`` double columns.  ``df`` should be a stored table of narrow
    rows, such as counts per score: it is read for the range bounds, for the offsets
    and for the sums.  ``order`` is a double column without NULL.
    """
    groups, n = _group_cols(group_cols), _partitions(df, num_partitions)
    bounds = df.approxQuantile(order, [k / n for k in range(1, n)], 0.2 / n) if n > 1 else []
    splits = [float("-inf"), *sorted({*bounds} or {0.0}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol=order, outputCol="_range", handleInvalid="keep").transform(df)
    before = Window.partitionBy(*groups).orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range", *groups).agg(*[F.sum(F.col(v).cast("double")).alias(v) for v in value_cols])
    offsets = totals.select("_range", *groups, *[F.coalesce(F.sum(v).over(before), F.lit(0.0)).alias(f"_{v}") for v in value_cols])
    inside = Window.partitionBy("_range", *groups).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    sums = ranged.withColumns({prefix + v: F.sum(F.col(v).cast("double")).over(inside) for v in value_cols})
    joined = sums.join(stored(offsets, "offsets"), ["_range", *groups])
    return joined.withColumns({prefix + v: F.col(prefix + v) + F.col(f"_{v}") for v in value_cols}).drop("_range", *[f"_{v}" for v in value_cols])
