"""Numbering and running sums when one group holds most of the rows.

The rows are made up for the test: one publisher holds nine tenths of them,
with many tied scores, so its rows must be cut across range partitions and
stitched back by the offsets.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from presswork.operators import groups as grp
from presswork.operators.ordering import running_sums, sequence_numbers
from presswork.sources import schemas


def _scores(spark, n=6000, seed=7):
    rnd = random.Random(seed)
    at = dt.datetime(2025, 10, 1)
    rows = []
    for i in range(n):
        series = "sx00000001" if i % 10 else f"sx0000001{i % 7}"
        p0 = rnd.randrange(0, 1025) / 1024
        rows.append((series, f"{series}/1869-01-01/ed-{i % 97}", i, dt.date(1869, 1, 1), 1.0, f"text {i}, ", [p0, 1 - p0], "m", at))
    return spark.createDataFrame(rows, schemas.PARAGRAPH_SCORES)


def test_hot_group_ranks_are_exact_and_spread(spark):
    scores = _scores(spark)
    ranked = grp.rank_in_group(scores)
    got = {(r.series, r.issue, r.pos): r.rank for r in ranked.collect()}
    rows = scores.collect()
    by_series = {}
    for r in rows:
        by_series.setdefault(r.series, []).append(r)
    for series, members in by_series.items():
        ordered = sorted(members, key=lambda r: (-r.probability[0], r.issue, r.pos))
        for rank, r in enumerate(ordered, start=1):
            assert got[(series, r.issue, r.pos)] == rank
    hot = scores.where(F.col("series") == "sx00000001").select("series", F.get("probability", 0).alias("p0"))
    ranged = hot.repartitionByRange(8, "series", F.col("p0").desc())
    assert ranged.select(F.spark_partition_id()).distinct().count() > 1


def test_global_numbering_and_running_sums(spark):
    df = spark.range(5000).select((F.col("id") % 13).alias("k"), F.col("id").alias("v"))
    numbered = sequence_numbers(df, [F.col("k").desc(), F.col("v").asc()], "i", num_partitions=6)
    expected = sorted(((r.k, r.v) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [(r.k, r.v) for r in numbered.orderBy("i").collect()] == expected
    assert [r.i for r in numbered.orderBy("i").collect()] == list(range(5000))
    sums = running_sums(df.withColumn("at", F.col("v").cast("double")), "at", ["v"], group_cols=["k"], num_partitions=6)
    for r in sums.collect():
        assert r.cum_v == sum(x for x in range(r.v, 5000) if x % 13 == r.k)
