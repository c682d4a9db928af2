"""Streams: final results equal the batch jobs, whatever the arrival order, across restarts."""

import json
import os
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from presswork import jobs
from presswork.operators import upsert as ups
from presswork.operators.paragraphs import clean_paragraphs, stop_word_list
from presswork.session import stored
from presswork.sources import tables as tb
from presswork.streaming import upsert as stream_upsert


def _land(df, folder, parts, key=None):
    """Write ``df`` into ``folder`` as ``parts`` files, one write per file so each lands separately."""
    shards = df.withColumn("_shard", F.abs(F.hash(*(key or df.columns))) % parts)
    for i in reversed(range(parts)):
        shards.where(F.col("_shard") == i).drop("_shard").coalesce(1).write.mode("append").parquet(folder)


def _hashable(v):
    return tuple(v) if isinstance(v, list) else v


def _rows(df):
    return Counter(tuple(_hashable(x) for x in r) for r in df.collect())


def test_upsert_stream_equals_batch_merge_and_replay_is_harmless(spark, small_dir, tmp_path):
    scores = tb.read_paragraph_scores(spark, small_dir)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(scores, landing, 3, key=["scored_at"])
    result = stream_upsert.run(spark, landing, out, max_files=1)
    batch = ups.latest_per_key(scores)
    assert _rows(result) == _rows(batch)
    table = ups.scores_table(spark, f"{out}/current")
    before = _files(table.root)
    ups.merge_scores(table, scores)
    assert _rows(table.read()) == _rows(batch) and _files(table.root) == before


def _files(folder):
    return {(str(f.relative_to(folder)), f.stat().st_mtime_ns) for f in Path(folder.removeprefix("file:")).rglob("*/part-*")}


def test_a_merge_writes_only_the_parts_it_changes(spark, small_dir, tmp_path):
    scores = tb.read_paragraph_scores(spark, small_dir)
    table = ups.scores_table(spark, str(tmp_path / "scores"))
    ups.merge_scores(table, scores)
    before, snapshot = _files(table.root), table.read()
    one = stored(scores.limit(1).withColumn("scored_at", F.timestamp_add("year", F.lit(5), "scored_at")), "one")
    ups.merge_scores(table, one)
    after = _files(table.root)
    assert before < after and len({name.rpartition("/")[0] for name, _ in after - before}) == 1
    assert _rows(snapshot) == _rows(ups.latest_per_key(scores))
    assert _rows(table.read()) == _rows(ups.latest_per_key(scores.unionByName(one)))


def test_upsert_batches_in_any_order(spark, small_dir, tmp_path):
    scores = tb.read_paragraph_scores(spark, small_dir)
    early = scores.where(F.col("scored_at") < "2025-11-01")
    late = scores.where(~(F.col("scored_at") < "2025-11-01"))
    a = ups.upsert_batches(spark, str(tmp_path / "a"), [early, late, early])
    b = ups.upsert_batches(spark, str(tmp_path / "b"), [late, early])
    assert _rows(a) == _rows(b) == _rows(jobs.upsert_scores(spark, small_dir))
