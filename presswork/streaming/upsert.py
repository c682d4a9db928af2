"""Merge a stream of scoring output into the current-scores table.

Each micro-batch is merged with the latest-write-wins rule of
:mod:`presswork.operators.upsert`.  A replayed batch therefore changes nothing,
late rows with an older ``scored_at`` never win, and the final table equals the
batch merge of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswork.operators.upsert import merge_scores, scores_table
from presswork.sources import schemas
from presswork.sources.bucketed import BucketedTable
from presswork.streaming import read_stream, run_available


def start(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> BucketedTable:
    table = scores_table(spark, f"{out_dir}/current")
    stream = read_stream(spark, source, schemas.PARAGRAPH_SCORES, max_files)
    run_available(stream.writeStream.foreachBatch(lambda batch, _: merge_scores(table, batch)), f"{out_dir}/checkpoint")
    return table


def run(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    return start(spark, source, out_dir, max_files).read()
