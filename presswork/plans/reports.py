"""Report jobs over one stored scoring run.

The issue report writes the top-10 table, the indexed confident mistakes,
the indexed per-issue votes, the vote summary and the class-0 probability
histograms of the top 10 and of the mistakes, all from confident rows that
are stored once.  The series report writes
one verdict-and-representative table and the per-series histograms.  Each
job returns its main table; the side tables are written under ``out_dir``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from presswork.operators import distributions as dist
from presswork.operators import groups as grp
from presswork.operators import reports as rep
from presswork.session import stored
from presswork.sources.csv import write_csv


@dataclass(frozen=True)
class ReportParams:
    threshold: float = rep.CONFIDENCE
    top_k: int = rep.TOP_K
    bins: int = dist.BINS
    verdict_cut: float = grp.VERDICT_CUT


def issue_report(scores: DataFrame, out_dir: str, params: ReportParams = ReportParams()) -> DataFrame:
    spark = scores.sparkSession
    sure = stored(rep.confident(scores, params.threshold), "confident")
    top = rep.top_of(sure, params.top_k)
    top.write.parquet(f"{out_dir}/top_confident")
    wrong = rep.mistakes_of(sure)
    wrong.write.parquet(f"{out_dir}/mistakes")
    votes = rep.votes_of(sure)
    votes.write.parquet(f"{out_dir}/votes")
    stored_votes = spark.read.parquet(f"{out_dir}/votes")
    write_csv(rep.indexed_votes(stored_votes), f"{out_dir}/votes_indexed_csv")
    rep.vote_summary(stored_votes).write.parquet(f"{out_dir}/vote_summary")
    top_stored = spark.read.parquet(f"{out_dir}/top_confident")
    dist.histogram(top_stored, "p0", params.bins).write.parquet(f"{out_dir}/top_histogram")
    wrong_stored = spark.read.parquet(f"{out_dir}/mistakes")
    dist.histogram(wrong_stored, "p0", params.bins).write.parquet(f"{out_dir}/mistake_histogram")
    return stored_votes


def series_report(scores: DataFrame, out_dir: str, params: ReportParams = ReportParams()) -> DataFrame:
    spark = scores.sparkSession
    reps = grp.group_representative(scores, "series", params.verdict_cut)
    reps.write.parquet(f"{out_dir}/verdicts")
    hist = dist.grouped_histogram(scores.selectExpr("series", "get(probability, 0) AS p0"), "p0", ["series"], params.bins)
    hist.write.parquet(f"{out_dir}/series_histograms")
    return spark.read.parquet(f"{out_dir}/verdicts")
