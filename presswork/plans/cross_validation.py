"""Judge every publisher by a classifier that never saw its paragraphs."""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.hashing import md5_unit
from presswork.functions.probability import with_probability_columns
from presswork.operators import features as feat
from presswork.operators import metrics as met
from presswork.operators import model as mdl
from presswork.operators.groups import verdict_of

FOLDS = 5
# Fits that run at the same time: one alone leaves cores idle between its many short jobs,
# but each keeps its training rows in memory.
PARALLEL_FITS = 2
SCORED = ["series", "issue", "date", "pos", "issue_label", "cleaned_paragraph"]


def fold_of(series: Column, folds: int = FOLDS, seed: int = 0) -> Column:
    """A publisher's fold, from the hash that also splits train from test."""
    return F.floor(md5_unit(F.concat(F.lit(f"{seed}:"), series)) * folds).cast("int")


def fit_at_once(spark: SparkSession, fit: Callable[[Any], Any], cases: list) -> list:
    """``fit`` of each of ``cases``, a few at a time, in their order."""
    with ThreadPool(PARALLEL_FITS) as pool:
        return pool.map(inheritable_thread_target(spark)(fit), cases, chunksize=1)


def held_out_scores(
    paragraphs: DataFrame, out_path: str, folds: int = FOLDS, seed: int = 0, params: mdl.ModelParams = mdl.ModelParams()
) -> DataFrame:
    """Class probabilities of every row of stored ``paragraphs``, by the model of the other folds.

    Word weights and classifier are fitted anew for each fold, on word counts that all folds
    share.  Where the other folds lack one of the classes, ``probability`` is NULL.
    """
    rows = feat.filled_bucket_counts(paragraphs.withColumn("fold", fold_of(F.col("series"), folds, seed)), [*SCORED, "fold"])

    def write_scores(fold: int) -> None:
        own, others = rows.where(F.col("fold") == fold), rows.where(F.col("fold") != fold)
        train = others.where(F.col(params.label_col).isin(*params.classes))
        if train.select(params.label_col).distinct().count() == len(params.classes):
            weights = feat.idf().fit(others)
            model = mdl.fit_on_filled_buckets(weights.transform(train), params)
            scored = mdl.with_probability_array(model.transform(weights.transform(own)))
        else:
            scored = own.withColumn("probability", F.lit(None).cast("array<double>"))
        scored.select(*SCORED, "probability").write.parquet(f"{out_path}/fold={fold}")

    fit_at_once(paragraphs.sparkSession, write_scores, list(range(folds)))
    return paragraphs.sparkSession.read.parquet(out_path)


def cross_validate(paragraphs: DataFrame, out_dir: str, folds: int = FOLDS) -> DataFrame:
    """``series, fold, n, n_correct, mean_p0, verdict`` from held-out scores.

    The scores and their metric report are stored under ``out_dir``.
    """
    scores = held_out_scores(paragraphs, f"{out_dir}/held_out", folds)
    met.metric_report(scores).write.parquet(f"{out_dir}/metric_report")
    scored = F.count("p0") > 0
    return with_probability_columns(scores).groupBy("series", "fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(scored, F.count_if(F.col("prediction") == F.col("issue_label"))).alias("n_correct"),
        F.avg("p0").alias("mean_p0"),
        F.when(scored, verdict_of(F.avg("p0"))).alias("verdict"),
    )
