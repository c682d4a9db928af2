"""From raw corpus and directory to one verdict and representative per publisher.

Builds the paragraph dataset, trains and saves the classifier, scores
every dataset paragraph with the reloaded model, stores the scores and
reduces them to one row per publisher: the verdict from the mean class-0
probability and the paragraph with the highest probability of the
verdict's class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswork.operators.groups import VERDICT_CUT, representatives
from presswork.plans.dataset import DatasetParams, build_paragraph_dataset
from presswork.plans.training import TrainingParams, train_and_score


def publisher_verdicts(scored: DataFrame, key: str = "series", cut: float = VERDICT_CUT) -> DataFrame:
    """``key, verdict, mean_p0, issue, pos, cleaned_paragraph, score`` from model-scored rows."""
    return representatives(scored, key, cut).select(
        key, "verdict", "mean_p0", "issue", "pos", "cleaned_paragraph", "score"
    )


def end_to_end(
    spark: SparkSession,
    issues: DataFrame,
    catalogue: DataFrame,
    stop_words: DataFrame,
    out_dir: str,
    dataset_params: DatasetParams = DatasetParams(),
    training_params: TrainingParams = TrainingParams(),
) -> DataFrame:
    build = build_paragraph_dataset(spark, issues, catalogue, stop_words, f"{out_dir}/dataset", dataset_params)
    scored, _ = train_and_score(build, out_dir, training_params)
    verdicts_path = f"{out_dir}/verdicts"
    publisher_verdicts(scored).write.parquet(verdicts_path)
    return spark.read.parquet(verdicts_path)
