"""Choose how strongly to regularise the classifier, by publishers it never saw."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.operators import features as feat
from presswork.operators import metrics as met
from presswork.operators import model as mdl
from presswork.plans.cross_validation import fit_at_once, fold_of
from presswork.session import stored

PENALTIES = (0.0, 0.01, 0.1)
LEAST_PROBABILITY = 1e-15


def held_out_losses(train: DataFrame, penalties: tuple[float, ...], params: mdl.ModelParams) -> DataFrame:
    """``penalty, loss, correct`` of every row of ``train``, by models of the other folds' publishers.

    Folds whose other rows lack one of the classes are left out.
    """
    label = params.label_col
    rows = feat.filled_bucket_counts(train.withColumn("fold", fold_of(F.col("series"))), ["fold", label])
    labels: dict[int, set] = {}
    for r in rows.select("fold", label).distinct().collect():  # two labels for each fold
        labels.setdefault(r[0], set()).add(r[1])
    fits = []
    for fold in sorted(labels):
        if len(set().union(*[labels[other] for other in labels if other != fold])) == len(params.classes):
            others = rows.where(F.col("fold") != fold)
            weights = feat.idf().fit(others)
            known, unseen = weights.transform(others), weights.transform(rows.where(F.col("fold") == fold))
            fits += [(penalty, known, unseen) for penalty in penalties]

    def losses(fit: tuple) -> DataFrame:
        penalty, known, unseen = fit
        scored = mdl.class_columns(mdl.fit_on_filled_buckets(known, replace(params, reg_param=penalty)).transform(unseen))
        p = F.when(F.col(label) == params.classes[0], F.col("p0")).otherwise(F.col("p1"))
        loss = -F.log(F.greatest(p, F.lit(LEAST_PROBABILITY)))
        return stored(scored.select(F.lit(penalty).alias("penalty"), loss.alias("loss"), (F.col("prediction") == F.col(label)).alias("correct")), "losses")

    found = fit_at_once(train.sparkSession, losses, fits)
    return reduce(DataFrame.union, found, train.sparkSession.createDataFrame([], "penalty double, loss double, correct boolean"))


def tune_classifier(
    paragraphs: DataFrame, out_dir: str, penalties: tuple[float, ...] = PENALTIES, params: mdl.ModelParams = mdl.ModelParams()
) -> DataFrame:
    """``penalty, n, log_loss, accuracy, chosen``; the classifier fitted with the chosen penalty is saved.

    ``paragraphs`` is a stored table of cleaned, labelled paragraphs with their side
    (``split``).  The least penalty among those with the lowest loss is chosen.  Under
    ``out_dir``: ``model`` (word weights and classifier, from all training rows) and
    ``metric_report`` (over the test side).
    """
    train = paragraphs.where((F.col("split") == "train") & F.col(params.label_col).isin(*params.classes))
    mdl.class_counts(train, params)
    losses = held_out_losses(train, penalties, params).groupBy("penalty").agg(
        F.count("*").alias("n"), F.avg("loss").alias("log_loss"), F.avg(F.col("correct").cast("double")).alias("accuracy")
    )
    found = {r.penalty: r for r in losses.collect()}  # a row per penalty
    best = min(penalties, key=lambda p: (found[p].log_loss if p in found else 0.0, p))
    words = feat.fit_featuriser(train)
    columns = [params.features_col, params.label_col]
    classifier = mdl.fit_classifier(stored(words.transform(train).select(*columns), "training-features"), replace(params, reg_param=best))
    mdl.save_model(mdl.classifier_pipeline(words, classifier), f"{out_dir}/model")
    test = mdl.load_model(f"{out_dir}/model").transform(paragraphs.where(F.col("split") == "test"))
    met.metric_report(mdl.with_probability_array(test)).write.parquet(f"{out_dir}/metric_report")
    rows = [(p, *((found[p].n, found[p].log_loss, found[p].accuracy) if p in found else (0, None, None)), p == best) for p in penalties]
    return paragraphs.sparkSession.createDataFrame(rows, "penalty double, n bigint, log_loss double, accuracy double, chosen boolean")
