"""Whether class probabilities can be taken at their word, and how to mend them.

A classifier that says 0.7 should be right in 70 of 100 cases.  One trained without
regularisation is usually surer than that, which shifts every count of confident
paragraphs.  Rows labelled 0 or 1 tell how far off it is.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions.probability import SCORED_ROWS_SQL, with_probability_columns
from presswork.session import stored

CURVE_BINS = 10
# Bins that a calibration is fitted to, however many rows there are.
FIT_BINS = 1000
THRESHOLDS = (0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95)


def binned_outcomes(scores: DataFrame, bins: int) -> DataFrame:
    """``bin, n, mean_p1, share1`` over rows labelled 0 or 1, in ``bins`` equal ranges of ``p1``."""
    p = with_probability_columns(scores).where(F.col("p1").isNotNull() & F.col("issue_label").isin(0.0, 1.0))
    place = F.least(F.floor(F.col("p1") * bins), F.lit(bins - 1)).cast("int").alias("bin")
    return p.groupBy(place).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p1").alias("mean_p1"), F.avg("issue_label").alias("share1")
    )


def calibration_curve(scores: DataFrame, bins: int = CURVE_BINS) -> DataFrame:
    """Mean class-1 probability against the share of rows labelled 1, for each bin that has rows.

    ``gap`` is the first minus the second: above 0 where the classifier leans too far to class 1.
    """
    return binned_outcomes(scores, bins).withColumn("gap", F.col("mean_p1") - F.col("share1"))


def confidence_tradeoff(scores: DataFrame, thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """What each confidence threshold keeps, and how often the kept rows are right.

    ``n_issues`` counts issues with at least one kept paragraph, so with a vote;
    ``n_paragraphs`` the kept paragraphs, and ``share`` their part of all scored ones.
    ``accuracy`` is over kept rows with a label, NULL if there are none.  Rows are
    reduced per issue first, which spares a distinct count.
    """
    p = with_probability_columns(scores).where(F.col("max_prob").isNotNull())
    right = F.col("prediction") == F.col("issue_label")

    def kept(t: float) -> Column:
        return F.col("max_prob") >= F.lit(t)

    counts = [
        column
        for i, t in enumerate(thresholds)
        for column in (
            F.count_if(kept(t)).alias(f"kept{i}"),
            F.count_if(kept(t) & F.col("issue_label").isNotNull()).alias(f"labelled{i}"),
            F.count_if(kept(t) & right).alias(f"right{i}"),
        )
    ]
    per_issue = p.groupBy("issue").agg(F.count(F.lit(1)).alias("n"), *counts)
    rows = [
        F.struct(
            F.lit(t).alias("threshold"),
            F.count_if(F.col(f"kept{i}") > 0).alias("n_issues"),
            F.coalesce(F.sum(f"kept{i}"), F.lit(0)).alias("n_paragraphs"),
            (F.sum(f"kept{i}") / F.sum("n")).alias("share"),
            F.try_divide(F.sum(f"right{i}"), F.sum(f"labelled{i}")).alias("accuracy"),
        )
        for i, t in enumerate(thresholds)
    ]
    return per_issue.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def fit_calibration(scores: DataFrame, bins: int = FIT_BINS) -> IsotonicRegressionModel | None:
    """The never-falling curve from ``p1`` to the share labelled 1 that fits best.

    It is fitted to one weighted row for each bin, so its cost doesn't grow with the rows.
    Returns None if no row has label 0 or none has label 1, as these tell nothing apart.
    """
    outcomes = stored(binned_outcomes(scores, bins), "outcomes")
    if outcomes.where("share1 < 1").isEmpty() or outcomes.where("share1 > 0").isEmpty():
        return None
    return IsotonicRegression(
        featuresCol="mean_p1", labelCol="share1", weightCol="n", predictionCol="calibrated_p1"
    ).fit(outcomes.withColumn("n", F.col("n").cast("double")))


def calibrate(scores: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """``scores`` with ``p1`` and ``calibrated_p1``, which equals ``p1`` without a ``model``."""
    p = scores.withColumn("p1", F.get("probability", 1)).where(F.col("p1").isNotNull())
    if model is None:
        return p.withColumn("calibrated_p1", F.col("p1"))
    return model.copy().setFeaturesCol("p1").transform(p)


def publisher_halves(scores: DataFrame, seed: int = 0) -> DataFrame:
    """``series, half``: the publishers of each label, dealt to halves 0 and 1 in turn by a hash."""
    labels = scores.groupBy("series").agg(F.min("issue_label").alias("label"))
    dealt = Window.partitionBy("label").orderBy(F.xxhash64("series", F.lit(seed)), "series")
    return labels.select("series", (F.row_number().over(dealt) % 2).alias("half"))


def recalibrated_scores(scores: DataFrame, seed: int = 0) -> DataFrame:
    """Every scored row with a class-1 probability that other publishers' labels have set right.

    Each half of the publishers is calibrated by the labels of the other half, so no
    publisher's own label flows into its scores.  Where the other half lacks one of the
    labels, as in an archive of few publishers, ``calibrated_p1`` equals ``p1``.
    """
    halves = scores.join(stored(publisher_halves(scores, seed), "halves"), "series")
    first, second = halves.where("half = 0"), halves.where("half = 1")
    both = calibrate(first, fit_calibration(second)).unionByName(calibrate(second, fit_calibration(first)))
    return both.select("series", "issue", "pos", "scored_at", "p1", "calibrated_p1")


# Reference SQL (DuckDB) for the calibration curve and the thresholds.
CALIBRATION_CURVE_SQL = f"""
WITH {SCORED_ROWS_SQL}
SELECT CAST(least(floor(p1 * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(p1) AS mean_p1,
       avg(issue_label) AS share1, avg(p1) - avg(issue_label) AS gap
FROM scored WHERE p1 IS NOT NULL AND issue_label IN (0, 1) GROUP BY ALL
"""

CONFIDENCE_TRADEOFF_SQL = f"""
WITH {SCORED_ROWS_SQL},
thresholds AS (SELECT CAST(k / 20 AS DOUBLE) AS threshold FROM range(10, 20) t(k)),
rated AS (SELECT * FROM scored WHERE max_prob IS NOT NULL)
SELECT threshold,
       count(DISTINCT issue) FILTER (WHERE max_prob >= threshold) AS n_issues,
       count(*) FILTER (WHERE max_prob >= threshold) AS n_paragraphs,
       count(*) FILTER (WHERE max_prob >= threshold) / count(*) AS share,
       avg(CAST(prediction = issue_label AS INTEGER)) FILTER (WHERE max_prob >= threshold) AS accuracy
FROM thresholds, rated GROUP BY threshold
"""
