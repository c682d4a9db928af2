"""Evaluation of a scoring run: curves, areas, confusion counts and summary metrics.

Curves are exact: rows are counted per distinct score, and running counts
in descending score order come from range-partitioned running sums, so a
curve with billions of distinct scores is not built in one task.  Areas
are trapezoid sums over those points, written so that each point only
needs its own running counts (the previous point is the running count
minus the point's own count).  Summary metrics come from the small
confusion-count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.hashing import hash_side
from presswork.functions.probability import SCORED_ROWS_SQL, with_probability_columns
from presswork.operators.ordering import running_sums
from presswork.session import stored

CURVE_CLASSES = (0, 1)


def labelled_scores(scores: DataFrame) -> DataFrame:
    """Rows with a label and a probability array, with their class columns."""
    return with_probability_columns(scores).where(
        F.col("issue_label").isNotNull() & F.col("probability").isNotNull()
    )


def class_scores(scores: DataFrame) -> DataFrame:
    """One row per scored paragraph and class position of its probability array."""
    p = with_probability_columns(scores).where(F.col("probability").isNotNull())
    return p.select(
        "issue",
        "pos",
        "scored_at",
        "issue_label",
        "prediction",
        F.posexplode("probability").alias("class", "score"),
    ).select("issue", "pos", "scored_at", "issue_label", "prediction", F.col("class").cast("int"), "score")


def confusion_counts(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return labelled_scores(scores).groupBy(
        *group_cols, F.col("issue_label").alias("label"), F.col("prediction").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Counts for every (label, predicted) pair over the classes seen on either side.

    The class grid is built by exploding the (small) class set twice, so
    empty cells appear with ``n = 0``.
    """
    counts = confusion_counts(scores)
    classes = counts.agg(
        F.array_sort(F.array_union(F.collect_set("label"), F.collect_set("predicted"))).alias("c")
    )
    grid = classes.select(F.explode("c").alias("label"), "c").select("label", F.explode("c").alias("predicted"))
    return grid.join(counts, ["label", "predicted"], "left").select(
        "label", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def _one_vs_rest_counts(scores: DataFrame, classes=CURVE_CLASSES) -> DataFrame:
    p = labelled_scores(scores)
    per_class = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("class"),
                    F.get(F.col("probability"), c).alias("score"),
                    (F.col("issue_label") == F.lit(float(c))).alias("positive"),
                )
                for c in classes
            ]
        )
    )
    rows = p.select(per_class.alias("r")).select("r.*").where(F.col("score").isNotNull())
    return rows.groupBy("class", "score").agg(
        F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg")
    )


def _curve_counts(scores: DataFrame, classes=CURVE_CLASSES) -> DataFrame:
    """Per class and distinct score: counts and running counts at or above it, with totals."""
    counts = stored(_one_vs_rest_counts(scores, classes), "class-counts")
    cum = running_sums(counts, "score", ["pos", "neg"], group_cols=["class"])
    totals = counts.groupBy("class").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # One row per curve class.
    return cum.join(F.broadcast(totals), "class")


def _rate(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def roc_curve(scores: DataFrame, classes=CURVE_CLASSES) -> DataFrame:
    """``class, threshold, fpr, tpr``: one point per distinct score plus (0, 0) at +Infinity."""
    c = _curve_counts(scores, classes)
    points = c.select(
        F.col("class").cast("int").alias("class"),
        F.col("score").alias("threshold"),
        _rate(F.col("cum_neg"), F.col("N")).alias("fpr"),
        _rate(F.col("cum_pos"), F.col("P")).alias("tpr"),
    )
    origin = c.groupBy("class", "P", "N").agg(F.count(F.lit(1)).alias("_k")).select(
        F.col("class").cast("int").alias("class"),
        F.lit(float("inf")).alias("threshold"),
        _rate(F.lit(0), F.col("N")).alias("fpr"),
        _rate(F.lit(0), F.col("P")).alias("tpr"),
    )
    return points.unionByName(origin)


def pr_curve(scores: DataFrame, classes=CURVE_CLASSES) -> DataFrame:
    """``class, threshold, recall, precision``: one point per distinct score plus (0, 1) at +Infinity."""
    c = _curve_counts(scores, classes)
    points = c.select(
        F.col("class").cast("int").alias("class"),
        F.col("score").alias("threshold"),
        _rate(F.col("cum_pos"), F.col("P")).alias("recall"),
        _rate(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
    )
    origin = c.groupBy("class", "P").agg(F.count(F.lit(1)).alias("_k")).select(
        F.col("class").cast("int").alias("class"),
        F.lit(float("inf")).alias("threshold"),
        _rate(F.lit(0), F.col("P")).alias("recall"),
        F.lit(1.0).alias("precision"),
    )
    return points.unionByName(origin)


def _binary_terms(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per distinct class-1 score (label above 0.5 positive): counts and area terms.

    ``roc`` is the score's negatives times the positives ranked above them,
    ties counting one half; ``pr`` is the trapezoid between this PR point
    and the previous one (the first point pairs with its own precision).
    """
    return _area_terms(labelled_scores(scores).where(F.col("p1").isNotNull()), group_cols)


def _area_terms(p: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    positive = F.col("issue_label") > F.lit(0.5)
    counts = p.groupBy(*group_cols, F.col("p1").alias("score")).agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg")
    )
    cum = running_sums(stored(counts, "score-counts"), "score", ["pos", "neg"], group_cols=list(group_cols))
    prev_pos = F.col("cum_pos") - F.col("pos")
    prev_all = prev_pos + F.col("cum_neg") - F.col("neg")
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    prev_precision = F.when(prev_all > 0, prev_pos / prev_all).otherwise(precision)
    return cum.select(
        *group_cols,
        F.col("pos").cast("double").alias("pos"),
        F.col("neg").cast("double").alias("neg"),
        (F.col("neg") * (F.col("cum_pos") - F.col("pos") / F.lit(2.0))).alias("roc"),
        (F.col("pos") * (precision + prev_precision) / F.lit(2.0)).alias("pr"),
    )


def _area_columns(P, N, roc_sum, pr_sum):
    auc_roc = F.when((P > 0) & (N > 0), roc_sum / (P * N))
    auc_pr = F.when(P > 0, pr_sum / P)
    return auc_roc, auc_pr


def auc_roc(scores: DataFrame) -> DataFrame:
    t = _binary_terms(scores)
    roc, _ = _area_columns(F.sum("pos"), F.sum("neg"), F.sum("roc"), F.sum("pr"))
    return t.agg(roc.alias("auc_roc"))


def auc_pr(scores: DataFrame) -> DataFrame:
    t = _binary_terms(scores)
    _, pr = _area_columns(F.sum("pos"), F.sum("neg"), F.sum("roc"), F.sum("pr"))
    return t.agg(pr.alias("auc_pr"))


def _class_terms(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per true label: support, correct rows and support-weighted precision, recall and F1."""
    counts = confusion_counts(scores, group_cols)
    by_label = counts.groupBy(*group_cols, "label").agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("predicted") == F.col("label"), F.col("n")).otherwise(F.lit(0))).alias("tp"),
    )
    by_prediction = counts.groupBy(*group_cols, F.col("predicted").alias("label")).agg(
        F.sum("n").alias("predicted_n")
    )
    per = by_label.join(by_prediction, [*group_cols, "label"], "left")
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted_n").cast("double")), F.lit(0.0))
    recall = F.col("tp").cast("double") / F.col("support").cast("double")
    f1 = F.when(precision + recall > 0, F.lit(2.0) * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    return per.select(
        *group_cols,
        F.col("support").cast("double").alias("support"),
        F.col("tp").cast("double").alias("tp"),
        (F.col("support") * precision).alias("w_precision"),
        (F.col("support") * recall).alias("w_recall"),
        (F.col("support") * f1).alias("w_f1"),
    )


def _class_metric_columns(total, tp, w_precision, w_recall, w_f1):
    ok = total > 0
    return (
        F.when(ok, tp / total),
        F.when(ok, w_precision / total),
        F.when(ok, w_recall / total),
        F.when(ok, w_f1 / total),
    )


def multiclass_metrics(scores: DataFrame) -> DataFrame:
    """Accuracy and label-weighted precision, recall and F1; one row, NULLs when empty."""
    t = _class_terms(scores)
    acc, prec, rec, f1 = _class_metric_columns(
        F.sum("support"), F.sum("tp"), F.sum("w_precision"), F.sum("w_recall"), F.sum("w_f1")
    )
    return t.agg(
        acc.alias("accuracy"),
        prec.alias("weighted_precision"),
        rec.alias("weighted_recall"),
        f1.alias("weighted_f1"),
    )


def metric_report(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The six summary metrics in one row (per group), from one aggregate.

    Area terms (one row per distinct score) and class terms (one row per
    label) are stacked into a single narrow table with NULLs in the other
    family's columns, so both sets of figures come out of one aggregation.
    With ``group_cols`` every figure is computed within each group.
    """
    area = _binary_terms(scores, group_cols)
    cls = _class_terms(scores, group_cols)
    area_cols = ["pos", "neg", "roc", "pr"]
    class_cols = ["support", "tp", "w_precision", "w_recall", "w_f1"]
    null = F.lit(None).cast("double")
    stacked = area.select(*group_cols, *area_cols, *[null.alias(c) for c in class_cols]).unionByName(
        cls.select(*group_cols, *[null.alias(c) for c in area_cols], *class_cols)
    )
    roc, pr = _area_columns(F.sum("pos"), F.sum("neg"), F.sum("roc"), F.sum("pr"))
    acc, prec, rec, f1 = _class_metric_columns(
        F.sum("support"), F.sum("tp"), F.sum("w_precision"), F.sum("w_recall"), F.sum("w_f1")
    )
    return stacked.groupBy(*group_cols).agg(
        roc.alias("auc_roc"),
        pr.alias("auc_pr"),
        acc.alias("accuracy"),
        prec.alias("precision"),
        rec.alias("recall"),
        f1.alias("f1_score"),
    )


def split_metric_report(
    scores: DataFrame, key: str = "series", seed: int = 0, train_fraction: float = 0.8
) -> DataFrame:
    """The six summary metrics for the train side and the test side separately.

    Each scored row goes to the side its publisher is assigned to by the
    dataset build's publisher hash, so the held-out figures sit next to the
    figures on the data the model was fitted on.  One row per side that
    holds labelled scored rows.
    """
    sided = scores.withColumn("split", hash_side(F.col(key), seed, train_fraction))
    return metric_report(sided, ["split"]).select(
        "split", "auc_roc", "auc_pr", "accuracy", "precision", "recall", "f1_score"
    )


def binned_auc(scores: DataFrame, num_bins: int = 1000) -> DataFrame:
    """Areas under ROC and PR from scores in bins, without sorting all of them.

    Up to ``num_bins`` different scores have a bin each, which gives the exact areas.
    Otherwise bins end at quantiles of the positives' scores and at as many of the
    negatives', so that none holds more than a small share of either, however few
    there are.  Returns one row; an area is NULL when its curve is undefined.
    """
    p = labelled_scores(scores).where(F.col("p1").isNotNull()).select("p1", "issue_label")
    few = p.select("p1").distinct().limit(num_bins + 1).count() <= num_bins
    if few:
        bins = p.withColumn("bin", F.col("p1"))
    else:
        # k cuts of each side make at most 2k + 1 bins.
        k = (num_bins - 1) // 2
        shares = [i / max(1, k - 1) for i in range(k)]
        sides = [p.where(side).approxQuantile("p1", shares, 0.1 / num_bins) for side in ("issue_label > 0.5", "issue_label <= 0.5")]
        cuts = [float("-inf"), *sorted({c for side in sides for c in side}), float("inf")]
        bins = Bucketizer(splits=cuts, inputCol="p1", outputCol="bin").transform(p)
    terms = _area_terms(bins.select(F.col("bin").alias("p1"), "issue_label"))
    roc, pr = _area_columns(F.sum("pos"), F.sum("neg"), F.sum("roc"), F.sum("pr"))
    return terms.agg(roc.alias("auc_roc"), pr.alias("auc_pr"))


# Reference SQL (DuckDB) for the evaluation queries.  The areas are written
# independently of the running-sum form above: AUC-ROC as the share of
# (positive, negative) pairs ordered correctly, AUC-PR as trapezoids
# between consecutive points found with ``lag``.
_LABELLED_SQL = f"""{SCORED_ROWS_SQL},
labelled AS (SELECT * FROM scored WHERE issue_label IS NOT NULL AND probability IS NOT NULL)"""

CLASS_SCORES_SQL = f"""
WITH {SCORED_ROWS_SQL}
SELECT issue, pos, scored_at, issue_label, prediction,
       CAST(generate_subscripts(probability, 1) - 1 AS INTEGER) AS class, unnest(probability) AS score
FROM scored WHERE probability IS NOT NULL
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_LABELLED_SQL},
classes AS (
  SELECT issue_label AS k FROM labelled UNION SELECT prediction FROM labelled WHERE prediction IS NOT NULL
)
SELECT a.k AS label, b.k AS predicted,
       (SELECT count(*) FROM labelled l WHERE l.issue_label = a.k AND l.prediction = b.k) AS n
FROM classes a, classes b
"""

_CURVE_COUNTS_SQL = f"""{_LABELLED_SQL},
points AS (
  SELECT c AS class, probability[c + 1] AS score, issue_label = c AS positive
  FROM labelled, (VALUES (0), (1)) t(c)
),
grouped AS (
  SELECT class, score, count(*) FILTER (WHERE positive) AS pos, count(*) FILTER (WHERE NOT positive) AS neg
  FROM points WHERE score IS NOT NULL GROUP BY class, score
),
totals AS (SELECT class, sum(pos) AS P, sum(neg) AS N FROM grouped GROUP BY class),
cum AS (
  SELECT g.class, g.score,
         sum(pos) OVER (PARTITION BY g.class ORDER BY score DESC) AS cp,
         sum(neg) OVER (PARTITION BY g.class ORDER BY score DESC) AS cn,
         t.P, t.N
  FROM grouped g JOIN totals t USING (class)
)"""

ROC_CURVE_SQL = f"""
WITH {_CURVE_COUNTS_SQL}
SELECT CAST(class AS INTEGER) AS class, score AS threshold,
       CASE WHEN N > 0 THEN cn / N END AS fpr, CASE WHEN P > 0 THEN cp / P END AS tpr
FROM cum
UNION ALL
SELECT CAST(class AS INTEGER), 'Infinity'::DOUBLE,
       CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END
FROM totals
"""

PR_CURVE_SQL = f"""
WITH {_CURVE_COUNTS_SQL}
SELECT CAST(class AS INTEGER) AS class, score AS threshold,
       CASE WHEN P > 0 THEN cp / P END AS recall, cp / (cp + cn) AS precision
FROM cum
UNION ALL
SELECT CAST(class AS INTEGER), 'Infinity'::DOUBLE, CASE WHEN P > 0 THEN 0.0 END, 1.0
FROM totals
"""

_BINARY_SQL = f"""{_LABELLED_SQL},
binary_rows AS (SELECT p1 AS score, issue_label > 0.5 AS positive FROM labelled WHERE p1 IS NOT NULL),
by_score AS (
  SELECT score, count(*) FILTER (WHERE positive) AS pos, count(*) FILTER (WHERE NOT positive) AS neg
  FROM binary_rows GROUP BY score
),
roc_area AS (
  SELECT CASE WHEN (SELECT sum(pos) FROM by_score) > 0 AND (SELECT sum(neg) FROM by_score) > 0 THEN
    (SELECT sum(a.pos * b.neg * CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END)
     FROM by_score a, by_score b WHERE a.pos > 0 AND b.neg > 0)
    / ((SELECT sum(pos) FROM by_score) * (SELECT sum(neg) FROM by_score)) END AS auc_roc
),
pr_points AS (
  SELECT score,
         sum(pos) OVER (ORDER BY score DESC) / (SELECT sum(pos) FROM by_score) AS r,
         sum(pos) OVER (ORDER BY score DESC) / sum(pos + neg) OVER (ORDER BY score DESC) AS p
  FROM by_score
),
pr_lagged AS (
  SELECT r, p, coalesce(lag(r) OVER (ORDER BY score DESC), 0.0) AS r0,
         coalesce(lag(p) OVER (ORDER BY score DESC), p) AS p0
  FROM pr_points
),
pr_area AS (
  SELECT CASE WHEN (SELECT sum(pos) FROM by_score) > 0 THEN sum((r - r0) * (p + p0) / 2) END AS auc_pr
  FROM pr_lagged
)"""

AUC_ROC_SQL = f"WITH {_BINARY_SQL} SELECT auc_roc FROM roc_area"

AUC_PR_SQL = f"WITH {_BINARY_SQL} SELECT auc_pr FROM pr_area"

_CLASS_METRICS_SQL = f"""
by_label AS (
  SELECT issue_label AS c, count(*) AS support, count(*) FILTER (WHERE prediction = issue_label) AS tp
  FROM labelled GROUP BY issue_label
),
by_prediction AS (SELECT prediction AS c, count(*) AS npred FROM labelled GROUP BY prediction),
per_class AS (
  SELECT l.c, support, tp,
         CASE WHEN coalesce(npred, 0) = 0 THEN 0.0 ELSE tp / npred END AS prec,
         tp / support AS rec
  FROM by_label l LEFT JOIN by_prediction p USING (c)
),
with_f1 AS (
  SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1 FROM per_class
),
class_metrics AS (
  SELECT sum(tp) / sum(support) AS accuracy,
         sum(support * prec) / sum(support) AS weighted_precision,
         sum(support * rec) / sum(support) AS weighted_recall,
         sum(support * f1) / sum(support) AS weighted_f1
  FROM with_f1
)"""

MULTICLASS_METRICS_SQL = f"WITH {_LABELLED_SQL}, {_CLASS_METRICS_SQL} SELECT * FROM class_metrics"

METRIC_REPORT_SQL = f"""
WITH {_BINARY_SQL}, {_CLASS_METRICS_SQL}
SELECT roc_area.auc_roc, pr_area.auc_pr, class_metrics.accuracy,
       class_metrics.weighted_precision AS precision, class_metrics.weighted_recall AS recall,
       class_metrics.weighted_f1 AS f1_score
FROM roc_area, pr_area, class_metrics
"""


def _split_metric_report_sql() -> str:
    side = (
        "CASE WHEN CAST(CAST(('0x' || substr(md5('0:' || series), 1, 8)) AS UBIGINT) AS DOUBLE) "
        "/ 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END"
    )
    parts = []
    for name in ("train", "test"):
        rows = f"(SELECT * FROM paragraph_scores WHERE {side} = '{name}') AS paragraph_scores"
        body = METRIC_REPORT_SQL.replace("FROM paragraph_scores", f"FROM {rows}")
        parts.append(f"SELECT '{name}' AS split, * FROM ({body}) WHERE accuracy IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) for the metric report on each side of the publisher split.
SPLIT_METRIC_REPORT_SQL = _split_metric_report_sql()
