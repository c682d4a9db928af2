"""What a newer model changes on the paragraphs that an older one scored too."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.probability import SCORED_ROWS_SQL, with_probability_columns


def latest_per_version(scores: DataFrame) -> DataFrame:
    """One row per model version and paragraph: the one that a merge of scores keeps.

    Only rows with a class-0 probability count.
    """
    p = with_probability_columns(scores).where(F.col("p0").isNotNull())
    best = F.max(F.struct("scored_at", "p1", "series", "date", "issue_label", "cleaned_paragraph", "probability", "p0", "prediction")).alias("best")
    return p.groupBy("model_version", "issue", "pos").agg(best).select(
        "model_version", "issue", "pos", "best.series", "best.issue_label", "best.p0", "best.prediction"
    )


def compare_models(scores: DataFrame) -> DataFrame:
    """Per pair of model versions and publisher: flipped, mended and broken paragraphs, and drift.

    Only paragraphs that both versions scored count.  ``old_version`` is the lesser
    name; publisher and label are those of the new version's row.  A flip is mended
    if the new prediction equals the label, broken if the old one did; without a
    label it is neither.  ``mean_shift`` is the mean change of the class-0 probability.
    """
    latest = latest_per_version(scores)
    old = latest.select(
        "issue", "pos", F.col("model_version").alias("old_version"), F.col("p0").alias("old_p0"), F.col("prediction").alias("old_class")
    )
    both = latest.withColumnRenamed("model_version", "new_version").join(old, ["issue", "pos"])
    label, new_class, old_class = F.col("issue_label"), F.col("prediction"), F.col("old_class")
    return both.where("old_version < new_version").groupBy("old_version", "new_version", "series").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(old_class != new_class).alias("n_flipped"),
        F.count_if((old_class != label) & (new_class == label)).alias("n_mended"),
        F.count_if((old_class == label) & (new_class != label)).alias("n_broken"),
        F.avg(F.col("p0") - F.col("old_p0")).alias("mean_shift"),
    )


# Reference SQL (DuckDB) for the comparison of model versions.
COMPARE_MODELS_SQL = f"""
WITH {SCORED_ROWS_SQL},
ordered AS (
  SELECT *, row_number() OVER (
    PARTITION BY model_version, issue, pos
    ORDER BY scored_at DESC, p1 DESC NULLS LAST, series DESC NULLS LAST, date DESC NULLS LAST,
             issue_label DESC NULLS LAST, cleaned_paragraph DESC NULLS LAST, probability DESC) AS rn
  FROM scored WHERE p0 IS NOT NULL
),
latest AS (SELECT * FROM ordered WHERE rn = 1)
SELECT o.model_version AS old_version, n.model_version AS new_version, n.series, count(*) AS n,
       count(*) FILTER (WHERE o.prediction <> n.prediction) AS n_flipped,
       count(*) FILTER (WHERE o.prediction <> n.issue_label AND n.prediction = n.issue_label) AS n_mended,
       count(*) FILTER (WHERE o.prediction = n.issue_label AND n.prediction <> n.issue_label) AS n_broken,
       avg(n.p0 - o.p0) AS mean_shift
FROM latest o JOIN latest n ON o.issue = n.issue AND o.pos = n.pos AND o.model_version < n.model_version
GROUP BY o.model_version, n.model_version, n.series
"""
