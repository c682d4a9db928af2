"""Repeatable samples of scored paragraphs for labelling by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions.probability import class_probability
from presswork.operators.distributions import HIGH_BAND, LOW_BAND
from presswork.operators.upsert import UPSERT_SCORES_SQL, latest_per_key

SAMPLE_SIZE = 50


def annotation_sample(scores: DataFrame, k: int = SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """Up to ``k`` current paragraphs for each label and score band, with their weights.

    Labels are inherited from the publisher, so both sure and doubtful paragraphs of
    every label are worth checking.  Rows are taken by the least MD5 digest of
    ``seed:issue:pos``: the same ones whatever the order of the input and the other
    strata.  ``weight`` says how many paragraphs of its stratum a row stands for.
    """
    current = latest_per_key(scores).withColumn("p0", class_probability("probability", 0)).where(F.col("p0").isNotNull())
    band = F.when(F.col("p0") > HIGH_BAND, "high").when(F.col("p0") < LOW_BAND, "low").otherwise("middle")
    rows = current.withColumns({"band": band, "digest": F.md5(F.encode(F.concat(F.lit(f"{seed}:"), "issue", F.lit(":"), "pos"), "UTF-8"))})
    sizes = rows.groupBy(F.col("issue_label").alias("_label"), F.col("band").alias("_band")).agg(F.count("*").alias("stratum_size"))
    place = F.row_number().over(Window.partitionBy("issue_label", "band").orderBy("digest"))
    taken = rows.withColumn("place", place).where(F.col("place") <= k)
    same = F.col("issue_label").eqNullSafe(F.col("_label")) & (F.col("band") == F.col("_band"))
    return taken.join(sizes, same).select(
        "series",
        "issue",
        "pos",
        "date",
        "cleaned_paragraph",
        "issue_label",
        "p0",
        "band",
        "stratum_size",
        (F.col("stratum_size") / F.least(F.col("stratum_size"), F.lit(k))).alias("weight"),
    )


# Reference SQL (DuckDB) for the sample to label by hand.
ANNOTATION_SAMPLE_SQL = f"""
WITH banded AS (
  SELECT *, probability[1] AS p0,
         CASE WHEN probability[1] > 0.7 THEN 'high' WHEN probability[1] < 0.4 THEN 'low' ELSE 'middle' END AS band
  FROM ({UPSERT_SCORES_SQL}) WHERE probability[1] IS NOT NULL
),
ordered AS (
  SELECT *, count(*) OVER (PARTITION BY issue_label, band) AS stratum_size,
         row_number() OVER (PARTITION BY issue_label, band ORDER BY md5('0:' || issue || ':' || pos)) AS place
  FROM banded
)
SELECT series, issue, pos, date, cleaned_paragraph, issue_label, p0, band, stratum_size,
       stratum_size / least(stratum_size, 50) AS weight
FROM ordered WHERE place <= 50
"""
