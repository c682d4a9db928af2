"""Where the archive has holes: stretches without an issue of a paper that came out regularly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How many times a paper's usual interval a stretch must exceed.
GAP_FACTOR = 3


def archive_gaps(issues: DataFrame, factor: int = GAP_FACTOR) -> DataFrame:
    """Unusually long stretches between two issue days of a publisher.

    ``usual_days`` is the median interval between days with an issue.  A stretch of more
    than ``factor`` times as many days is a gap, from the day ``last_issue`` to ``next_issue``.
    An issue without a date counts on the day that its id names.  Only the different
    days of each publisher are shuffled, which a calendar bounds.
    """
    named = F.regexp_extract("issue", r"/(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")
    days = issues.select("series", F.coalesce("date", named).alias("day")).where(F.col("day").isNotNull()).distinct()
    in_order = Window.partitionBy("series").orderBy("day")
    steps = days.select("series", F.lag("day").over(in_order).alias("last_issue"), F.col("day").alias("next_issue"))
    steps = steps.where(F.col("last_issue").isNotNull()).withColumn("days", F.date_diff("next_issue", "last_issue"))
    usual = F.percentile("days", F.lit(0.5)).over(Window.partitionBy("series"))
    return steps.withColumn("usual_days", usual).where(F.col("days") > factor * F.col("usual_days"))


# Reference SQL (DuckDB) for the gaps.
ARCHIVE_GAPS_SQL = r"""
WITH days AS (
  SELECT DISTINCT series, coalesce(date, try_cast(regexp_extract(issue, '/(\d{4}-\d{2}-\d{2})/', 1) AS DATE)) AS day
  FROM issues
),
steps AS (
  SELECT series, lag(day) OVER (PARTITION BY series ORDER BY day) AS last_issue, day AS next_issue
  FROM days WHERE day IS NOT NULL
),
lengths AS (
  SELECT *, CAST(next_issue - last_issue AS INTEGER) AS days FROM steps WHERE last_issue IS NOT NULL
)
SELECT * FROM (SELECT *, median(days) OVER (PARTITION BY series) AS usual_days FROM lengths)
WHERE days > 3 * usual_days
"""
