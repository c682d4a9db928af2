"""Publisher-level reports: verdicts, mean scores, ranks and representative paragraphs.

A publisher may hold a large share of all paragraphs, so every per-series
figure here is an aggregate (partially aggregated in each map task) or a
top-k window that Spark limits per partition before the shuffle.  No step
gathers all of one publisher's rows into one sorted task, except
``rank_in_group``, which ranks every row and uses range-partitioned
numbering for that reason.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions.probability import SCORED_ROWS_SQL, with_probability_columns
from presswork.operators.ordering import sequence_numbers
from presswork.session import stored

VERDICT_CUT = 0.5


def verdict_of(mean_p0: Column, cut: float = VERDICT_CUT) -> Column:
    """0 when the mean class-0 probability is above ``cut``; otherwise 1, ties included."""
    return F.when(mean_p0 > F.lit(cut), F.lit(0)).otherwise(F.lit(1))


def group_verdict(scores: DataFrame, key: str = "series", cut: float = VERDICT_CUT) -> DataFrame:
    """``key, n, mean_p0, verdict`` for every group with at least one class-0 probability."""
    p = with_probability_columns(scores)
    agg = p.groupBy(key).agg(F.count("p0").alias("n"), F.avg("p0").alias("mean_p0"))
    return agg.where(F.col("n") > 0).withColumn("verdict", verdict_of(F.col("mean_p0"), cut))


def group_mean_score(scores: DataFrame, key: str = "series") -> DataFrame:
    """``key, n, mean_p0, mean_p1`` over rows with a probability array."""
    p = with_probability_columns(scores)
    agg = p.groupBy(key).agg(
        F.count("probability").alias("n"), F.avg("p0").alias("mean_p0"), F.avg("p1").alias("mean_p1")
    )
    return agg.where(F.col("n") > 0)


def _best(score: Column, carried: list[str]) -> Column:
    """Aggregate picking the row with the highest ``score``; ties by ``carried`` ascending."""
    return F.min(F.when(score.isNotNull(), F.struct((-score).alias("neg"), *carried, score.alias("score"))))


REPRESENTATIVE_TIES = ["issue", "pos", "scored_at", "date"]


def representatives(scores: DataFrame, key: str = "series", cut: float = VERDICT_CUT) -> DataFrame:
    """Per group: verdict, mean class-0 and ranking scores, and the paragraph that shows the verdict best.

    The ranking score is ``p0`` in verdict-0 groups and ``p1`` in verdict-1 groups; ties
    go by issue, pos, scored_at, date and text.  Both candidates, both means and the
    verdict come from a single aggregation over narrow rows.  Its winners, one per
    group, then fetch their text; of winners that differ in the text alone the first stays.
    """
    p = with_probability_columns(scores)
    agg = p.groupBy(key).agg(
        F.count("p0").alias("n"),
        F.avg("p0").alias("mean_p0"),
        F.avg(F.when(F.col("probability").isNotNull(), F.col("p1"))).alias("mean_p1"),
        _best(F.col("p0"), REPRESENTATIVE_TIES).alias("best0"),
        _best(F.col("p1"), REPRESENTATIVE_TIES).alias("best1"),
    ).where(F.col("n") > 0)
    verdict = verdict_of(F.col("mean_p0"), cut)
    chosen = F.when(verdict == 0, F.col("best0")).otherwise(F.col("best1"))
    mean_score = F.when(verdict == 0, F.col("mean_p0")).otherwise(F.col("mean_p1"))
    winners = agg.select(key, verdict.alias("verdict"), "mean_p0", mean_score.alias("mean_score"), chosen.alias("best"))
    winners = stored(winners, "winners")
    places = winners.select(F.col(key).alias("_key"), F.col("verdict").alias("_verdict"), F.col("best").alias("_best"))
    own_score = F.when(F.col("_verdict") == 0, F.col("p0")).otherwise(F.col("p1"))
    same = [F.col(c).eqNullSafe(F.col(f"_best.{c}")) for c in REPRESENTATIVE_TIES]
    texts = (
        p.join(places, reduce(and_, [F.col(key).eqNullSafe(F.col("_key")), *same, own_score == F.col("_best.score")]))
        .groupBy("_key")
        .agg(F.min(F.struct("cleaned_paragraph")).alias("_text"))
    )
    return winners.join(texts, F.col(key).eqNullSafe(F.col("_key")), "left").select(
        key,
        "verdict",
        "mean_p0",
        "mean_score",
        "best.issue",
        "best.pos",
        "best.date",
        "_text.cleaned_paragraph",
        "best.score",
    )


def group_representative(scores: DataFrame, key: str = "series", cut: float = VERDICT_CUT) -> DataFrame:
    """Per group: verdict, mean ranking score and the paragraph that shows the verdict best."""
    return representatives(scores, key, cut).drop("mean_p0")


def _top_by(p: DataFrame, score: str, k: int, key: str, ties: list[str]) -> DataFrame:
    order = [F.col(score).desc()] + [F.col(t).asc_nulls_first() for t in ties]
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return p.where(F.col(score).isNotNull()).withColumn("rank", rank).where(F.col("rank") <= k)


def top_k_per_group(scores: DataFrame, k: int = 5, key: str = "series", cut: float = VERDICT_CUT) -> DataFrame:
    """The ``k`` best rows of each group under its verdict's class, ranked 1 to k.

    Candidates are the top ``k`` by ``p0`` and by ``p1``; Spark keeps at most
    ``k`` rows per group in each map task before the shuffle.  The verdicts
    are then joined to these few rows only.
    """
    p = with_probability_columns(scores)
    ties = ["issue", "pos", "scored_at", "date", "cleaned_paragraph"]
    cols = [key, "rank", "issue", "pos", "cleaned_paragraph"]
    by0 = _top_by(p, "p0", k, key, ties).select(*cols, F.col("p0").alias("score"), F.lit(0).alias("cls"))
    by1 = _top_by(p, "p1", k, key, ties).select(*cols, F.col("p1").alias("score"), F.lit(1).alias("cls"))
    verdicts = group_verdict(scores, key, cut).select(key, "verdict")
    picked = by0.unionByName(by1).join(verdicts, key).where(F.col("cls") == F.col("verdict"))
    return picked.select(
        key, F.col("rank").cast("int").alias("rank"), "verdict", "issue", "pos", "cleaned_paragraph", "score"
    )


def rank_in_group(scores: DataFrame, key: str = "series") -> DataFrame:
    """Every row ranked within its group by descending ``p0`` (NULL last), 1-based, gap-free."""
    p = with_probability_columns(scores)
    order = [
        F.col("p0").desc_nulls_last(),
        F.col("issue").asc_nulls_first(),
        F.col("pos").asc_nulls_first(),
        F.col("scored_at").asc_nulls_first(),
    ]
    ranked = sequence_numbers(
        p.select(key, "issue", "pos", "scored_at", "p0"),
        order,
        "rank",
        start=1,
        group_cols=[key],
    )
    return ranked.select(key, "rank", "issue", "pos", "scored_at", "p0")


def monthly_leaning(scores: DataFrame, key: str = "series", cut: float = VERDICT_CUT) -> DataFrame:
    """Per group and calendar month: scored paragraphs, mean class-0 probability and drift.

    ``month`` is the first day of the month; ``verdict`` applies the
    publisher verdict rule to that month alone; ``drift`` is the month's
    mean minus the group's mean over all its months.  The per-row work is
    one partial aggregate; the group mean comes from a window over the few
    month rows of each group.
    """
    p = with_probability_columns(scores)
    months = p.groupBy(key, F.trunc("date", "month").alias("month")).agg(
        F.count("p0").alias("n"), F.sum("p0").alias("_sum")
    ).where(F.col("n") > 0)
    whole = Window.partitionBy(key)
    mean = F.col("_sum") / F.col("n")
    return months.select(
        key,
        "month",
        "n",
        mean.alias("mean_p0"),
        verdict_of(mean, cut).alias("verdict"),
        (mean - F.sum("_sum").over(whole) / F.sum("n").over(whole)).alias("drift"),
    )


def per_series_accuracy(scores: DataFrame, key: str = "series") -> DataFrame:
    p = with_probability_columns(scores).where(
        F.col("issue_label").isNotNull() & F.col("probability").isNotNull()
    )
    agg = p.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("issue_label")).alias("n_correct"),
    )
    return agg.withColumn("accuracy", F.col("n_correct").cast("double") / F.col("n").cast("double"))


def series_label_agreement(scores: DataFrame, key: str = "series", cut: float = VERDICT_CUT) -> DataFrame:
    """Verdict against the label shared by all of a group's labelled rows.

    ``label`` is NULL when no row is labelled or the rows disagree;
    ``agrees`` is NULL unless the label is 0 or 1.
    """
    p = with_probability_columns(scores)
    agg = p.groupBy(key).agg(
        F.count("p0").alias("n"),
        F.avg("p0").alias("mean_p0"),
        F.min("issue_label").alias("_lo"),
        F.max("issue_label").alias("_hi"),
    ).where(F.col("n") > 0)
    label = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
    verdict = verdict_of(F.col("mean_p0"), cut)
    agrees = F.when(label.isin(0.0, 1.0), verdict.cast("double") == label)
    return agg.select(key, verdict.alias("verdict"), "mean_p0", label.alias("label"), agrees.alias("agrees"))


# Reference SQL (DuckDB) for the publisher-level reports.
GROUP_VERDICT_SQL = f"""
WITH {SCORED_ROWS_SQL}
SELECT series, count(p0) AS n, avg(p0) AS mean_p0,
       CAST(CASE WHEN avg(p0) > 0.5 THEN 0 ELSE 1 END AS INTEGER) AS verdict
FROM scored GROUP BY series HAVING count(p0) > 0
"""

GROUP_MEAN_SCORE_SQL = f"""
WITH {SCORED_ROWS_SQL}
SELECT series, count(probability) AS n, avg(p0) AS mean_p0, avg(p1) AS mean_p1
FROM scored GROUP BY series HAVING count(probability) > 0
"""

RANK_IN_GROUP_SQL = f"""
WITH {SCORED_ROWS_SQL}
SELECT series,
       row_number() OVER (PARTITION BY series
                          ORDER BY p0 DESC NULLS LAST, issue, pos, scored_at, p1 ASC NULLS FIRST) AS rank,
       issue, pos, scored_at, p0
FROM scored
"""

_RANKED_BY_VERDICT_SQL = f"""{SCORED_ROWS_SQL},
verdicts AS (
  SELECT series, CASE WHEN avg(p0) > 0.5 THEN 0 ELSE 1 END AS verdict
  FROM scored GROUP BY series HAVING count(p0) > 0
),
ranked AS (
  SELECT s.*, v.verdict, CASE WHEN v.verdict = 0 THEN s.p0 ELSE s.p1 END AS score
  FROM scored s JOIN verdicts v USING (series)
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY score DESC, issue, pos, scored_at) AS rk
  FROM ranked WHERE score IS NOT NULL
)"""

GROUP_REPRESENTATIVE_SQL = f"""
WITH {_RANKED_BY_VERDICT_SQL},
means AS (
  SELECT series, avg(score) FILTER (WHERE probability IS NOT NULL) AS mean_score FROM ranked GROUP BY series
)
SELECT v.series, CAST(v.verdict AS INTEGER) AS verdict, m.mean_score,
       o.issue, o.pos, o.date, o.cleaned_paragraph, o.score
FROM verdicts v JOIN means m USING (series)
LEFT JOIN ordered o ON o.series = v.series AND o.rk = 1
"""

TOP_K_PER_GROUP_SQL = f"""
WITH {_RANKED_BY_VERDICT_SQL}
SELECT series, CAST(rk AS INTEGER) AS rank, CAST(verdict AS INTEGER) AS verdict,
       issue, pos, cleaned_paragraph, score
FROM ordered WHERE rk <= 5
"""

PER_SERIES_ACCURACY_SQL = f"""
WITH {SCORED_ROWS_SQL}
SELECT series, count(*) AS n, count(*) FILTER (WHERE prediction = issue_label) AS n_correct,
       count(*) FILTER (WHERE prediction = issue_label) / count(*) AS accuracy
FROM scored WHERE issue_label IS NOT NULL AND probability IS NOT NULL
GROUP BY series
"""

SERIES_LABEL_AGREEMENT_SQL = f"""
WITH {SCORED_ROWS_SQL},
per AS (
  SELECT series, avg(p0) AS mean_p0, CASE WHEN avg(p0) > 0.5 THEN 0 ELSE 1 END AS verdict,
         CASE WHEN min(issue_label) = max(issue_label) THEN min(issue_label) END AS label
  FROM scored GROUP BY series HAVING count(p0) > 0
)
SELECT series, CAST(verdict AS INTEGER) AS verdict, mean_p0, label,
       CASE WHEN label IN (0.0, 1.0) THEN verdict = label END AS agrees
FROM per
"""

# Reference SQL (DuckDB) for the monthly leaning of each publisher.
MONTHLY_LEANING_SQL = f"""
WITH {SCORED_ROWS_SQL},
months AS (
  SELECT series, CAST(date_trunc('month', date) AS DATE) AS month, COUNT(p0) AS n, SUM(p0) AS s
  FROM scored GROUP BY 1, 2 HAVING COUNT(p0) > 0
)
SELECT series, month, n, s / n AS mean_p0,
       CASE WHEN s / n > 0.5 THEN 0 ELSE 1 END AS verdict,
       s / n - SUM(s) OVER (PARTITION BY series) / SUM(n) OVER (PARTITION BY series) AS drift
FROM months
"""
