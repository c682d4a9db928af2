"""Publisher directory operators: labels, unique labels, validation, labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.labels import PARTY_RULES, LabelRules, is_placeholder, label_from_tags

LABEL_COLUMNS = ["series", "metadata", "issue_label"]


def tag_labels(catalogue: DataFrame, rules: LabelRules = PARTY_RULES) -> DataFrame:
    """One label row per usable catalogue row: ``series, metadata, issue_label``.

    Rows without a key, with NULL contents or with a placeholder as their
    whole contents drop.  Keys are kept exactly as written.
    """
    c = F.col("contents")
    return catalogue.where(F.col("series").isNotNull() & c.isNotNull() & ~is_placeholder(c, rules)).select(
        "series", c.alias("metadata"), label_from_tags(c, rules).alias("issue_label")
    )


def tag_labels_unique(labels: DataFrame) -> DataFrame:
    """One row per series: the smallest label, and the smallest contents carrying it.

    With rule labels ordered by priority, the smallest label is the earliest
    matching rule over all of a publisher's rows.
    """
    best = F.min(F.struct("issue_label", "metadata")).alias("best")
    return labels.groupBy("series").agg(best).select(
        "series", F.col("best.metadata").alias("metadata"), F.col("best.issue_label").alias("issue_label")
    )


def labelled_corpus(corpus: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join of corpus rows with label rows on the exact series key.

    The label table has about one row per publisher.  Spark broadcasts it while its
    bytes allow, so the corpus, where one publisher may hold a large share of the
    rows, isn't shuffled by publisher; beyond that it splits the large publishers.
    """
    return corpus.join(labels.select(*LABEL_COLUMNS), "series", "inner").select(
        "series", "issue", "date", "text", "metadata", "issue_label"
    )


def validate_catalogue(
    catalogue: DataFrame, issues: DataFrame, rules: LabelRules = PARTY_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split directory rows into (accepted, rejected with a reason).

    Reasons, first match wins: ``null_series``, ``null_contents``,
    ``placeholder``, ``unmatched`` (the key equals no issue's series) and
    ``conflict`` (the same series passes the earlier checks with different
    contents; all such rows are rejected).  Exact repeats are accepted.
    """
    listed = issues.select("series").join(catalogue.select("series"), "series", "left_semi")
    known = listed.distinct().withColumn("_known", F.lit(True))  # no more keys than the directory has
    staged = catalogue.join(known, "series", "left")
    early = (
        F.when(F.col("series").isNull(), F.lit("null_series"))
        .when(F.col("contents").isNull(), F.lit("null_contents"))
        .when(is_placeholder("contents", rules), F.lit("placeholder"))
        .when(F.col("_known").isNull(), F.lit("unmatched"))
    )
    staged = staged.withColumn("_early", early)
    variants = (
        staged.where(F.col("_early").isNull())
        .groupBy("series")
        .agg(F.countDistinct("contents").alias("_variants"))
    )
    checked = staged.join(variants, "series", "left").withColumn(
        "reason",
        F.coalesce(
            F.col("_early"),
            F.when(F.col("_variants") > 1, F.lit("conflict")),
        ),
    )
    columns = [c for c in catalogue.columns]
    accepted = checked.where(F.col("reason").isNull()).select(*columns)
    rejected = checked.where(F.col("reason").isNotNull()).select("series", "contents", "reason")
    return accepted, rejected


# Reference SQL (DuckDB) for the directory queries.
TAG_LABELS_SQL = """
SELECT series, contents AS metadata,
       CASE WHEN list_contains(string_split(contents, '; '), 'democratic') THEN 0.0
            WHEN list_contains(string_split(contents, '; '), 'republican') THEN 1.0
            WHEN list_contains(string_split(contents, '; '), 'independent') THEN 2.0
            ELSE 3.0 END AS issue_label
FROM catalogue
WHERE series IS NOT NULL AND contents IS NOT NULL AND contents NOT IN ('xref', '(no report.)')
"""

TAG_LABELS_UNIQUE_SQL = f"""
WITH labels AS ({TAG_LABELS_SQL}),
best AS (SELECT series, min(issue_label) AS issue_label FROM labels GROUP BY series)
SELECT b.series, min(l.metadata) AS metadata, b.issue_label
FROM best b JOIN labels l ON l.series = b.series AND l.issue_label = b.issue_label
GROUP BY b.series, b.issue_label
"""

CORPUS_BY_YEAR_SQL = """
SELECT series, issue, date, text FROM issues
WHERE date >= DATE '1869-01-01' AND date < DATE '1870-01-01'
"""

LABELLED_CORPUS_SQL = f"""
SELECT c.series, c.issue, c.date, c.text, l.metadata, l.issue_label
FROM ({CORPUS_BY_YEAR_SQL}) c JOIN ({TAG_LABELS_SQL}) l ON c.series = l.series
"""

VALIDATE_CATALOGUE_SQL = """
WITH checked AS (
  SELECT series, contents,
         CASE WHEN series IS NULL THEN 'null_series'
              WHEN contents IS NULL THEN 'null_contents'
              WHEN contents IN ('xref', '(no report.)') THEN 'placeholder'
              WHEN series NOT IN (SELECT series FROM issues WHERE series IS NOT NULL) THEN 'unmatched'
         END AS early
  FROM catalogue
),
variants AS (
  SELECT series, count(DISTINCT contents) AS k FROM checked WHERE early IS NULL GROUP BY series
)
SELECT c.series, c.contents, coalesce(c.early, CASE WHEN v.k > 1 THEN 'conflict' END) AS reason
FROM checked c LEFT JOIN variants v ON c.series = v.series
WHERE coalesce(c.early, CASE WHEN v.k > 1 THEN 'conflict' END) IS NOT NULL
"""

CATALOGUE_CSV_ROUNDTRIP_SQL = "SELECT series, title, place, contents, first_year, last_year FROM catalogue"
