"""Corpus-level operators: year filter, load deduplication and row validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.text import is_blank

CORPUS_COLUMNS = ["series", "issue", "date", "text"]


def year_range(df: DataFrame, year: int, date_col: str = "date") -> DataFrame:
    """Rows dated within calendar ``year``; NULL dates drop.

    Written as a half-open date range rather than ``year(date) = y`` so the
    bounds reach the Parquet scan as pushed filters.
    """
    start = dt.date(year, 1, 1)
    end = dt.date(year + 1, 1, 1)
    d = F.col(date_col)
    return df.where((d >= F.lit(start)) & (d < F.lit(end)))


def corpus_by_year(issues: DataFrame, year: int = 1869) -> DataFrame:
    """The issues of one year with their text, repeats and empty texts kept."""
    return year_range(issues, year).select(*CORPUS_COLUMNS)


def dedupe_issues(issues: DataFrame) -> DataFrame:
    """One current row per issue id.

    The chosen row has the latest ``loaded_at``; ties go to the greatest
    text (NULL lowest), then the greatest date (NULL lowest).  Implemented
    as a single ``max(struct(...))`` aggregate, so map tasks pre-aggregate
    and no issue's rows need to meet in one sorted window.
    """
    best = F.max(F.struct("loaded_at", "text", "date", "series")).alias("best")
    return issues.groupBy("issue").agg(best).select(
        F.col("best.series").alias("series"),
        "issue",
        F.col("best.date").alias("date"),
        F.col("best.text").alias("text"),
        F.col("best.loaded_at").alias("loaded_at"),
    )


# Rejected copies of one row are written out in chunks of at most this many
# rows; chunks of larger groups are spread over tasks before they expand.
REASON_CHUNK_ROWS = 100_000

_ROW_KEY = ["series", "issue", "date", "loaded_at"]


def _expand_counts(counted: DataFrame, chunk_rows: int) -> DataFrame:
    """Each ``(row key, reason, n)`` row repeated ``n`` times.

    Rows with ``n`` up to ``chunk_rows`` expand where they are.  Larger
    counts (one row copied very many times) are first cut into chunks of
    at most ``chunk_rows`` and the chunks hashed over the shuffle
    partitions, so no task builds or emits one huge group alone.
    """
    n = F.col("n")
    small = counted.where(n <= F.lit(chunk_rows))
    pieces = F.sequence(F.lit(0), ((n - F.lit(1)) / F.lit(chunk_rows)).cast("long"))
    chunks = (
        counted.where(n > F.lit(chunk_rows))
        .select(*_ROW_KEY, "reason", "n", F.explode(pieces).alias("_chunk"))
        .select(
            *_ROW_KEY,
            "reason",
            "_chunk",
            F.least(F.lit(chunk_rows).cast("long"), n - F.col("_chunk") * F.lit(chunk_rows)).alias("n"),
        )
        .repartition(*_ROW_KEY, "_chunk")
        .drop("_chunk")
    )
    both = small.unionByName(chunks)
    return both.select(*_ROW_KEY, F.explode(F.array_repeat(F.col("reason"), F.col("n").cast("int"))).alias("reason"))


def validate_issues(issues: DataFrame, chunk_rows: int = REASON_CHUNK_ROWS) -> tuple[DataFrame, DataFrame]:
    """Split corpus rows into (accepted, rejected) with a reason per rejected row.

    Reasons, first match wins: ``null_date``, ``null_text``, ``blank_text``,
    ``duplicate`` (n - 1 of n identical rows) and ``superseded`` (another
    row of the same issue was loaded later).  Identical rows are grouped by
    their key columns and a SHA-256 digest of the text, so the shuffle moves
    digests rather than full texts; every group then yields at most two
    ``(reason, count)`` rows, expanded back into one row per rejected copy
    by :func:`_expand_counts`.
    """
    keyed = issues.withColumn("_digest", F.sha2(F.col("text"), 256))
    latest = issues.groupBy("issue").agg(F.max("loaded_at").alias("_latest"))
    groups = (
        keyed.groupBy(*_ROW_KEY, "_digest")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.first(F.col("text").isNull()).alias("_null_text"),
            F.first(is_blank("text")).alias("_blank"),
        )
        .join(latest, "issue")
    )
    first_reason = (
        F.when(F.col("date").isNull(), F.lit("null_date"))
        .when(F.col("_null_text"), F.lit("null_text"))
        .when(F.col("_blank"), F.lit("blank_text"))
    )
    superseded = F.col("loaded_at") < F.col("_latest")
    n = F.col("_n")
    counts = F.when(
        first_reason.isNotNull(),
        F.array(F.struct(first_reason.alias("reason"), n.alias("n"))),
    ).otherwise(
        F.array(
            F.struct(F.lit("duplicate").alias("reason"), (n - F.lit(1)).alias("n")),
            F.struct(F.lit("superseded").alias("reason"), F.when(superseded, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("n")),
        )
    )
    counted = (
        groups.select(*_ROW_KEY, F.explode(counts).alias("c"))
        .select(*_ROW_KEY, "c.reason", "c.n")
        .where(F.col("n") > F.lit(0))
    )
    rejected = _expand_counts(counted, chunk_rows)
    accepted_keys = groups.where(first_reason.isNull() & ~superseded).select(*_ROW_KEY, "_digest")
    accepted = (
        keyed.join(accepted_keys, [*_ROW_KEY, "_digest"], "left_semi")
        .groupBy(*_ROW_KEY, "_digest")
        .agg(F.first("text").alias("text"))
        .select("series", "issue", "date", "text", "loaded_at")
    )
    return accepted, rejected


# Reference SQL (DuckDB) for the corpus queries.  The whitespace class lists
# the Unicode White_Space characters and U+001C to U+001F explicitly.
WHITESPACE_CLASS_SQL = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

DEDUPE_ISSUES_SQL = """
SELECT series, issue, date, text, loaded_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY issue
    ORDER BY loaded_at DESC, text DESC NULLS LAST, date DESC NULLS LAST, series DESC NULLS LAST) AS rn
  FROM issues)
WHERE rn = 1
"""

VALIDATE_ISSUES_SQL = f"""
WITH grouped AS (
  SELECT series, issue, date, text, loaded_at, count(*) AS n FROM issues GROUP BY ALL
),
latest AS (SELECT issue, max(loaded_at) AS latest FROM issues GROUP BY issue),
checked AS (
  SELECT g.*, l.latest,
         CASE WHEN date IS NULL THEN 'null_date'
              WHEN text IS NULL THEN 'null_text'
              WHEN regexp_full_match(text, '{WHITESPACE_CLASS_SQL}*') THEN 'blank_text'
         END AS first_reason
  FROM grouped g JOIN latest l USING (issue)
)
SELECT series, issue, date, loaded_at, first_reason AS reason
FROM checked, range(n) t(i) WHERE first_reason IS NOT NULL
UNION ALL
SELECT series, issue, date, loaded_at, 'duplicate'
FROM checked, range(n - 1) t(i) WHERE first_reason IS NULL
UNION ALL
SELECT series, issue, date, loaded_at, 'superseded'
FROM checked WHERE first_reason IS NULL AND loaded_at < latest
"""
