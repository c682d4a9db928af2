"""Merging scoring output into a current-scores table keyed by paragraph.

The winner for a key is the row with the latest ``scored_at``; ties go to
the greater ``probability[1]`` (NULL lowest), then the greater
``model_version``, then the remaining columns so the choice is total.
Because the choice is a ``max`` over a total order, merging is
associative, commutative and idempotent: batches may arrive in any order,
in any sizes, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.session import stored
from presswork.sources import schemas
from presswork.sources.bucketed import BUCKETS, BucketedTable, newer

KEY = ["issue", "pos"]
COLUMNS = [f.name for f in schemas.PARAGRAPH_SCORES.fields]


def precedence() -> Column:
    """What decides between two rows of a key: the greater one stays."""
    last = [c for c in COLUMNS if c not in ("scored_at", "model_version")]
    return F.struct("scored_at", F.get("probability", 1).alias("p1"), "model_version", *last)


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per ``(issue, pos)``: the winner under the merge rule."""
    best = rows.groupBy(*KEY).agg(F.max(precedence()).alias("best"))
    return best.select(*[F.col(c) if c in KEY else F.col(f"best.{c}") for c in COLUMNS])


def scores_table(spark: SparkSession, root: str, buckets: int = BUCKETS) -> BucketedTable:
    """The current scores under ``root``, one row per ``(issue, pos)``."""
    return BucketedTable(spark, root, schemas.PARAGRAPH_SCORES, KEY, buckets)


def merge_scores(table: BucketedTable, batch: DataFrame) -> None:
    """Merge ``batch`` into ``table``; parts without a row that changes are not written."""
    latest = latest_per_key(batch.select(*COLUMNS))
    if not table.folders:
        table.replace(latest)
        return
    incoming = stored(latest, "scores-incoming")
    current = table.read(table.touched(incoming))
    table.update(stored(newer(incoming, current, KEY, precedence()), "scores-changed"))


def upsert_batches(spark: SparkSession, root: str, batches: list[DataFrame]) -> DataFrame:
    """Merge ``batches`` in order into the table under ``root`` and return it."""
    table = scores_table(spark, root)
    for batch in batches:
        merge_scores(table, batch)
    return table.read()


# Reference SQL (DuckDB): the winning row per paragraph key.
UPSERT_SCORES_SQL = """
SELECT series, issue, pos, date, issue_label, cleaned_paragraph, probability, model_version, scored_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY issue, pos
    ORDER BY scored_at DESC, probability[2] DESC NULLS LAST, model_version DESC NULLS LAST,
             series DESC NULLS LAST, date DESC NULLS LAST, issue_label DESC NULLS LAST,
             cleaned_paragraph DESC NULLS LAST, probability DESC NULLS LAST) AS rn
  FROM paragraph_scores)
WHERE rn = 1
"""
