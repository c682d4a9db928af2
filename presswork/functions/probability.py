"""Columns derived from stored class-probability arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_probability(probability: Column | str, c: int) -> Column:
    """Element ``c`` of the array; NULL when the array is NULL or too short."""
    return F.get(_col(probability), c)


def max_probability(probability: Column | str) -> Column:
    """Greatest non-NULL element."""
    return F.array_max(_col(probability))


def argmax_class(probability: Column | str) -> Column:
    """0-based position of the greatest element, the first one on ties, as a double."""
    p = _col(probability)
    return (F.array_position(p, F.array_max(p)) - F.lit(1)).cast("double")


def with_probability_columns(df, probability: str = "probability"):
    """Add ``p0``, ``p1``, ``max_prob`` and ``prediction`` from a probability array."""
    return df.withColumns(
        {
            "p0": class_probability(probability, 0),
            "p1": class_probability(probability, 1),
            "max_prob": max_probability(probability),
            "prediction": argmax_class(probability),
        }
    )


# Reference SQL (DuckDB) for the class columns of stored scoring rows, as a
# common table expression named ``scored``; DuckDB lists are 1-based.
SCORED_ROWS_SQL = """
scored AS (
  SELECT *,
         probability[1] AS p0,
         probability[2] AS p1,
         list_max(probability) AS max_prob,
         CASE WHEN list_max(probability) IS NULL THEN NULL
              ELSE CAST(list_position(probability, list_max(probability)) - 1 AS DOUBLE) END AS prediction
  FROM paragraph_scores
)"""

PROBABILITY_COLUMNS_SQL = f"""
WITH {SCORED_ROWS_SQL}
SELECT series, issue, pos, issue_label, scored_at, p0, p1, max_prob, prediction FROM scored
"""
