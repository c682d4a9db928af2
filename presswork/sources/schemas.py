"""Declared schemas of the input tables and of the stored intermediates."""

from __future__ import annotations

from pyspark.sql import types as T

ISSUES = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("text", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CATALOGUE = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("place", T.StringType()),
        T.StructField("contents", T.StringType()),
        T.StructField("first_year", T.IntegerType()),
        T.StructField("last_year", T.IntegerType()),
    ]
)

PARAGRAPH_SCORES = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("issue_label", T.DoubleType()),
        T.StructField("cleaned_paragraph", T.StringType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

STOP_WORDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("list", T.StringType()),
    ]
)

INDEXED_VOTES = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("issue", T.StringType()),
        T.StructField("dem_count", T.LongType()),
        T.StructField("rep_count", T.LongType()),
        T.StructField("majority_vote", T.IntegerType()),
    ]
)

TABLES = {
    "issues": ISSUES,
    "catalogue": CATALOGUE,
    "paragraph_scores": PARAGRAPH_SCORES,
    "stop_words": STOP_WORDS,
}
