"""Readers for the archive tables.

Every table is read with its declared schema, so a file whose types drift
fails loudly instead of being silently re-inferred, and the scan only reads
the columns that later steps select (Parquet column pruning).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from presswork.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the archive tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "issues")


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalogue")


def read_paragraph_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "paragraph_scores")


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")
