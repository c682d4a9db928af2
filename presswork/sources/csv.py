"""One CSV dialect for every exported table.

Fields are always quoted and embedded quotes are doubled, so commas, line
breaks, quotes and leading or trailing spaces survive.  NULL is written as
``\\N`` and the empty string as ``""``.  Text that starts with a backslash gets
another one in front, so none can be taken for NULL.  Reading with a declared
schema never infers types, so a key such as ``007`` stays a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL = "\\N"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": NULL,
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "nullValue": NULL,
}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.withColumns({f.name: change(df[f"`{f.name}`"]) for f in df.schema if isinstance(f.dataType, T.StringType)})


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as header CSV in the new folder ``path``."""
    escaped = _texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    escaped.write.options(**WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV written by :func:`write_csv` with a declared schema."""
    stored = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return _texts(stored, lambda c: F.when(c.startswith("\\"), F.substr(c, F.lit(2))).otherwise(c))
