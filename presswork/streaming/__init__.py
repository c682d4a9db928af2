"""Structured Streaming versions of the ingest, scoring and merge jobs.

Every stream reads Parquet files as they land, with a declared schema, and
stores its progress in a checkpoint folder, so a stopped job resumes from
the last committed batch.  Each ``run`` function processes what is
available (``availableNow``) and returns the stored result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


# Files count however old they are: by default a source skips those a week older
# than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder, or over the folder of one file.

    A path naming a single file streams that file only, via a file-name
    filter on its folder.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Start ``writer`` on everything available now and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
