"""Written intermediates and native text expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
# A table within both bounds may be broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000
BROADCAST_FILE_BYTES = 16 << 20
# Everything in ASCII that is neither a digit nor a letter.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Cuts the lineage: a lost executor costs the tasks in flight, not the work
    behind the table.  The shared folder is that of the session's checkpoints.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(table: DataFrame) -> DataFrame:
    """Mark a written table for broadcast if it has few rows and small files."""
    file_bytes = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(table) if file_bytes <= BROADCAST_FILE_BYTES and table.count() <= BROADCAST_ROWS else table


def ascii_lower(text: Column | str) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column | str) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).cast("long")


def normalised_words(text: Column | str) -> Column:
    """Lower-case ASCII letters and digits and all non-ASCII characters, in runs."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), lambda w: w != "")


def sampled(rows: DataFrame, n: int, key: str = "doc_id") -> DataFrame:
    """About ``n`` of ``rows``, which have distinct keys, by a hash of the key; all if there are fewer."""
    share = n / max(n, rows.count())
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))
