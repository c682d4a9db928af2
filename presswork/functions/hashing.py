"""Deterministic hash columns and access to MLlib vector contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_32 = 4294967296.0

def md5_unit(text: Column) -> Column:
    """First 8 hex digits of MD5(UTF-8 bytes) as an unsigned integer, divided by 2^32.

    The value lies in [0, 1) and depends only on the string, not on row
    order or partitioning.
    """
    head = F.substring(F.md5(F.encode(text, "UTF-8")), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(_TWO_TO_32)


def hash_side(key: Column, seed: int = 0, train_fraction: float = 0.8) -> Column:
    """'train' when md5_unit('<seed>:' + key) < train_fraction, else 'test'."""
    u = md5_unit(F.concat(F.lit(f"{seed}:"), key))
    return F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def vector_entries(vector: Column | str) -> Column:
    """Stored (index, value) pairs of an MLlib vector as ``array<struct<index, value>>``.

    Dense vectors list every position.
    """
    parts = F.unwrap_udt(vector)
    indices = F.when(parts["type"] == 1, F.sequence(F.lit(0), F.size(parts["values"]) - 1)).otherwise(parts["indices"])
    return F.arrays_zip(indices.alias("index"), parts["values"].alias("value"))
