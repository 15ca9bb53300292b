"""A sample of bounded size that does not depend on how the rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of ``key``: all where there are fewer."""
    return df.where(in_sample(F.xxhash64(key), rows, df.count()))


def in_sample(hashed: Column, rows: int, total: int) -> Column:
    """Whether a 64-bit hash lies in the part of its range that ``rows`` of ``total`` rows fill."""
    if rows >= total:
        return F.lit(True)
    return hashed < F.lit(rows * (1 << 64) // total - (1 << 63))
