"""Leave out rows that cannot find a partner before they are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds what is broadcast: one row of 8 bytes for each bucket that holds a key.
BUCKETS = 1 << 18


def keep_possible(rows: DataFrame, keys: DataFrame, columns: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """The ``rows`` whose ``columns`` may equal those of a row in ``keys``.

    Every row with a partner stays, and about one in ``buckets`` / (number of keys) others, so a
    join on the columns has to follow.  It then shuffles few rows of a large table when ``keys`` is
    small, and no wrong ones are lost when it is large: only the hash buckets that hold a key are sent
    to all tasks, at most ``buckets`` numbers whatever the size of ``keys``.
    """
    bucket = F.pmod(F.xxhash64(*columns), F.lit(buckets))
    filled = keys.select(bucket.alias("_bucket")).distinct()
    return rows.withColumn("_bucket", bucket).join(F.broadcast(filled), "_bucket", "left_semi").drop("_bucket")
