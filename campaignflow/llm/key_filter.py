"""A membership filter of fixed size for 64-bit keys.

It lets tasks over a large table skip rows whose key cannot be in a second table of
any size.  The filter is the only thing sent to them, and its size is a parameter.
A key of the table always passes; another one passes rarely, and more often the more
keys the filter holds, so whoever uses it still joins on the keys that passed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 25


def build_filter(keys: DataFrame, log2_bits: int = FILTER_BITS) -> np.ndarray:
    """Filter over the only column (bigint) of ``keys``: 2**log2_bits bits, 4 MB by default."""
    key = F.col(keys.columns[0])
    words = 1 << (log2_bits - 6)
    bits = (keys.where(key.isNotNull())
            .select(F.explode(F.array(*(_place(key, shift, log2_bits) for shift in (0, 29)))).alias("place"))
            .groupBy(F.shiftright("place", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas())
    table = np.zeros(words, np.uint64)
    table[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _place(key, shift: int, log2_bits: int):
    return F.shiftrightunsigned(key, shift).bitwiseAND(F.lit((1 << log2_bits) - 1))


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the uint64 keys pass."""
    mask = np.uint64(len(table) * 64 - 1)
    found = np.ones(len(keys), bool)
    for shift in (0, 29):
        place = (keys >> np.uint64(shift)) & mask
        found &= (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
    return found
