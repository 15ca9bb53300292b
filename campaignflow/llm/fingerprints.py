"""Find keys that several partitions have by exchanging compressed fingerprints.

A sender sorts its different keys and sends their first bits, as Golomb-coded gaps of two or three
bytes, to the owners of their ranges.  An owner answers each sender with a bitmap that says which of
them others have too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 48
# Keys are spread evenly, so an owner of a range gets about this many.
OWNER_KEYS = 4_000_000
CODED_LISTS = "array<struct<owner: int, n: int, codes: binary>>"


def exchange(sent: DataFrame) -> DataFrame:
    """The answers to each ``sender``, in the order of its ``lists``."""
    return (sent.select("sender", F.explode("lists").alias("list")).select("sender", "list.*").groupBy("owner")
            .applyInArrow(_mark_repeated, "sender bigint, owner int, marks binary")
            .groupBy("sender").agg(F.sort_array(F.collect_list(F.struct("owner", "marks"))).alias("answers")))


def coded_lists(keys: np.ndarray, owners: int) -> pa.Array:
    """The lists that a sender of these ascending 64-bit keys sends, as one value of a column."""
    prints = keys >> np.uint64(64 - FINGERPRINT_BITS)
    starts = np.array([-(-(owner << FINGERPRINT_BITS) // owners) for owner in range(owners)], np.uint64)
    used, at = np.unique(np.searchsorted(starts, prints, side="right") - 1, return_index=True)
    lists = [{"owner": int(o), "n": int(b - a), "codes": golomb_encode(prints[a:b] - starts[o])}
             for o, a, b in zip(used, at, [*at[1:], len(prints)])]
    return pa.array([lists], pa.list_(pa.struct([("owner", pa.int32()), ("n", pa.int32()), ("codes", pa.binary())])))


def marked(answers: pa.Scalar, sizes: pa.Scalar) -> np.ndarray:
    """Which keys of a sender others have too, from the answers and the lengths of its lists."""
    return np.concatenate([np.unpackbits(np.frombuffer(a["marks"], np.uint8), count=n) for a, n in zip(answers.as_py(), sizes.as_py())]) > 0


def golomb_encode(values: np.ndarray) -> bytes:
    """Ascending integers (uint64) as gaps: quotients by a power of two in unary, then the remainders."""
    gaps = np.diff(values, prepend=np.uint64(0))
    bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(bits)).astype(np.int64) + 1) - 1
    unary = np.zeros(ends[-1] + 1, np.uint8)
    unary[ends] = 1
    remainders = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - bits:]
    return bytes([bits]) + np.packbits(np.concatenate([unary, remainders.ravel()])).tobytes()


def golomb_decode(codes: bytes, n: int) -> np.ndarray:
    """The ``n`` integers behind ``codes``."""
    bits, stream = codes[0], np.unpackbits(np.frombuffer(codes, np.uint8, offset=1))
    ends = np.flatnonzero(stream)[:n]
    quotients = (np.diff(ends, prepend=-1) - 1).astype(np.uint64)
    remainders = np.zeros((n, 64), np.uint8)
    remainders[:, 64 - bits:] = stream[ends[-1] + 1:][:n * bits].reshape(n, bits)
    return np.cumsum((quotients << np.uint64(bits)) + np.packbits(remainders, axis=1).view(">u8").ravel().astype(np.uint64))


def _mark_repeated(lists: pa.Table) -> pa.Table:
    """A bitmap for each list of one owner: which of its fingerprints stand in several places."""
    sizes = np.asarray(lists["n"])
    prints = np.concatenate([golomb_decode(codes.as_py(), n) for codes, n in zip(lists["codes"], sizes.tolist())])
    order = np.argsort(prints, kind="stable")
    equal = prints[order][1:] == prints[order][:-1]
    repeated = np.zeros(len(prints), bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    marks = [np.packbits(part).tobytes() for part in np.split(repeated, np.cumsum(sizes)[:-1])]
    return pa.table({"sender": lists["sender"], "owner": lists["owner"], "marks": pa.array(marks, pa.binary())})
