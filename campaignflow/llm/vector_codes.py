"""Compress vectors to one byte per part, in exact integer arithmetic.

Vectors are cut into parts, and every part is replaced by the number of the nearest entry of
a codebook that is learned from all vectors.  Distances come from matrix products in float64,
which is fast but exact only below 2**53.  So integers are broken into limbs small enough for
that, and the products of limbs are put together again as integers.  The same table gives the
same codes on any machine and for any partitioning.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignflow.session import materialize

# Vectors compared with the codebooks at a time, which bounds the memory of a task.
BLOCK_ROWS = 4096
# Sums travel as limbs of this many bits, so that they stay below 2**63 however many tasks add up.
SUM_BITS = 32


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """Codes of all usable vectors.

    A component x counts as the integer floor(``scale`` * x).  The codebook of each part starts as
    that part of the vectors with the ``entries`` (at most 256) smallest ids.  ``rounds`` times every
    part goes to its nearest entry (squared distance, the first of equal ones), and every entry moves to
    the rounded-down mean of its parts.  Returns the id, ``code`` (two hex digits per part),
    ``error`` (squared distance from the entries, over all parts), ``label_error`` (errors of all vectors
    with the same label) and ``codebooks_sha256`` (of all components of the codebooks, joined by commas).

    Vectors that are null or hold a null or a value that is not finite are left out.  Repeated rows
    give repeated results; of different vectors with one id the smallest starts an entry.  A null id
    starts none, and null labels count as one label.  Where the length is no multiple of ``parts``, the
    last part is filled up with zeros.  Vectors of another length than that of the smallest id get a
    null code and error.  Components of any size are exact; an error beyond 64 bits is null.

    Each round reads the table once.  A task sends the sums of its parts per entry, never vectors.
    """
    usable = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull()).where(usable).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    named = rows.where("id is not null")
    length = named.agg(F.min(F.struct("id", -F.size("vector")))).first()[0]
    length = -length[1] if length else 0

    first = (named.where(F.size("vector") == length).select("id", "vector").mapInArrow(
        lambda b: _smallest_ids(b, entries), "id bigint, vector array<double>")
        .groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").limit(entries).toArrow())
    books = cut_parts(first["vector"].combine_chunks(), length, parts, scale)
    vectors_only = rows.where(F.size("vector") == length).select("vector")
    for _ in range(rounds if len(first) else 0):
        sums = vectors_only.mapInArrow(lambda b, books=books: _entry_sums(b, books, length, scale), "place int, limb int, total bigint")
        books = _moved(books, sums.groupBy("place", "limb").agg(F.sum("total").alias("total")).toArrow())

    components = ",".join(str(int(x)) for x in books.ravel())
    coded = materialize(rows.mapInArrow(
        lambda b: _code_batches(b, books, length, scale), f"id bigint, label {rows.schema['label'].dataType.simpleString()}, code string, error bigint"))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"))


def cut_parts(vectors: pa.Array, length: int, parts: int, scale: int) -> np.ndarray:
    """Integers of equally long vectors: (part, vector, place in the part).

    They are int64, or Python integers where one would not fit.
    """
    values = np.asarray(vectors.flatten()).reshape(len(vectors), length)
    scaled = np.floor(values * scale)
    if scaled.size and np.abs(scaled).max() >= 2.0 ** 62:
        scaled = np.array([[int(x) * scale if abs(x) >= 2.0 ** 53 else math.floor(x * scale) for x in row] for row in values.tolist()], object)
    else:
        scaled = scaled.astype(np.int64)
    width = -(-length // parts)
    filled = np.zeros((len(vectors), parts * width), scaled.dtype)
    filled[:, :length] = scaled
    return filled.reshape(len(vectors), parts, width).transpose(1, 0, 2)


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Parts of ``bits`` bits, lowest first, whose weighted sum is ``values``; only the last can be negative."""
    found = []
    while values.size and max(abs(int(values.max())), abs(int(values.min()))) >= 1 << bits:
        found.append((values & ((1 << bits) - 1)).astype(np.int64))
        values = values >> bits
    return [*found, values.astype(np.int64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integer matrices without rounding, as int64 where everything fits, else as Python integers."""
    width = max(1, a.shape[1])
    largest = max((abs(int(f(m))) for m in (a, b) if m.size for f in (np.max, np.min)), default=0)
    kind = np.int64 if 4 * width * largest ** 2 < 1 << 63 else object
    # A sum of ``width`` products of two limbs stays below 2**53.
    bits = (53 - width.bit_length()) // 2
    total = np.zeros((len(a), len(b)), kind)
    right = [y.T.astype(np.float64) for y in limbs(b, bits)]
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(right):
            total += (x.astype(np.float64) @ y).astype(np.int64).astype(kind) << (bits * (i + j))
    return total


def nearest(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``part`` the first nearest entry of ``book`` and the squared distance from it."""
    products = exact_products(part, book)
    own, entry = (m.astype(products.dtype) for m in (part, book))
    distance = (entry * entry).sum(axis=1)[None, :] - 2 * products
    code = distance.argmin(axis=1)
    return code, distance[np.arange(len(part)), code] + (own * own).sum(axis=1)


def _smallest_ids(batches: Iterator[pa.RecordBatch], entries: int) -> Iterator[pa.RecordBatch]:
    """Rows whose id is among the smallest that the task has seen so far."""
    smallest = np.empty(0, np.int64)
    for batch in batches:
        ids = np.asarray(batch.column("id"))
        smallest = np.union1d(smallest, ids)[:entries]
        yield batch.filter(pa.array(ids <= smallest[-1])) if len(ids) else batch


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def _entry_sums(batches: Iterator[pa.RecordBatch], books: np.ndarray, length: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Sums of the parts that are nearest to each entry, each followed by their number, for the whole task."""
    n_parts, entries, width = books.shape
    sums = np.zeros((n_parts, entries, width + 1), np.int64)
    for block in _blocks(batches):
        cut = cut_parts(block.column("vector"), length, n_parts, scale)
        for k, part in enumerate(cut):
            code, _ = nearest(part, books[k])
            order = np.argsort(code, kind="stable")
            used, first = np.unique(code[order], return_index=True)
            counted = np.concatenate([part, np.ones((len(part), 1), part.dtype)], axis=1)
            sums = sums.astype(np.result_type(sums, counted), copy=False)
            sums[k, used] += np.add.reduceat(counted[order], first, axis=0)
    for limb, values in enumerate(limbs(sums.ravel(), SUM_BITS)):
        place = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place.astype(np.int32)), pa.array(np.full(len(place), limb, np.int32)), pa.array(values[place])], names=["place", "limb", "total"])


def _moved(books: np.ndarray, sums: pa.Table) -> np.ndarray:
    """Entries at the rounded-down mean of their parts; those without any stay."""
    n_parts, entries, width = books.shape
    totals = np.zeros(n_parts * entries * (width + 1), object)
    for place, limb, total in zip(*(sums[c].to_pylist() for c in ("place", "limb", "total"))):
        totals[place] += total << (SUM_BITS * limb)
    totals = totals.reshape(n_parts, entries, width + 1)
    counts = totals[..., -1:]
    moved = np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), books)
    fits = all(abs(int(x)) < 1 << 62 for x in moved.ravel())
    return moved.astype(np.int64) if fits else moved


def _code_batches(batches: Iterator[pa.RecordBatch], books: np.ndarray, length: int, scale: int) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        whole = np.asarray(pc.list_value_length(block.column("vector"))) == length
        if not books.shape[1]:
            whole[:] = False
        cut = cut_parts(block.column("vector").filter(pa.array(whole)), length, books.shape[0], scale)
        found = [nearest(part, book) for part, book in zip(cut, books)] if whole.any() else []
        codes, errors = [None] * len(block), [None] * len(block)
        if found:
            text = np.stack([code for code, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            digits = 2 * len(found)
            for row, place in enumerate(np.flatnonzero(whole)):
                codes[place] = text[row * digits:(row + 1) * digits]
                error = sum(int(distance[row]) for _, distance in found)
                errors[place] = error if error < 1 << 63 else None
        yield pa.RecordBatch.from_arrays(
            [block.column("id"), block.column("label"), pa.array(codes, pa.string()), pa.array(errors, pa.int64())],
            names=["id", "label", "code", "error"])
