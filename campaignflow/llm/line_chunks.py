"""Remove repeated passages of several lines, found by content-defined chunks of lines.

A rolling hash over the hashes of two neighbouring lines chooses where chunks end, so a shared
passage is cut alike wherever it stands.  Repeated chunks go whole.  What is left of a repeated
passage, at its ends or because it is shorter than a chunk, is cut again at every line: a pair of
lines is the shortest chunk.  So a repeated passage goes from its first line to its last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignflow.llm.key_filter import build_filter, may_contain
from campaignflow.llm.words import hash_spans, mix, slices, text_bytes
from campaignflow.session import materialize

# Pairs of lines in a chunk, on average.
CHUNK_PAIRS = 8


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_pairs: int = CHUNK_PAIRS) -> DataFrame:
    """Return ``docs`` with every repeated passage of two or more lines removed but for its first place.

    The first place of a chunk is the one with the smallest id, then the earliest in its text;
    wherever else its lines follow each other, they go, unless that place overlaps the first.  So every
    line that is removed still stands where it occurs first.  Blank lines neither make nor part a
    passage, and those within one go with it.  ``chunk_pairs`` does not change what is removed, only how
    much of it is settled by whole chunks.

    All columns stay, ``text_col`` has the remaining text, and ``removed_lines`` (bigint,
    replacing a column of that name) says how many lines went.  A text whose every line
    is repeated becomes empty; a null text stays null.  Equal rows count as one document, and a row
    with a null id keeps its text.

    Chunks are compared by hash first.  The texts of those whose hash repeats are then
    compared byte by byte in Spark; should two different ones share a hash, both stay.
    """
    spark = docs.sparkSession
    held = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("version", F.xxhash64("text"))
    lines = held.select("id", "version", "text").where("id is not null and text is not null")
    id_type = lines.schema["id"].dataType.simpleString()
    chunks = materialize(lines.mapInArrow(lambda b: _chunk_keys(b, chunk_pairs), f"id {id_type}, version bigint, start int, stop int, key bigint, within int"))

    place = ["id", "version", "start", "stop"]
    whole = materialize(_repeats(chunks.where("within is null")).select(*place, "key"))
    gone = whole.select("id", "version", F.col("start").alias("within"))
    pairs = chunks.where("within is not null").join(gone, ["id", "version", "within"], "left_anti")
    repeats = materialize(whole.unionByName(_repeats(pairs).select(*place, "key")))

    known = spark.sparkContext.broadcast(build_filter(repeats.select("key")))
    texts = lines.select("text").mapInArrow(lambda b: _chunk_texts(b, chunk_pairs, known), "key bigint, content string")
    equal = texts.groupBy("key").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a = b").select("key")
    cuts = repeats.join(equal, "key").groupBy("id", "version").agg(F.collect_set(F.struct("start", "stop")).alias("cuts"))

    cut = held.join(cuts, ["id", "version"], "left").select("row", "text", "cuts").mapInArrow(
        _without_cuts, f"row {held.schema['row'].dataType.simpleString()}, text string, removed_lines bigint")
    return cut.select("row.*", F.col("text").alias("new text"), F.col("removed_lines").alias("new removed")).withColumns(
        {text_col: F.col("new text"), "removed_lines": F.col("new removed")}).drop("new text", "new removed")


def _repeats(chunks: DataFrame) -> DataFrame:
    """Chunks that stand elsewhere before, and do not overlap that place."""
    first = (chunks.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("id", "version", "start", "stop")).alias("first"))
             .where("n > 1").select("key", "first"))
    here = (F.col("id") == F.col("first.id")) & (F.col("version") == F.col("first.version"))
    return chunks.join(first, "key").where(~here | (F.col("start") > F.col("first.stop") + 1))


@dataclass
class LinePairs:
    """Lines of texts laid end to end, and the pairs of lines with words that follow each other in a text."""
    data: np.ndarray
    starts: np.ndarray  # first byte of every line
    ends: np.ndarray
    first_line: np.ndarray  # per text
    worded: np.ndarray  # lines that are not blank
    row: np.ndarray  # per pair, the text
    part: np.ndarray  # per pair, its number in the text
    upper: np.ndarray  # per pair, its first line
    lower: np.ndarray  # per pair, its second line
    keys: np.ndarray  # per pair, the rolling hash over its lines

    @classmethod
    def of(cls, texts: pa.Array) -> LinePairs:
        data, offsets = text_bytes(texts)
        breaks = np.flatnonzero(data == 0x0A)
        inner = np.searchsorted(breaks, offsets)
        starts = np.insert(breaks + 1, inner[:-1], offsets[:-1])
        ends = np.insert(breaks, inner[1:], offsets[1:])
        first_line = inner + np.arange(len(offsets))
        visible = np.concatenate(([0], np.cumsum(data > 0x20)))
        worded = np.flatnonzero(visible[ends] > visible[starts])
        row = np.searchsorted(first_line, worded, side="right") - 1
        hashes = hash_spans(data, starts[worded], ends[worded], fold=False)
        pair = np.flatnonzero(row[1:] == row[:-1])
        part = pair - np.searchsorted(row, row[pair])
        return cls(data, starts, ends, first_line, worded, row[pair], part, worded[pair], worded[pair + 1],
                   mix(hashes[pair + 1] + hashes[pair] * np.uint64(3)))

    def chunks(self, chunk_pairs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last pair of every chunk, and its hash.

        A chunk ends with a pair whose rolling hash is divisible by ``chunk_pairs``, or with its text.
        Neighbouring chunks share a line, so every pair lies in one chunk.
        """
        if not len(self.keys):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        ends = (self.keys % np.uint64(chunk_pairs) == 0) | np.append(self.row[1:] != self.row[:-1], True)
        last = np.flatnonzero(ends)
        first = np.concatenate(([0], last[:-1] + 1))
        place = np.arange(len(self.keys)) - np.repeat(first, last - first + 1)
        return first, last, mix(np.add.reduceat(mix(self.keys + place.astype(np.uint64)), first))

    def text(self, first: int, last: int) -> bytes:
        """Lines with words from the first line of one pair to the second of another."""
        return b"\n".join([self.line(self.upper[first]), *(self.line(k) for k in self.lower[first:last + 1])])

    def line(self, k: int) -> bytes:
        return self.data[self.starts[k]:self.ends[k]].tobytes()


def _chunk_keys(batches: Iterator[pa.RecordBatch], chunk_pairs: int) -> Iterator[pa.RecordBatch]:
    """Place and hash of all chunks of several pairs, and of all pairs with the start of the chunk that they lie within."""
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            pairs = LinePairs.of(batch.column("text").slice(start, stop - start))
            first, last, keys = pairs.chunks(chunk_pairs)
            within = pairs.part[np.repeat(first, last - first + 1)]
            long = last > first
            row = np.concatenate([pairs.row[first[long]], pairs.row]) + start
            whole = np.arange(len(row)) < long.sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), batch.column("version").take(pa.array(row)),
                 pa.array(np.concatenate([pairs.part[first[long]], pairs.part]).astype(np.int32)),
                 pa.array(np.concatenate([pairs.part[last[long]], pairs.part]).astype(np.int32)),
                 pa.array(np.concatenate([keys[long], pairs.keys]).view(np.int64)),
                 pa.array(np.concatenate([np.zeros(long.sum(), np.int64), within]).astype(np.int32), mask=whole)],
                names=["id", "version", "start", "stop", "key", "within"])


def _chunk_texts(batches: Iterator[pa.RecordBatch], chunk_pairs: int, known) -> Iterator[pa.RecordBatch]:
    """Different texts of the chunks and pairs whose hash passes the filter."""
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            pairs = LinePairs.of(batch.column("text").slice(start, stop - start))
            first, last, keys = pairs.chunks(chunk_pairs)
            every = np.arange(len(pairs.keys))
            first, last, keys = (np.concatenate(x) for x in ((first, every), (last, every), (keys, pairs.keys)))
            passed = np.flatnonzero(may_contain(known.value, keys))
            found = {(int(keys[k]), pairs.text(first[k], last[k])) for k in passed}
            keys, texts = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(texts, pa.binary()).cast(pa.string())], names=["key", "content"])


def _without_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the chunks listed for them, and how many lines went."""
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            texts, removed = part.column("text").to_pylist(), [0] * len(part)
            listed = pc.and_(part.column("cuts").is_valid(), part.column("text").is_valid())
            cut_rows = part.filter(listed)
            pairs = LinePairs.of(cut_rows.column("text"))
            gone = _cut_lines(pairs, cut_rows.column("cuts"))
            for row, place in enumerate(np.flatnonzero(np.asarray(listed))):
                own = range(pairs.first_line[row], pairs.first_line[row + 1])
                texts[place] = b"\n".join(pairs.line(k) for k in own if not gone[k]).decode()
                removed[place] = int(gone[own.start:own.stop].sum())
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                names=["row", "text", "removed_lines"])


def _cut_lines(pairs: LinePairs, cuts: pa.Array) -> np.ndarray:
    """Which lines the listed chunks cover.  Where no line with words is left, the blank ones go too."""
    row, cut = np.asarray(pc.list_parent_indices(cuts)).astype(np.int64), pc.list_flatten(cuts)
    first_pair = np.searchsorted(pairs.row, np.arange(len(cuts)))[row]
    edges = np.zeros(len(pairs.starts) + 1, np.int64)
    np.add.at(edges, pairs.upper[first_pair + np.asarray(cut.field("start"))], 1)
    np.add.at(edges, pairs.lower[first_pair + np.asarray(cut.field("stop"))] + 1, -1)
    gone = np.cumsum(edges)[:-1] > 0
    text = np.repeat(np.arange(len(cuts)), np.diff(pairs.first_line))
    left = np.bincount(text[pairs.worded], weights=~gone[pairs.worded], minlength=len(cuts))
    cut_any = np.bincount(text, weights=gone, minlength=len(cuts)) > 0
    return gone | (cut_any & (left == 0))[text]
