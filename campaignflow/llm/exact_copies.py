"""Find texts that occur more than once by exchanging compressed fingerprints.

Every partition sends the sorted fingerprints of its texts, as Golomb-coded gaps of about two
bytes, to the owners of their ranges.  An owner answers each sender with a bitmap that says which
of them others have too.  Only texts marked there are shuffled, to be compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignflow.llm.fingerprints import CODED_LISTS, OWNER_KEYS, coded_lists, exchange, marked
from campaignflow.llm.key_filter import build_filter, may_contain
from campaignflow.session import materialize

# A partition of more rows sends several lists to an owner.
SENDER_ROWS = 200_000


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      owner_texts: int = OWNER_KEYS, sender_rows: int = SENDER_ROWS) -> DataFrame:
    """Groups of equal texts, where any run of white space equals one space.

    Returns one row per input row: the id, ``keep_id`` (the smallest id with that text),
    ``group_size``, ``kept`` (true for one row of each text, with that id) and ``text_sha256`` (of the text
    with single spaces).  A null text equals an empty one.  Where a group has null ids only,
    ``keep_id`` is null.  Other columns of ``docs`` are ignored.

    A partition sends each of its texts once, however many copies it has, so a text that fills
    a third of the table costs one entry per partition.
    """
    # White space other than a single space becomes one; single spaces need no change.
    text = F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*", " ")
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    owners = max(1, -(-docs.count() // owner_texts))

    sent = materialize(docs.select("id", "digest").mapInArrow(
        lambda b: _sender_lists(b, owners, sender_rows),
        f"sender bigint, digests array<binary>, ids array<array<bigint>>, lists {CODED_LISTS}"))
    texts = materialize(sent.select("sender", "digests", "ids", "lists.n").join(exchange(sent), "sender").mapInArrow(
        _marked_texts, "sender bigint, digest binary, ids array<bigint>, suspect boolean"))

    suspects = texts.where("suspect")
    first = F.struct(F.col("ids")[0].isNull().alias("unnamed"), F.col("ids")[0].alias("id"), "sender")
    groups = materialize(suspects.groupBy("digest").agg(F.min(first).alias("first"), F.sum(F.size("ids")).alias("n")).where("n > 1"))
    same = groups.join(_verified(docs, groups), "digest")

    copies = suspects.join(same, "digest", "left").select("sender", "digest", "first", "n", F.posexplode("ids").alias("place", "id"))
    single = texts.where("not suspect").select(F.explode("ids").alias("id"), "digest")
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    grouped = F.col("n").isNotNull()
    return copies.select(
        F.col("id").alias(id_col), F.when(grouped, F.col("first.id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
        F.when(grouped, (F.col("sender") == F.col("first.sender")) & (F.col("place") == 0)).otherwise(True).alias("kept"), sha,
    ).unionByName(single.select(
        F.col("id").alias(id_col), F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), sha))


def _verified(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests of ``groups`` behind which all texts are equal byte by byte.

    A filter of fixed size holds back most other texts; equal ones are merged before the shuffle.
    """
    key = F.xxhash64("digest")
    known = docs.sparkSession.sparkContext.broadcast(build_filter(groups.select(key)))

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = may_contain(known.value, np.asarray(batch.column("key")).view(np.uint64))
            yield batch.select(["digest", "text"]).filter(pa.array(passed))
    texts = docs.select(key.alias("key"), "digest", "text").mapInArrow(passing, "digest binary, text string")
    return texts.distinct().groupBy("digest").agg(F.count("*").alias("texts")).where("texts = 1").select("digest")


def _sender_lists(batches: Iterator[pa.RecordBatch], owners: int, sender_rows: int) -> Iterator[pa.RecordBatch]:
    """One row per sender: its different texts in order of digest, their ids, and a coded list for every owner."""
    sender = TaskContext.get().partitionId() << 32
    held, rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), sender_rows):
            held.append(batch.slice(start, sender_rows))
            rows += len(held[-1])
            if rows >= sender_rows:
                yield _sender_row(sender, pa.Table.from_batches(held), owners)
                held, rows, sender = [], 0, sender + 1
    if rows:
        yield _sender_row(sender, pa.Table.from_batches(held), owners)


def _sender_row(sender: int, rows: pa.Table, owners: int) -> pa.RecordBatch:
    rows = rows.combine_chunks().sort_by([("digest", "ascending"), ("id", "ascending")])  # null ids come last
    digests = rows["digest"].combine_chunks()
    words = np.frombuffer(b"".join(digests.to_pylist()), ">u8").reshape(len(rows), 4)
    first = np.flatnonzero(np.concatenate(([True], (words[1:] != words[:-1]).any(axis=1))))
    ids = pa.ListArray.from_arrays(pa.array(np.append(first, len(rows)), pa.int32()), rows["id"].combine_chunks())
    return pa.RecordBatch.from_arrays(
        [pa.array([sender], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(first)], pa.int32()), digests.take(pa.array(first))),
         pa.ListArray.from_arrays(pa.array([0, len(first)], pa.int32()), ids),
         coded_lists(words[first, 0].astype(np.uint64), owners)],
        names=["sender", "digests", "ids", "lists"])


def _marked_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text of a sender, which is suspect if an owner marked it or the sender itself has copies."""
    for batch in batches:
        for row in range(len(batch)):
            marks = marked(batch.column("answers")[row], batch.column("n")[row])
            digests, ids = batch.column("digests")[row].values, batch.column("ids")[row].values
            suspect = marks | (np.asarray(ids.value_lengths()) > 1)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(batch.column("sender")[row], len(digests)), digests, ids, pa.array(suspect)], names=["sender", "digest", "ids", "suspect"])
