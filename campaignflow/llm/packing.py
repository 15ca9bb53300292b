"""Pack tokenized documents into training sequences by the sum-of-squares rule."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignflow.llm.words import slices
from campaignflow.session import materialize

SEQUENCE_TOKENS = 2048
# Pieces are packed in random groups of about this many: enough that the last open
# sequences of a group are a negligible share, and small for one task.
GROUP_PIECES = 20_000


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``sequence_tokens`` tokens.

    A document is its token ids, encoded without added special tokens, then ``end_id``.
    Only documents longer than a sequence are cut: the first piece takes the remainder
    and all others fill a sequence.  Returns one row per piece: the document id,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset`` in the sequence, where pieces follow without gaps.

    A null or empty text is the end id alone.  Repeated rows and rows with a null id are
    packed like any other.

    Pieces are dealt at random into groups of bounded size, and each group is packed by
    itself, longest piece first: a piece goes where the sum over all gaps of the squared
    number of open sequences with that gap becomes smallest.  Only piece lengths are
    shuffled, not ids.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    pieces = materialize(docs.mapInArrow(lambda b: _piece_batches(b, tokenizer_file, sequence_tokens, end_id), columns))
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    packed = dealt.groupBy("group").applyInArrow(
        lambda table: _pack_group(table, sequence_tokens), f"{columns}, sequence_id bigint, offset bigint")
    return packed.withColumnRenamed("id", id_col)


def _piece_batches(batches: Iterator[pa.RecordBatch], path: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = load_encoder(path)
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            rows, out = [], []
            for row, text in enumerate(batch.column("text").slice(start, stop - start).to_pylist(), start):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                ends = range(len(ids) % size or size, len(ids) + 1, size)
                for piece, end in enumerate(ends):
                    begin = max(0, end - size)
                    rows.append(row)
                    out.append((piece, begin, end - begin, zlib.crc32(ids[begin:end].tobytes())))
            piece, begin, length, crc = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(begin, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())], names=["id", "piece", "start", "length", "ids_crc32"])


def _pack_group(table: pa.Table, size: int) -> pa.Table:
    order = np.argsort(-np.asarray(table["length"]), kind="stable")
    table = table.take(pa.array(order))
    sequence, offset = sum_of_squares(np.asarray(table["length"]), size)
    base = int(table["group"][0].as_py()) << 32
    return table.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence + base)).append_column("offset", pa.array(offset))


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order.

    With n(g) open sequences of gap g, moving one from gap g to g - length changes the
    sum of squares by 2 * (n(g - length) - n(g) + 1); a full sequence no longer counts.
    """
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    count = np.zeros(size + 1, np.int64)
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for k, length in enumerate(lengths.tolist()):
        gaps = count[length:size]
        change = np.where(gaps > 0, 2 * (count[:size - length] - gaps + 1), np.iinfo(np.int64).max)
        if length < size:
            change[0] -= 1 if gaps[0] else 0
        best = int(change.argmin()) if length < size else 0
        fresh = 2 * count[size - length] + 1 if length < size else -1
        if length == size or change[best] > fresh:
            gap, place, used = size, used, used + 1
        else:
            gap = length + best
            place = open_by_gap[gap].pop()
            count[gap] -= 1
        sequence[k], offset[k] = place, size - gap
        if gap > length:
            open_by_gap[gap - length].append(place)
            count[gap - length] += 1
    return sequence, offset


@lru_cache(maxsize=4)
def load_encoder(path: str, special: bool = True):
    """A function from a text to its token ids, as the tokenizers library gives them for the file.

    Strings of special tokens in a text become those tokens, or ordinary text if not ``special``.

    For a byte-level vocabulary the same merges run in tiktoken, which is several
    times faster; any other file is encoded by tokenizers itself.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    before, model = spec["pre_tokenizer"] or {}, spec["model"]
    plain = (before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
             and not spec["normalizer"] and model["type"] == "BPE" and not model.get("ignore_merges")
             and all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in spec["added_tokens"]))
    if not plain:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not special
        return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
    import tiktoken
    known = {t["content"]: t["id"] for t in spec["added_tokens"]}
    to_byte = _byte_letters()
    ranks = {bytes(to_byte[c] for c in token): number for token, number in model["vocab"].items() if token not in known}
    encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=known)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())


# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself where printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
