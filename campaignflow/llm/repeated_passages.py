"""Find long passages that several documents share, by the smallest hashes of sliding paragraphs.

A paragraph is any stretch of 50 words, wherever it starts, so that a passage is found also
in the middle of other text.  Paragraphs that are alike have a long run of words in common, as an edit
breaks a paragraph in two at most.  Of every run of that length the smallest hash of 20 words is a
key, so like paragraphs share a key for certain, and no shorter phrase makes one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignflow.llm.fingerprints import CODED_LISTS, OWNER_KEYS, coded_lists, exchange, marked
from campaignflow.llm.key_filter import build_filter, may_contain
from campaignflow.llm.near_duplicates import distinct
from campaignflow.llm.words import hash_spans, mix, shingle_hashes, slices, text_bytes, word_hashes, word_spans
from campaignflow.operators.components import connected_components
from campaignflow.session import materialize

# About as many keys stand in a thousand bytes of text.
KEYS_PER_KB = 60


def common_run(paragraph: int, shingle: int, similarity_pct: int) -> int:
    """Words in a row that two like paragraphs have in common at least, wherever edits break them."""
    width = paragraph - shingle + 1
    common = math.ceil(2 * width * similarity_pct / (100 + similarity_pct))
    breaks = (width - common) // max(1, shingle - 1)  # a word put in between breaks the fewest shingles
    return math.ceil(common / (breaks + 1)) + shingle - 1


def find_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", paragraph: int = 50,
                           shingle: int = 5, similarity_pct: int = 80) -> DataFrame:
    """Passages of a document that another document keeps.

    Two paragraphs of ``paragraph`` words are alike when 100 * |intersection| >=
    ``similarity_pct`` * |union| of their sets of ``shingle``-word shingles.  Returns one row per
    stretch of alike paragraphs: the id, ``kept_in`` (the id of the document that keeps the
    passage), ``start`` and ``end`` (code points in the text, end exclusive), ``n_words`` and
    ``cluster_id``, the smallest id of all documents connected through shared passages.
    Of the documents with a passage, the one that shares most paragraphs with others keeps it,
    of equal ones that with the smallest id; removing every listed stretch leaves it only there.

    Documents of fewer words, null texts and null ids have no passages; rows that share an id
    count as one document and are not compared with each other.

    First, each document is compared with the keeper of every key, so a passage that a third of all
    documents share costs one comparison each.  Where a key of a document then lies in no passage found, or the
    document is not connected with that keeper, it is compared with all others that have the key.  So every two
    documents with like paragraphs end up in one cluster, and one of each two like paragraphs is listed.  In this second step only the words around
    the key are compared first, and whole documents where these are close.  The number of such short comparisons grows with the
    square of the documents that share 20 words in a row but no paragraph.  Not sought are
    paragraphs that are alike only because phrases repeated within them stand in another order.

    Partitions find keys that others have by exchanging compressed fingerprints.  A filter of fixed size lets only the texts of
    compared documents leave the scan.
    """
    docs = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
            .where("id is not null and text is not null"))
    run = common_run(paragraph, shingle, similarity_pct)
    owners = max(1, docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * KEYS_PER_KB // 1000 // OWNER_KEYS + 1
    sent = materialize(docs.mapInArrow(lambda b: _paragraph_keys(b, paragraph, shingle, run, owners),
                                       f"sender bigint, ids array<bigint>, keys array<bigint>, lists {CODED_LISTS}"))
    suspects = materialize(sent.select("sender", "ids", "keys", "lists.n").join(exchange(sent), "sender").mapInArrow(
        _suspect_keys, "id bigint, value bigint")).distinct()
    repeated = suspects.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(suspects.join(repeated, "value"))
    rank = shared.groupBy("id").agg((-F.sum("n")).alias("rank"))
    ranked = shared.join(rank, "id").select("value", F.struct("rank", "id").alias("place"))
    keepers = ranked.groupBy("value").agg(F.min("place").alias("keeper"))
    ranked = materialize(ranked.join(keepers, "value"))
    pairs = materialize(ranked.where("place != keeper").select(F.col("place.id").alias("id"), F.col("keeper.id").alias("kept_in")).distinct())
    first = _compared(docs, pairs, paragraph, shingle, similarity_pct, run)

    clusters = materialize(connected_components(first.select("id", "kept_in")))
    settled = first.select("id", F.explode("keys").alias("value")).distinct().withColumn("settled", F.lit(True))
    loose = (ranked.where("place != keeper").select("value", "place", "place.id", F.col("keeper.id").alias("kept_in"))
             .join(settled, ["id", "value"], "left")
             .join(clusters.toDF("id", "own"), "id", "left").join(clusters.toDF("kept_in", "other"), "kept_in", "left")
             .where("settled is null or own is null or other is null or own != other").select("value", F.col("place").alias("a")))
    # Of equal texts one is compared with the others, and its copies with it.
    content = docs.groupBy("id").agg(F.xxhash64(F.array_sort(F.collect_set(F.xxhash64("text")))).alias("content"))
    places = ranked.select("place", "place.id").distinct().join(content, "id")
    originals = materialize(places.join(places.groupBy("content").agg(F.min("place").alias("original")), "content").select("place", "original"))
    members = ranked.join(originals.where("place = original"), "place").select("value", F.col("place").alias("b"))
    loose = materialize(loose.join(originals.withColumnRenamed("place", "a"), "a"))
    ids = [F.greatest("a", "b")["id"].alias("id"), F.least("a", "b")["id"].alias("kept_in")]
    near = materialize(loose.where("a = original").join(members, "value").where("a != b").select("value", *ids).distinct()
                       .join(pairs, ["id", "kept_in"], "left_anti"))
    copies = loose.select("a", F.col("original").alias("b")).where("a != b").select(*ids)
    further = (_close(docs, near, paragraph, shingle, similarity_pct, run).unionByName(copies).distinct()
               .join(pairs, ["id", "kept_in"], "left_anti"))
    second = _compared(docs, materialize(further), paragraph, shingle, similarity_pct, run)

    passages = first.unionByName(second).drop("keys")
    clusters = connected_components(passages.select("id", "kept_in"))
    return passages.join(clusters, F.col("id") == F.col("node")).select(
        F.col("id").alias(id_col), "kept_in", "start", "end", "n_words", F.col("component").alias("cluster_id"))


def _close(docs: DataFrame, near: DataFrame, paragraph: int, shingle: int, similarity_pct: int, run: int) -> DataFrame:
    """Pairs of ``near`` that may have like paragraphs around a key that they share: all that do, and few others."""
    keys = near.select("value", F.explode(F.array("id", "kept_in")).alias("id")).distinct()
    known = docs.sparkSession.sparkContext.broadcast(build_filter(keys.select(F.col("id").bitwiseXOR(F.col("value")))))
    around = materialize(docs.mapInArrow(lambda b: _surroundings(b, paragraph, shingle, run, known), "id bigint, value bigint, around binary").distinct())
    return near.join(around, ["id", "value"]).join(around.toDF("kept_in", "value", "kept_around"), ["kept_in", "value"]).mapInArrow(
        lambda b: _close_batches(b, paragraph - shingle + 1, similarity_pct), "id bigint, kept_in bigint").distinct()


#: Codes of shingles around a key: of one that stood there before, and of places outside the text.
AGAIN, OUTSIDE = 0, 1


def _surroundings(batches: Iterator[pa.RecordBatch], paragraph: int, shingle: int, run: int, known) -> Iterator[pa.RecordBatch]:
    """Two-byte codes of the shingles in all paragraphs that hold a key, for each key that passes the filter."""
    width = paragraph - shingle + 1
    for batch in batches:
        for start, stop in slices(batch.column("text"), 500_000):
            runs, first = shingle_hashes(*word_hashes(batch.column("text").slice(start, stop - start)), shingle)
            keys, places, span = run_keys(runs, first, shingle, run)
            row = np.searchsorted(first, places, side="right") - 1
            ids = np.asarray(batch.column("id"))[row + start]
            passed = may_contain(known.value, ids.view(np.uint64) ^ keys)
            ids, keys, places, row = ids[passed], keys[passed], places[passed], row[passed]
            if not len(keys):
                continue
            at = places[:, None] + np.arange(span - shingle + 1 - width, width)
            inside = (at >= first[row][:, None]) & (at < first[row + 1][:, None])
            codes = np.where(inside, runs[np.clip(at, 0, len(runs) - 1)] % np.uint64(65_534) + np.uint64(2), np.uint64(OUTSIDE)).astype(np.uint16)
            order = np.argsort(codes, axis=1, kind="stable")
            ranked = np.take_along_axis(codes, order, axis=1)
            ranked[:, 1:][(ranked[:, 1:] == ranked[:, :-1]) & (ranked[:, 1:] != OUTSIDE)] = AGAIN
            np.put_along_axis(codes, order, ranked, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.view(np.int64)), pa.array([c.tobytes() for c in codes], pa.binary())],
                                             names=["id", "value", "around"])


def _close_batches(batches: Iterator[pa.RecordBatch], width: int, similarity_pct: int) -> Iterator[pa.RecordBatch]:
    """Pairs where the other text has enough of the shingles of some paragraph around the key."""
    most_missing = width * (100 - similarity_pct) // 100
    for batch in batches:
        close = []
        for k in range(0, len(batch), 512):
            own, other = (np.frombuffer(b"".join(batch.column(c).slice(k, 512).to_pylist()), np.uint16).reshape(min(512, len(batch) - k), -1)
                          for c in ("around", "kept_around"))
            same = (own[:, :, None] == other[:, None, :]).any(axis=2) & (own != OUTSIDE) | (own == AGAIN)
            missing = np.cumsum(np.pad(~same, ((0, 0), (1, 0))), axis=1)
            close.append((missing[:, width:] - missing[:, :-width]).min(axis=1) <= most_missing)
        rows = batch.select(["id", "kept_in"])
        yield rows.filter(pa.array(np.concatenate(close))) if close else rows


def _compared(docs: DataFrame, pairs: DataFrame, paragraph: int, shingle: int, similarity_pct: int, run: int) -> DataFrame:
    """Passages of each ``id`` that stand in its ``kept_in`` too, with the keys that lie in them."""
    known = docs.sparkSession.sparkContext.broadcast(
        build_filter(pairs.select(F.explode(F.array("id", "kept_in")).alias("id")).distinct().select(F.xxhash64("id"))))
    texts = docs.withColumn("key", F.xxhash64("id")).mapInArrow(lambda b: _passing(b, known), "id bigint, text binary, size bigint")
    keeper_texts = texts.withColumnsRenamed({"id": "kept_in", "text": "kept_text", "size": "kept_size"})
    return materialize(pairs.join(texts, "id").join(keeper_texts, "kept_in").mapInArrow(
        lambda b: _shared_batches(b, paragraph, shingle, similarity_pct, run),
        "id bigint, kept_in bigint, start bigint, end bigint, n_words bigint, keys array<bigint>"))


def _passing(batches: Iterator[pa.RecordBatch], known) -> Iterator[pa.RecordBatch]:
    """Rows whose key passes the filter, with their texts compressed, as each may travel several times."""
    codec = pa.Codec("zstd")
    for batch in batches:
        rows = batch.filter(pa.array(may_contain(known.value, np.asarray(batch.column("key")).view(np.uint64))))
        texts = [text.as_buffer() for text in rows.column("text").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [rows.column("id"), pa.array([codec.compress(text, asbytes=True) for text in texts], pa.binary()),
             pa.array([text.size for text in texts], pa.int64())], names=["id", "text", "size"])


def _restored(text: pa.Scalar, size: pa.Scalar) -> pa.Array:
    return pa.array([pa.Codec("zstd").decompress(text.as_buffer(), size.as_py(), asbytes=True)], pa.binary()).cast(pa.string())


def run_keys(shingles: np.ndarray, first: np.ndarray, shingle: int, run: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys of texts given as shingle hashes, where each starts, and the words it spans.

    Every ``run`` words in a row within one text hold a key, which depends on nothing but them.
    """
    chain = max(1, 4 * run // 5 // shingle)
    ahead = (chain - 1) * shingle
    if len(shingles) <= ahead:
        return np.empty(0, np.uint64), np.empty(0, np.int64), chain * shingle
    hashes = shingles[:len(shingles) - ahead]
    for k in range(1, chain):
        hashes = mix(hashes + shingles[k * shingle:len(shingles) - ahead + k * shingle])
    width = run - chain * shingle + 1
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    least = sliding_minimum(hashes, width) if len(hashes) >= width else np.empty(0, np.uint64)
    begin = np.flatnonzero(text[:len(least)] == text[width - 1 + ahead:width - 1 + ahead + len(least)])
    at = begin[:, None] + np.arange(width)
    places = np.unique(at[hashes[at] == least[begin][:, None]])
    return hashes[places], places, chain * shingle


def _paragraph_keys(batches: Iterator[pa.RecordBatch], paragraph: int, shingle: int, run: int, owners: int) -> Iterator[pa.RecordBatch]:
    """Different keys of each document that has a paragraph, one row per slice of texts, with what it sends to the owners of keys."""
    sender = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            words, first_word = word_hashes(batch.column("text").slice(start, stop - start))
            runs, first = shingle_hashes(words, first_word, shingle)
            keys, places, _ = run_keys(runs, first, shingle, run)
            row = np.searchsorted(first, places, side="right") - 1
            long = np.diff(first_word)[row] >= paragraph
            if not long.any():
                continue
            ids, keys = np.asarray(batch.column("id"))[row[long] + start], keys[long]
            order = np.lexsort((ids, keys))
            ids, keys = ids[order], keys[order]
            new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])))
            ids, keys = ids[new], keys[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array([sender], pa.int64()), *(pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), pa.array(x)) for x in (ids, keys.view(np.int64))),
                 coded_lists(distinct(keys), owners)], names=["sender", "ids", "keys", "lists"])
            sender += 1


def _suspect_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of a sender that others have too, or that several of its own documents have."""
    for batch in batches:
        for row in range(len(batch)):
            ids, keys = (np.asarray(batch.column(c)[row].values) for c in ("ids", "keys"))
            marks = marked(batch.column("answers")[row], batch.column("n")[row])
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            n = np.diff(np.append(first, len(keys)))
            passed = np.repeat(marks | (n > 1), n)
            yield pa.RecordBatch.from_arrays([pa.array(ids[passed]), pa.array(keys[passed])], names=["id", "value"])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, in passes of doubled width."""
    least, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


def _shared_batches(batches: Iterator[pa.RecordBatch], paragraph: int, shingle: int, similarity_pct: int, run: int) -> Iterator[pa.RecordBatch]:
    # The join mostly leaves the rows of one keeper side by side, so its shingles are kept for the next row.
    keeper_text, keeper = None, None
    for batch in batches:
        rows, found = [], []
        for row in range(len(batch)):
            packed = batch.column("kept_text")[row]
            if keeper is None or not packed.as_buffer().equals(keeper_text):
                keeper_text = pa.py_buffer(packed.as_py())
                keeper = ordered_shingles(_restored(packed, batch.column("kept_size")[row]), shingle)
            text = _restored(batch.column("text")[row], batch.column("size")[row])
            for passage in shared_passages(text, keeper, paragraph, shingle, similarity_pct, run):
                rows.append(row)
                found.append(passage)
        taken = pa.array(rows, pa.int64())
        start, end, n_words, keys = zip(*found) if found else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(taken), batch.column("kept_in").take(taken), pa.array(start, pa.int64()),
             pa.array(end, pa.int64()), pa.array(n_words, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            names=["id", "kept_in", "start", "end", "n_words", "keys"])


def ordered_shingles(text: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of the one text in ``text``, and their places in ascending order of hash."""
    hashes, _ = shingle_hashes(*word_hashes(text), shingle)
    return hashes, np.argsort(hashes, kind="stable")


def shared_passages(text: pa.Array, keeper: tuple[np.ndarray, np.ndarray], paragraph: int, shingle: int,
                    similarity_pct: int, run: int) -> list[tuple[int, int, int, np.ndarray]]:
    """Stretches (start, end, words, keys) of the one text in ``text`` that are alike in the text of ``keeper``, its ordered shingles."""
    data, offsets = text_bytes(text)
    starts, ends, first_word = word_spans(data, offsets)
    own, _ = shingle_hashes(hash_spans(data, starts, ends), first_word, shingle)
    theirs, order = keeper
    width = paragraph - shingle + 1
    if min(len(own), len(theirs)) < width:
        return []
    found = np.searchsorted(theirs, own, sorter=order)
    times = np.searchsorted(theirs, own, side="right", sorter=order) - found
    same = times > 0
    rare = np.where(same, times, len(theirs) + 1)
    # A paragraph can be alike only if enough of its shingles stand in the other text.
    hits = np.concatenate(([0], np.cumsum(same)))
    likely = hits[width:] - hits[:-width] >= math.ceil(2 * width * similarity_pct / (100 + similarity_pct)) if width > 1 else same
    stretches, at = [], 0
    candidates = np.flatnonzero(likely)
    step = paragraph // 2
    while at < len(candidates):
        begin = int(candidates[at])
        # The rarest shingle of the other text tells where the paragraph stands there.  Equal
        # shingles in a row settle all their paragraphs at once.
        anchor = begin + int(np.argmin(rare[begin:begin + width]))
        places = order[found[anchor]:found[anchor] + times[anchor]] - (anchor - begin)
        places = np.clip(places, 0, len(theirs) - width)
        hits_there = (theirs[places[:, None] + np.arange(width)] == own[begin:begin + width]).sum(axis=1)
        there, equal = int(places[np.argmax(hits_there)]), 0
        if hits_there.max() == width:
            differ = own[begin:begin + len(theirs) - there] != theirs[there:there + len(own) - begin]
            equal = int(np.argmax(differ)) if differ.any() else len(differ)
        if equal >= width:
            if stretches and begin <= stretches[-1][1]:
                stretches[-1][1] = max(stretches[-1][1], begin + equal + shingle - 1)
            else:
                stretches.append([begin, begin + equal + shingle - 1])
            at = int(np.searchsorted(candidates, begin + equal - width, side="right"))
            continue
        a, b = distinct(own[begin:begin + width]), distinct(theirs[there:there + width])
        common = len(np.intersect1d(a, b, assume_unique=True))
        if 100 * common >= similarity_pct * (len(a) + len(b) - common):
            if stretches and begin <= stretches[-1][1]:
                stretches[-1][1] = begin + paragraph
            else:
                stretches.append([begin, begin + paragraph])
            # Half a paragraph on, or the last candidate before that, so that stretches end where likeness does.
            at = max(at + 1, int(np.searchsorted(candidates, begin + step, side="right")) - 1)
        else:
            at += 1
    letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    if not stretches:
        return []
    keys, places, span = run_keys(own, np.array([0, len(own)]), shingle, run)
    keys = keys.view(np.int64)
    return [(int(letters[starts[a]]), int(letters[ends[b - 1]]), b - a,
             keys[np.searchsorted(places, a):np.searchsorted(places, b - span, side="right")]) for a, b in stretches]
