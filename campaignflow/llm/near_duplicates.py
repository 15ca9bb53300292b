"""Near-duplicate documents by b-bit MinHash.

Every document becomes a signature of 128 MinHash values over its distinct word
shingles.  Bands of five whole values find candidates; of each value only the two
low bits are kept, packed into 32 bytes, and the share of equal pairs of bits,
corrected for chance, estimates the similarity of candidates.  Pairs that pass the
estimate are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignflow.llm.key_filter import build_filter, may_contain
from campaignflow.llm.words import mix, shingle_hashes, slices, word_hashes
from campaignflow.operators.components import connected_components
from campaignflow.session import materialize

HASHES, BITS, BAND_ROWS = 128, 2, 5
BANDS = HASHES // BAND_ROWS
# The estimate's standard error is below 0.04; a pair is dropped only when it
# lies five of them below the threshold.
ESTIMATE_MARGIN = 0.2
# One comparison task holds two blocks of at most this many documents and bytes.
BLOCK_DOCS, BLOCK_BYTES = 800, 8_000_000
# Every block of a large family also meets the family's anchors, one for this many documents of a block.
ANCHOR_SHARE = 8

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)
_SIGNATURE = f"id bigint, n_shingles bigint, bytes bigint, set_a bigint, set_b bigint, bands array<bigint>, bits binary"


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         similarity_pct: int = 80, shingle: int = 5) -> DataFrame:
    """Group documents whose distinct word shingles overlap enough.

    Two documents are linked when 100 * |intersection| >= ``similarity_pct`` *
    |union| of their sets of ``shingle``-word shingles.  Returns one row per input
    row: the id, ``n_shingles`` (set size), ``component_id`` (smallest id reachable
    over links, itself included) and ``kept`` (true for that smallest id).

    A text of fewer words is one shingle; a null or wordless text has no shingles
    and no links.  Rows that share an id count as one document with the links of
    each.  A row with a null id is linked with nothing: its component is null and it
    is kept.  Other columns of ``docs`` are ignored.

    Equal shingle sets collapse into one representative before anything is compared,
    so thousands of exact copies cost one comparison.  Documents connected over shared
    bands form a family; a large family is cut into blocks, so that no task grows with a
    group.  Each block is compared within itself and with a few anchors of the family, which
    connects most of it.  Only documents that share a band with one they are not yet connected
    with are compared further, and never the main component with itself.  A task returns at
    most one link per document, never all pairs.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = materialize(docs.mapInArrow(lambda batches: _signatures(batches, shingle), _SIGNATURE))

    sets = ["set_a", "set_b", "n_shingles"]
    classes = signed.where("n_shingles > 0 and id is not null").groupBy(*sets).agg(F.min("id").alias("first_id"))
    firsts = signed.join(classes, [*sets], "inner").where("id = first_id").dropDuplicates(["id", *sets])
    firsts = materialize(firsts.select("id", "bytes", "bands", "bits"))

    links = _confirmed_links(docs, firsts, similarity_pct, shingle)
    components = connected_components(links)
    labelled = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        *sets, F.coalesce("component", "first_id").alias("class_component"))
    rows = signed.select("id", *sets).join(labelled, sets, "left")
    component = F.when(F.col("id").isNotNull(), F.least(F.coalesce("class_component", "id"), "id"))
    return rows.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _confirmed_links(docs: DataFrame, firsts: DataFrame, similarity_pct: int, shingle: int) -> DataFrame:
    """Links between representatives that reach the similarity, enough of them to connect each component."""
    shared = materialize(shared_buckets(firsts))
    families = connected_components(shared.where("id != head").select("id", "head").distinct())
    members = firsts.join(families, F.col("id") == F.col("node")).select("id", "component", "bytes", "bits")
    members = materialize(members.join(members.groupBy("component").agg(_block_count().alias("blocks")), "component"))

    texts = _texts_of(docs, members)
    links = _compare(texts, block_tasks(members), similarity_pct, shingle)
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    links = materialize(links)
    unsettled = materialize(unsettled_members(large, shared, connected_components(links)))
    return links.unionByName(_compare(texts, remaining_tasks(unsettled), similarity_pct, shingle))


def shared_buckets(firsts: DataFrame) -> DataFrame:
    """A row for each document and band that it shares with another one; ``head`` is the smallest id there.

    Most documents share none, so what follows reads few rows.
    """
    bucket = Window.partitionBy("band", "bucket")
    return (firsts.select("id", F.posexplode("bands").alias("band", "bucket"))
            .select("*", F.min("id").over(bucket).alias("head"), F.max("id").over(bucket).alias("last"))
            .where("head < last").drop("last"))


def _block_count() -> Column:
    return F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("bytes") / BLOCK_BYTES)).cast("int")


def _block_of(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), blocks).cast("int")


def block_tasks(members: DataFrame) -> DataFrame:
    """Tasks that compare each block of a family within itself and with the family's anchors.

    Small families share a task.  A large one has an anchor for every ``ANCHOR_SHARE`` members
    of one block, and they go to all its blocks: the rows grow with the family, not with its square.
    """
    n_tasks = F.lit(max(1, members.count() // (BLOCK_DOCS // 4)))
    anchor = F.pmod(F.xxhash64("id", F.lit("anchor")), F.col("blocks") * ANCHOR_SHARE) == 0
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    return (members.withColumn("block", F.explode(F.when(anchor, everywhere).otherwise(F.array(_block_of(F.col("blocks"))))))
            .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), n_tasks))
                        .otherwise(F.xxhash64("component", "block")))
            .select("id", "component", "bits", "task"))


def unsettled_members(large: DataFrame, shared: DataFrame, linked: DataFrame) -> DataFrame:
    """Members of large families that share a band with a member they are not yet connected with.

    ``main`` marks those in the family's most frequent component so far.
    """
    rooted = (large.drop("blocks").join(linked.select(F.col("node").alias("id"), F.col("component").alias("root")), "id", "left")
              .withColumn("root", F.coalesce("root", "id")))
    placed = shared.join(rooted.select("id", "root"), "id")
    mixed = placed.groupBy("band", "bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_ids = placed.join(mixed, ["band", "bucket"]).select("id").distinct()
    rooted = rooted.join(open_ids, "id")
    main = (rooted.groupBy("component", "root").agg(F.count("*").alias("n"))
            .groupBy("component").agg(F.max(F.struct("n", "root")).alias("most")))
    return rooted.join(main, "component").select(
        "id", "component", "bytes", "bits", (F.col("root") == F.col("most.root")).alias("main"))


def remaining_tasks(unsettled: DataFrame) -> DataFrame:
    """Tasks that compare every member outside its family's main component with all unsettled ones.

    Blocks of the main component are connected already and never meet each other.
    """
    sizes = unsettled.groupBy("component", "main").agg(_block_count().alias("blocks"))
    sizes = sizes.groupBy("component").agg(F.sum(F.when(~F.col("main"), F.col("blocks"))).cast("int").alias("others"),
                                           F.sum(F.when(F.col("main"), F.col("blocks"))).cast("int").alias("mains"))
    own = F.when(F.col("main"), F.col("others") + _block_of(F.col("mains"))).otherwise(_block_of(F.col("others")))
    last = F.when(F.col("main"), F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    return (unsettled.join(sizes, "component").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("task", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
            .select("id", "component", "bits", "task"))


def _texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Texts of the members, and of a few others: a filter of fixed size holds back most before the shuffle."""
    key = F.xxhash64("id")
    known = docs.sparkSession.sparkContext.broadcast(build_filter(members.select(key)))

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = may_contain(known.value, np.asarray(batch.column("key")).view(np.uint64))
            yield batch.select(["id", "text"]).filter(pa.array(passed))
    return docs.where("id is not null").select(key.alias("key"), "id", "text").mapInArrow(passing, "id bigint, text string")


def _compare(texts: DataFrame, tasks: DataFrame, similarity_pct: int, shingle: int) -> DataFrame:
    return tasks.join(texts, "id").groupBy("task").applyInArrow(
        lambda table: _links_of_task(table, similarity_pct, shingle), "a bigint, b bigint")


def _signatures(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            yield _signature_batch(part.column("id"), part.column("text"), shingle)


def _signature_batch(ids: pa.Array, texts: pa.Array, shingle: int) -> pa.RecordBatch:
    hashes, first = shingle_hashes(*word_hashes(texts), shingle)
    n = len(ids)
    sizes, set_a, set_b = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    for i in np.flatnonzero(np.diff(first)):
        own = distinct(hashes[first[i]:first[i + 1]])
        sizes[i], set_a[i], set_b[i] = len(own), own.sum(), np.bitwise_xor.reduce(mix(own))
    filled = np.flatnonzero(sizes)
    minima = np.zeros((HASHES, n), np.uint32)
    if len(filled):
        for k, factor in enumerate(_FACTORS):
            minima[k, filled] = np.minimum.reduceat(((hashes * factor) >> np.uint64(32)).astype(np.uint32), first[filled])
    bands = np.zeros((n, BANDS), np.uint64)
    for k in range(BANDS * BAND_ROWS):
        bands[:, k // BAND_ROWS] = mix(bands[:, k // BAND_ROWS] + minima[k] + np.uint64(1))
    low = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint8)
    packed = np.zeros((HASHES * BITS // 8, n), np.uint8)
    for k in range(8 // BITS):
        packed |= low[k::8 // BITS] << np.uint8(k * BITS)
    width = len(packed)
    bits = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.arange(n + 1, dtype=np.int32) * width),
                                                  pa.py_buffer(np.ascontiguousarray(packed.T))])
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), pa.array(set_a.view(np.int64)),
         pa.array(set_b.view(np.int64)), pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel()),
         bits], names=["id", "n_shingles", "bytes", "set_a", "set_b", "bands", "bits"])


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]


def estimate_similarity(bits: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of every pair of packed signatures, given as rows of 64-bit words.

    Two unrelated values agree in their low bits by chance once in 2**BITS; the
    estimate takes that share out.
    """
    equal = np.full((len(bits), len(bits)), HASHES, np.int32)
    for word in bits.T:
        differ = word[:, None] ^ word[None, :]
        equal -= np.bitwise_count((differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555))
    chance = 1 / (1 << BITS)
    return (equal / HASHES - chance) / (1 - chance)


def _links_of_task(table: pa.Table, similarity_pct: int, shingle: int) -> pa.Table:
    """Confirmed links within each family of the task, as a spanning forest."""
    table = table.combine_chunks().sort_by("component")
    ids, family = np.asarray(table["id"]), np.asarray(table["component"])
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
    texts = table["text"].combine_chunks()
    sets = []
    for start, stop in slices(texts):
        hashes, first = shingle_hashes(*word_hashes(texts.slice(start, stop - start)), shingle)
        sets += [distinct(hashes[a:b]) if b > a else hashes[:0] for a, b in zip(first[:-1], first[1:])]
    found = []
    edges = np.flatnonzero(np.concatenate(([True], family[1:] != family[:-1], [True])))
    for a, b in zip(edges[:-1], edges[1:]):
        likely = estimate_similarity(bits[a:b]) >= similarity_pct / 100 - ESTIMATE_MARGIN
        np.fill_diagonal(likely, False)
        if likely.any():
            roots = _smallest_linked(likely & _similar(sets[a:b], similarity_pct))
            linked = np.flatnonzero(roots != np.arange(b - a))
            found.append((ids[a:b][linked], ids[a:b][roots[linked]]))
    a, b = (np.concatenate([x[k] for x in found]) if found else np.empty(0, np.int64) for k in (0, 1))
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def _similar(sets: list[np.ndarray], similarity_pct: int) -> np.ndarray:
    """Which pairs of shingle sets reach the similarity, exactly.

    The intersections of all pairs are products of 0/1 matrices, built for some
    thousand shingles at a time.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    return 100 * common >= similarity_pct * (sizes[:, None] + sizes[None, :] - common)


def _smallest_linked(links: np.ndarray) -> np.ndarray:
    """For each row the first row that it is connected with."""
    label = np.arange(len(links))
    while True:
        near = np.where(links, label[None, :], len(links)).min(axis=1)
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new
