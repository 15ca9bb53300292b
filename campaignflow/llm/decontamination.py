"""Find documents that contain test passages, also in another order, by greedy string tiling.

The words of a test passage are covered with tiles: stretches of at least some words
that also stand in the document.  The longest common stretch is marked first, then the
longest among the words still free, and so on.  The share of the passage that tiles
cover does not depend on the order in which the document has its parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignflow.llm.key_filter import build_filter, may_contain
from campaignflow.llm.near_duplicates import distinct
from campaignflow.llm.words import shingle_hashes, slices, word_hashes
from campaignflow.session import materialize


def find_contamination(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       test_id_col: str = "item_id", test_text_col: str = "text",
                       min_tile: int = 5, min_coverage: float = 0.6) -> DataFrame:
    """Pairs of a document and a test passage whose words it covers to at least ``min_coverage``.

    Returns ``id_col``, ``test_id_col``, ``n_words`` (of the passage), ``n_covered``,
    ``n_tiles`` and ``coverage``.  A tile has at least ``min_tile`` words; A-Z and a-z
    are equal.  Passages of fewer words, null texts and null ids give no pairs.
    Repeated rows give repeated pairs only where their texts differ.

    Documents are read once.  Only stretches made of word runs that the passages
    have too leave that pass, so neither clean text nor whole documents are shuffled.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    tests = (tests.select(F.col(test_id_col).cast("bigint").alias("id"), F.col(test_text_col).cast("string").alias("text"))
             .where("id is not null"))
    columns = "id bigint, seeds array<bigint>, words array<bigint>"
    passages = materialize(tests.mapInArrow(lambda b: _seeded(b, min_tile, None), columns)).withColumnsRenamed(
        {"id": "test_id", "words": "test_words"})
    passages = passages.select("test_id", "seeds", "test_words", F.xxhash64("test_id", "test_words").alias("passage")).dropDuplicates(["passage"])
    # A passage may repeat itself, so each of its seeds has a number of places.
    test_seeds = (passages.select(F.explode("seeds").alias("seed"), "passage", F.size("test_words").alias("n_words"))
                  .groupBy("seed", "passage", "n_words").agg(F.count("*").alias("places")))

    known = docs.sparkSession.sparkContext.broadcast(build_filter(test_seeds.select("seed")))
    found = materialize(docs.where("id is not null").mapInArrow(lambda b: _seeded(b, min_tile, known), columns))
    found = found.select("id", "seeds", "words", F.xxhash64("id", "words").alias("document")).dropDuplicates(["document"])

    # n covered words in tiles of min_tile or more words hold seeds at n / min_tile places or more.
    pairs = (found.select("document", F.explode("seeds").alias("seed")).join(test_seeds, "seed")
             .groupBy("document", "passage").agg(F.sum("places").alias("shared"), F.first("n_words").alias("n_words"))
             .where(F.col("shared") * min_tile >= F.col("n_words") * min_coverage).select("document", "passage"))
    texts = (pairs.join(found.select("document", "id", "words"), "document")
             .join(passages.select("passage", "test_id", "test_words"), "passage").select("id", "test_id", "words", "test_words"))
    tiled = texts.mapInArrow(lambda b: _tile_batches(b, min_tile),
                             "id bigint, test_id bigint, n_words bigint, n_covered bigint, n_tiles bigint")
    coverage = F.col("n_covered") / F.col("n_words")
    return tiled.where(coverage >= min_coverage).select(
        F.col("id").alias(id_col), F.col("test_id").alias(test_id_col), "n_words", "n_covered", "n_tiles",
        coverage.alias("coverage"))


def _seeded(batches: Iterator[pa.RecordBatch], size: int, known) -> Iterator[pa.RecordBatch]:
    """Rows with the different seeds (word runs of ``size``) that pass the filter, and the words these cover.
    Without a filter all seeds are listed, repeated ones too.

    Words that do not follow each other in the text are parted by a 0.
    """
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            words, first_word = word_hashes(batch.column("text").slice(start, stop - start))
            runs, first_run = shingle_hashes(words, first_word, size)
            passed = np.flatnonzero(may_contain(known.value, runs)) if known else np.arange(len(runs))
            rows = np.searchsorted(first_run, passed, side="right") - 1
            ids, seeds, covered = [], [], []
            for row in np.unique(rows):
                if first_word[row + 1] - first_word[row] < size:
                    continue
                at = passed[slice(*np.searchsorted(rows, (row, row + 1)))]
                begin = at - first_run[row] + first_word[row]
                inside = np.unique(begin[:, None] + np.arange(size))
                gaps = np.flatnonzero(np.diff(inside) > 1) + 1
                ids.append(batch.column("id")[start + row].as_py())
                seeds.append((distinct(runs[at]) if known else runs[at]).view(np.int64))
                covered.append(np.insert(words[inside].view(np.int64), gaps, 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(seeds, pa.list_(pa.int64())), pa.array(covered, pa.list_(pa.int64()))],
                names=["id", "seeds", "words"])


def _tile_batches(batches: Iterator[pa.RecordBatch], min_tile: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = [tile_lengths(test.as_py(), words.as_py(), min_tile)
                 for test, words in zip(batch.column("test_words"), batch.column("words"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("test_id"), pa.array([len(t) for t in batch.column("test_words")], pa.int64()),
             pa.array([sum(t) for t in tiles], pa.int64()), pa.array([len(t) for t in tiles], pa.int64())],
            names=["id", "test_id", "n_words", "n_covered", "n_tiles"])


def tile_lengths(pattern: list[int], text: list[int], min_tile: int) -> list[int]:
    """Lengths of the tiles that greedy string tiling puts on ``pattern``, longest first.

    Each round hashes the free runs of the current length in the text and looks up
    those of the pattern.  The length starts at the whole pattern and is halved while
    nothing is found; longer matches than the length in question are extended word by
    word and marked longest first.
    """
    free_pattern, free_text, tiles = [True] * len(pattern), [w != 0 for w in text], []
    length = max(min_tile, len(pattern) // 2)
    while True:
        places = defaultdict(list)
        for j, run in _free_runs(text, free_text, length):
            places[run].append(j)
        matches = []
        for i, run in _free_runs(pattern, free_pattern, length):
            for j in places.get(run, ()):
                if i and j and free_pattern[i - 1] and free_text[j - 1] and pattern[i - 1] == text[j - 1]:
                    continue  # part of the match that starts a word earlier
                n = length
                while (i + n < len(pattern) and j + n < len(text) and free_pattern[i + n] and free_text[j + n]
                       and pattern[i + n] == text[j + n]):
                    n += 1
                matches.append((-n, i, j))
        again = False
        for n, i, j in sorted(matches):
            n = -n
            if all(free_pattern[i:i + n]) and all(free_text[j:j + n]):
                free_pattern[i:i + n], free_text[j:j + n] = [False] * n, [False] * n
                tiles.append(n)
            else:
                again = True  # a part of it may still be free
        if not again:
            if length == min_tile:
                return sorted(tiles, reverse=True)
            length = max(min_tile, length // 2)


def _free_runs(words: list[int], free: list[bool], length: int) -> Iterator[tuple[int, int]]:
    """Start and rolling Karp-Rabin hash of each run of ``length`` free words."""
    base, modulus = 1_000_003, (1 << 61) - 1
    drop = pow(base, length, modulus)
    value, run = 0, 0
    for k, word in enumerate(words):
        if not free[k]:
            value, run = 0, 0
            continue
        value, run = (value * base + word) % modulus, run + 1
        if run > length:
            value = (value - words[k - length] * drop) % modulus
        if run >= length:
            yield k - length + 1, value
