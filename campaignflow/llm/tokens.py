"""Count tokens of whole texts with a public tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignflow.llm.words import hash_spans, slices, text_bytes, word_spans

# Texts are encoded in batches of about this many bytes.
BATCH_BYTES = 8_000_000


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return per row the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a ``.model``
    file of sentencepiece; every executor must have it at that path.  Tokens are those
    of the library for the whole text, without added special tokens, truncation or
    padding.  A null or empty text has none.  Every input row gives one row, repeated
    or null ids included.

    Only lengths leave the Arrow function.  Texts go in batches of equal bytes, not of
    equal rows.  Where the tokenizer drops white space, a text may be split at any white
    space without changing its tokens; each distinct word of a batch is then encoded once.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    counted = docs.mapInArrow(lambda batches: _count_batches(batches, tokenizer_file),
                              f"id {docs.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _count_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    lengths, by_word = load_lengths(path)
    for batch in batches:
        for start, stop in slices(batch.column("text"), BATCH_BYTES):
            texts = batch.column("text").slice(start, stop - start)
            data, offsets = text_bytes(texts)
            counts = _count_by_word(data, offsets, lengths) if by_word else np.array(lengths(texts.fill_null("").to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(start, stop - start), pa.array(np.diff(offsets)), pa.array(counts)],
                names=["id", "n_bytes", "n_tokens"])


def _count_by_word(data: np.ndarray, offsets: np.ndarray, lengths: Callable) -> np.ndarray:
    starts, ends, first_word = word_spans(data, offsets)
    _, place, word = np.unique(hash_spans(data, starts, ends, fold=False), return_index=True, return_inverse=True)
    text = data.tobytes()
    each = np.array(lengths([text[a:b].decode() for a, b in zip(starts[place].tolist(), ends[place].tolist())]), np.int64)
    sums = np.concatenate(([0], np.cumsum(each[word])))
    return np.diff(sums[first_word])


@lru_cache(maxsize=4)
def load_lengths(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to their token counts, and whether the tokens of a text are those of its words."""
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], False
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def ids(text):
        return tokenizer.encode(text, add_special_tokens=False).ids
    drops_space = ids("a, b\n\t c \r\n") == ids("a,") + ids("b") + ids("c")
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], drops_space
