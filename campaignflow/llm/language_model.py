"""Score texts with a language model learned from the rest of the corpus.

A causal self-attention model over subwords gives every word a probability in its context.
It is mixed with how often the text itself had the word before, and with what the whole corpus
knows: how often common words occur, and how often each phrase does.  A phrase ends with a word chosen by its hash, so equal passages have equal phrases.  Next to
this score stands that of a plain word-count model, as a baseline.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignflow.llm.attention import AttentionModel, count_model, pair_slots, preceding, train
from campaignflow.llm.packing import load_encoder
from campaignflow.llm.words import hash_spans, mix, slices, text_bytes, word_spans
from campaignflow.session import intermediates, materialize

# Training texts are learned from in shards of about this size, and the attention weights in this many rounds after the first shard.
SHARD_BYTES = 2_000_000
ROUNDS = 3
# Words whose counts go to all tasks: the most frequent ones of the corpus.
COMMON_WORDS = 65_536
# Words in a phrase, on average.
PHRASE_WORDS = 12
# Texts are encoded and scored in runs of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def score_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                    common_words: int = COMMON_WORDS) -> DataFrame:
    """Log10 probability of every text under the model and under word counts.

    Tokens are words, with A-Z as a-z, and one end per text.  Documents whose id, as text, has a
    CRC-32 divisible by ten are held out; the others train.  Returns the id, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score``
    (word counts plus 0.1 each) and ``score`` (the model's).

    Every row gives one row; a null or empty text is its end alone, and a null id trains.
    Without training documents the attention model learns from an empty text.

    All of the model comes from all training documents, whatever their number: words, phrases, subwords and
    their neighbours are counted over them, and the attention weights are fitted to shards of them side by side
    and then averaged, in a few rounds.  One text in ten, as the model has it, takes every second phrase from
    there, in proportion to its count; all else is spelled word by word.  A training document does not
    count as a source of its own phrases, so that it scores as an unseen one would.  The
    ``common_words`` most frequent words are known to all tasks; the others, of which none is
    frequent, are joined by word.  Words are told apart by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.coalesce(F.crc32(F.col(id_col).cast("string")) % 10 == 0, F.lit(False)).alias("held_out"))
    docs = docs.withColumn("key", F.xxhash64("id", "text"))
    context = docs.sparkSession.sparkContext

    counted = docs.where("not held_out").select("text").mapInArrow(_count_words, "word bigint, n bigint")
    counted = materialize(counted.groupBy("word").agg(F.sum("n").alias("n")))
    train_tokens, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counted.orderBy(F.desc("n"), "word").limit(common_words).toArrow()
    order = np.argsort(np.asarray(common["word"]).view(np.uint64))
    words, counts = np.asarray(common["word"]).view(np.uint64)[order], np.asarray(common["n"])[order]
    if not len(words):
        words, counts = np.array([END]), np.zeros(1, np.int64)

    scorer = Scorer(Vocabulary.load(tokenizer_file), words, counts, max(1, train_tokens))
    with intermediates(docs.sparkSession):
        learn(scorer, docs.where("not held_out"))
    scorer = context.broadcast(scorer)
    scored = materialize(docs.mapInArrow(
        lambda b: _score_batches(b, scorer), "key bigint, id " + docs.schema["id"].dataType.simpleString()
        + ", held_out boolean, n_tokens bigint, known bigint, log_counts double, phrases array<struct<phrase: bigint, own: int, score: float>>"))

    rare = docs.select("key", "text").mapInArrow(lambda b: _rare_words(b, words), "word bigint, key bigint, n int")
    known = F.coalesce("count", F.lit(0))
    rare = materialize(rare.join(counted.withColumnRenamed("n", "count"), "word", "left").groupBy("key").agg(
        F.sum(F.col("n") * F.log10(known + 0.1)).alias("rare_log"), F.sum(F.when(known > 0, F.col("n")).otherwise(0)).alias("rare_known")))
    scores = _phrase_scores(scored)

    copies = F.count("*").over(Window.partitionBy("key"))
    total = F.log10(F.lit(train_tokens + 0.1 * (distinct + 1)))
    return scored.drop("phrases").withColumn("copies", copies).join(rare, "key", "left").join(scores, "key").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("known") + F.coalesce(F.col("rare_known") / F.col("copies"), F.lit(0))).cast("bigint").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce(F.col("rare_log") / F.col("copies"), F.lit(0.0)) - F.col("n_tokens") * total).alias("base_score"),
        _either(F.col("spelled") / F.col("copies"), F.col("recalled") / F.col("copies")).alias("score"))


def _either(spelled: Column, recalled: Column) -> Column:
    """Log10 probability of a text that is one of two kinds, the second with probability 0.1."""
    larger = F.greatest(spelled, recalled)
    return larger + F.log10(0.9 * F.pow(F.lit(10.0), spelled - larger) + 0.1 * F.pow(F.lit(10.0), recalled - larger))


def _phrase_scores(scored: DataFrame) -> DataFrame:
    """Log10 probability of each text, ``spelled`` word by word, and with every second phrase ``recalled`` from other training documents."""
    phrases = scored.select("key", "held_out", F.explode("phrases").alias("p")).select("key", "held_out", "p.*")
    counts = phrases.where("not held_out").groupBy("phrase").agg(F.count("*").alias("n"))
    total = max(1, counts.agg(F.sum("n")).first()[0] or 0)
    # Phrases of one document only need no partner: they add what the model says.
    shared = counts.join(phrases.where("held_out").select("phrase").distinct(), "phrase", "left_semi").unionByName(
        counts.where("n > 1")).distinct()
    others = F.coalesce(F.col("n") - F.when(F.col("held_out"), 0).otherwise(F.col("own")), F.lit(0))
    memory, score = F.greatest(others, F.lit(0)) / total, F.col("score").cast("double")
    mixed = F.log10((memory + F.pow(F.lit(10.0), F.greatest(score, F.lit(-300.0)))) / 2)
    return materialize(phrases.join(shared, "phrase", "left").groupBy("key").agg(
        F.sum(score).alias("spelled"), F.sum(F.when(memory > 0, mixed).otherwise(score - math.log10(2))).alias("recalled")))


def learn(scorer: Scorer, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
    """Fit the scorer's model and weights to every ``text`` of ``docs``.

    The hash ``key`` of each text deals them to shards, so that the partitions do not matter.
    """
    vocabulary, context = scorer.vocabulary, docs.sparkSession.sparkContext
    n_shards = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes + 1
    plain = context.broadcast(scorer)
    dealt = docs.select(F.expr(f"pmod(key, {n_shards})").alias("shard"), "key", "text").repartition(n_shards // 4 + 1, "shard")
    shards = materialize(dealt.groupBy("shard").applyInArrow(
        lambda table: _encode_shard(table, plain.value), "shard bigint, sizes array<bigint>, packed binary"))
    some = shards.orderBy("shard").limit(1).toArrow().to_batches()
    if not some:
        texts = encode_texts(pa.array([""]), vocabulary)
        scorer.model = train(texts.ids, texts.first_id[texts.first_word], vocabulary.size, vocabulary.end_id, vocabulary.starts_word)
        return
    some = _shard_texts(some[0], 0)

    def frequent_pairs() -> tuple[np.ndarray, np.ndarray]:
        pairs = shards.mapInArrow(lambda b: _count_pairs(b, vocabulary.end_id), "pair bigint, slot int, n bigint")
        found = pairs.groupBy("slot", "pair").agg(F.sum("n").alias("n")).groupBy("slot").agg(F.max(F.struct("n", "pair")).alias("top"))
        found = found.select("top.*").toArrow()
        return np.asarray(found["pair"]), np.asarray(found["n"])

    def total(sums: Callable) -> np.ndarray:
        return _total(shards, lambda texts: sums(texts.ids, texts.first_id[texts.first_word]))

    scorer.model = count_model(total, frequent_pairs, (some.ids, some.first_id[some.first_word]),
                               vocabulary.size, vocabulary.end_id, vocabulary.starts_word)
    counted = context.broadcast(scorer)
    # The first shard alone leads the weights to where those of the others can be averaged.
    for part in ["shard = 0", *(f"shard > 0 and shard % {ROUNDS} = {k}" for k in range(ROUNDS))]:
        start = scorer.model.weights, scorer.weights
        sums = _total(shards.where(part), lambda texts: _fitted(counted.value, *start, texts))
        if len(sums):
            mean = sums[1:] / sums[0]
            scorer.weights, mean = mean[:3], mean[3:]
            ends = np.cumsum([w.size for w in start[0].values()])
            scorer.model.weights = {name: part.reshape(w.shape).astype(np.float32)
                                    for (name, w), part in zip(start[0].items(), np.split(mean, ends[:-1]))}


def _fitted(scorer: Scorer, attention: dict[str, np.ndarray], weights: np.ndarray, texts: EncodedTexts) -> np.ndarray:
    """Number of subwords, and times that number the mixing and attention weights fitted to the texts from the given ones on."""
    model = replace(scorer.model, weights=dict(attention))
    each = word_logs(*model.fit(texts.ids, texts.first_id[texts.first_word]), texts)
    code = texts.words.view(np.int64)
    # As for an unseen text, a word is not its own source.
    counts = np.where(code >= 0, scorer.counts[np.maximum(code, 0)] - 1, 0)
    so_far = share_so_far(replace(texts, words=mix(texts.words)))
    weights = mixing_weights(weights, np.stack([10 ** np.maximum(each, -250), np.maximum(counts, 0) / scorer.train_tokens, so_far]))
    n = len(texts.ids)
    return np.concatenate([[n], n * weights, *(n * w.ravel().astype(np.float64) for w in model.weights.values())])


def _total(shards: DataFrame, sums: Callable) -> np.ndarray:
    """Sum over all shards of the array that ``sums`` makes of each; empty without shards."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for row in range(len(batch)):
                more = sums(_shard_texts(batch, row))
                found = more.astype(np.float64) if found is None else np.add(found, more, out=found)
        if found is not None:
            place = np.flatnonzero(found)
            place = place if len(place) and place[-1] == len(found) - 1 else np.append(place, len(found) - 1)  # tells the length
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(found[place])], names=["place", "value"])

    found = shards.mapInArrow(of_task, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    place = np.asarray(found["place"])
    out = np.zeros(place.max() + 1 if len(place) else 0)
    out[place] = np.asarray(found["value"])
    return out


def _encode_shard(table: pa.Table, scorer: Scorer) -> pa.Table:
    """A compressed row for each slice of texts.  Words stand as places among the common ones, or as numbers below 0."""
    codec = pa.Codec("zstd")
    rows, column = [], table.sort_by([("key", "ascending")])["text"].combine_chunks()
    for start, stop in slices(column, SHARD_BYTES * 2):
        texts = encode_texts(column.slice(start, stop - start), scorer.vocabulary)
        place, common = find(scorer.words, texts.words)
        words = np.where(common, place, -1 - (texts.words >> np.uint64(33)).astype(np.int64))
        parts = words, texts.first_word, texts.ids, np.diff(texts.first_id)
        packed = codec.compress(np.concatenate(parts).astype(np.int32).tobytes(), asbytes=True)
        rows.append([table["shard"][0].as_py(), [len(part) for part in parts], packed])
    shard, sizes, packed = zip(*rows)
    return pa.table({"shard": pa.array(shard, pa.int64()), "sizes": pa.array(sizes, pa.list_(pa.int64())), "packed": pa.array(packed, pa.binary())})


def _shard_texts(batch: pa.RecordBatch, row: int) -> EncodedTexts:
    ends = np.cumsum(batch.column("sizes")[row].as_py())
    numbers = pa.Codec("zstd").decompress(batch.column("packed")[row].as_buffer(), int(ends[-1]) * 4)
    words, first_word, ids, lengths = np.split(np.frombuffer(numbers, np.int32).astype(np.int64), ends[:-1])
    return EncodedTexts(words.view(np.uint64), first_word, ids, np.concatenate(([0], np.cumsum(lengths))))


def _count_pairs(batches: Iterator[pa.RecordBatch], end_id: int) -> Iterator[pa.RecordBatch]:
    """How often each pair of neighbouring subwords occurs in a shard."""
    for batch in batches:
        for row in range(len(batch)):
            texts = _shard_texts(batch, row)
            pairs, n = np.unique(preceding(texts.ids, texts.first_id[texts.first_word], end_id) << 32 | texts.ids, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(pair_slots(pairs).astype(np.int32)), pa.array(n)], names=["pair", "slot", "n"])


#: Stands for the end of a text among word hashes.
END = np.uint64(0)


@dataclass
class Vocabulary:
    path: str
    size: int
    end_id: int
    starts_word: np.ndarray  # 1 for subwords that begin with the space before a word

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """From a byte-level tokenizer file with one special token, the end of a text."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        end_id = spec["added_tokens"][0]["id"]
        ids = spec["model"]["vocab"]
        starts = np.zeros(max(end_id, *ids.values()) + 1, np.int64)
        for token, number in ids.items():
            starts[number] = token.startswith("Ġ")
        starts[end_id] = 1  # after a word comes another or the end
        return cls(path, len(starts), end_id, starts)


@dataclass
class EncodedTexts:
    """Texts end to end, each closed by an end: hashes of their words, and their subwords."""
    words: np.ndarray
    first_word: np.ndarray  # per text
    ids: np.ndarray
    first_id: np.ndarray  # per word


def hash_texts(texts: pa.Array) -> tuple:
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    starts, ends, first_word = word_spans(data, offsets)
    return data, starts, ends, hash_spans(data, starts, ends, fold=False), first_word


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> EncodedTexts:
    """Encode each distinct word once, as it stands after a space, and lay the subwords out text by text."""
    data, starts, ends, hashes, first_word = hash_texts(texts)
    _, place, word = np.unique(hashes, return_index=True, return_inverse=True)
    raw, encode = data.tobytes(), load_encoder(vocabulary.path, special=False)
    pieces = [" " + raw[a:b].decode() for a, b in zip(starts[place].tolist(), ends[place].tolist())]
    ids = encode("".join(pieces)).astype(np.int64)
    begins = np.flatnonzero(vocabulary.starts_word[ids])
    if len(begins) != len(pieces):  # a word of rare white space was joined with its neighbour
        each = [encode(piece).astype(np.int64) for piece in pieces]
        ids, begins = np.concatenate(each), np.cumsum([0, *map(len, each)])[:-1]
    begins = np.append(begins, len(ids))
    ids = np.append(ids, vocabulary.end_id)
    lengths = np.diff(np.append(begins, len(ids)))
    word = np.insert(word, first_word[1:], len(pieces))
    first_id = np.concatenate(([0], np.cumsum(lengths[word])))
    at = np.arange(first_id[-1]) + np.repeat(begins[word] - first_id[:-1], lengths[word])
    return EncodedTexts(np.insert(hashes, first_word[1:], END), first_word + np.arange(len(first_word)), ids[at], first_id)


@dataclass
class Scorer:
    vocabulary: Vocabulary
    words: np.ndarray
    counts: np.ndarray
    train_tokens: int
    model: AttentionModel | None = None
    weights: np.ndarray = field(default_factory=lambda: np.array([0.6, 0.3, 0.1]))  # of the model, of word counts and of the text so far

    def word_scores(self, texts: EncodedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log10 probability of every word in its context, which words are common, and their places in the list."""
        place, common = find(self.words, texts.words)
        each = np.stack([10 ** np.maximum(attention_scores(self.model, texts), -250),
                         np.where(common, self.counts[place], 0) / self.train_tokens, share_so_far(texts)])
        return np.log10(self.weights @ each), common, place


def mixing_weights(weights: np.ndarray, each: np.ndarray) -> np.ndarray:
    """Shares of several predictors under which they make words likeliest together, sought from ``weights`` on."""
    for _ in range(20):
        parts = weights[:, None] * each
        weights = np.maximum((parts / parts.sum(axis=0)).mean(axis=1), 1e-3)
        weights /= weights.sum()
    return weights


def share_so_far(texts: EncodedTexts) -> np.ndarray:
    """How much of its text before it every word makes up."""
    text = np.repeat(np.arange(len(texts.first_word) - 1), np.diff(texts.first_word))
    group = mix(texts.words + text.astype(np.uint64))
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.concatenate(([True], group[order][1:] != group[order][:-1])))
    seen = np.empty(len(group), np.int64)
    seen[order] = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
    return seen / np.maximum(1, np.arange(len(group)) - texts.first_word[text])


def attention_scores(model: AttentionModel, texts: EncodedTexts) -> np.ndarray:
    """Log10 probability of every word: of its subwords, given that a word begins, and of its end after them."""
    return word_logs(*model.log10_probabilities(texts.ids, texts.first_id[texts.first_word]), texts)


def word_logs(each: np.ndarray, begins: np.ndarray, texts: EncodedTexts) -> np.ndarray:
    """What ``attention_scores`` gives, from the log10 probabilities of all subwords and word beginnings."""
    begins = np.append(begins, 0)[texts.first_id].astype(np.float64)
    after = begins[1:].copy()
    after[texts.first_word[1:] - 1] = 0  # nothing follows the end of a text
    return np.add.reduceat(each.astype(np.float64), texts.first_id[:-1]) - begins[:-1] + after


def find(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash in the sorted list, and whether it is there."""
    place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return place, words[place] == hashes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, and the end of a text, summed over a slice of texts."""
    for batch in batches:
        for start, stop in slices(batch.column("text"), SLICE_BYTES):
            hashes = hash_texts(batch.column("text").slice(start, stop - start))[3]
            words, n = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(words, END).view(np.int64)), pa.array(np.append(n, stop - start))], names=["word", "n"])


def phrases_of(words: np.ndarray, first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every phrase, and its hash.  A phrase ends with a word whose hash is chosen, or with its text."""
    ends = words % np.uint64(PHRASE_WORDS) == 0
    ends[first_word[1:] - 1] = True
    first = np.concatenate(([0], np.flatnonzero(ends)[:-1] + 1))
    place = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
    return first, mix(np.add.reduceat(mix(words + place.astype(np.uint64)), first))


def _rare_words(batches: Iterator[pa.RecordBatch], words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words that are not common, with their number in the text."""
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            *_, hashes, first_word = hash_texts(part.column("text"))
            rare = np.flatnonzero(~find(words, hashes)[1])
            text = np.searchsorted(first_word, rare, side="right") - 1
            order = np.lexsort((hashes[rare], text))
            text, hashes = text[order], hashes[rare][order]
            fresh = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])))[:len(text)])
            n = np.diff(np.append(fresh, len(text))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[fresh].view(np.int64)), part.column("key").take(pa.array(text[fresh])), pa.array(n)],
                names=["word", "key", "n"])


def _score_batches(batches: Iterator[pa.RecordBatch], scorer) -> Iterator[pa.RecordBatch]:
    scorer = scorer.value
    log_counts, known = np.log10(scorer.counts + 0.1), scorer.counts > 0
    for batch in batches:
        for start, stop in slices(batch.column("text"), SLICE_BYTES):
            part = batch.slice(start, stop - start)
            texts = encode_texts(part.column("text"), scorer.vocabulary)
            scores, common, place = scorer.word_scores(texts)
            first = texts.first_word[:-1]
            n_known = np.add.reduceat((common & known[place]).astype(np.int64), first)
            logs = np.add.reduceat(np.where(common, log_counts[place], 0), first)
            phrase, hashes = phrases_of(texts.words, texts.first_word)
            text = np.searchsorted(first, phrase, side="right") - 1
            # How often the text itself has the phrase.
            _, same, often = np.unique(mix(hashes + text.astype(np.uint64)), return_inverse=True, return_counts=True)
            fields = [pa.array(hashes.view(np.int64)), pa.array(often[same].astype(np.int32)),
                      pa.array(np.add.reduceat(scores, phrase).astype(np.float32))]
            phrases = pa.ListArray.from_arrays(pa.array(np.searchsorted(phrase, texts.first_word).astype(np.int32)),
                                               pa.StructArray.from_arrays(fields, names=["phrase", "own", "score"]))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("id"), part.column("held_out"), pa.array(np.diff(texts.first_word)),
                 pa.array(n_known), pa.array(logs), phrases],
                names=["key", "id", "held_out", "n_tokens", "known", "log_counts", "phrases"])
