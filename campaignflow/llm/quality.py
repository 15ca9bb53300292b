"""Keep documents that read more like trusted text than like the raw corpus.

Words and word pairs are hashed into a fixed number of buckets.  One multinomial over the
buckets describes trusted documents and one the whole corpus; a document's score is the mean
log-likelihood ratio of its words and pairs.

A few toxic words hardly move a mean, so toxic text is told by its strongest word or pair:
those that labelled toxic documents have much more often than other labelled ones.  All of
it is built-in Spark SQL.
"""

from __future__ import annotations

import collections
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignflow.session import materialize

BUCKETS = 16_384
# Weight of the corpus in the trusted counts, in n-grams a bucket.
PRIOR_PER_BUCKET = 10
# At most this many trusted documents, chosen by a hash of their id, describe the target.
TRUSTED_DOCUMENTS = 20_000
# Clean documents score around 0, junk mostly below this.
MIN_SCORE = -0.2
# At most this many toxic and as many other labelled documents teach toxic words and pairs.
TOXICITY_LABELS = 20_000
# Weight of the labels' own toxic share in that of an n-gram, in documents.
TOXICITY_PRIOR = 30
# At most this many n-grams, the strongest, can tell toxic text.
TOXIC_NGRAMS = 4096
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` names it."""
    return F.transform(F.array(value), body).getItem(0)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_score: float = MIN_SCORE, buckets: int = BUCKETS, trusted_documents: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Counts, score and verdict for every document.

    ``labels`` names trusted documents: ``id_col`` with ``quality`` 1 and ``toxic`` not 1.
    Those with ``toxic`` 1 and 0 also show which words and pairs only toxic text has.
    Returns the id, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    three-word windows that occur more than once), ``base_failed`` (under 50 words, or more than
    half of them repeated), ``score`` (mean log ratio per word; null without words), ``toxic``
    (has such a word or pair) and ``kept``: neither ``base_failed`` nor ``toxic``, and a score
    of at least ``min_score``.

    Every row gets a verdict; null text counts as empty, and repeated rows each count.
    Without trusted documents every score is 0, and without toxic ones none is found toxic.
    """
    verdict = quality_verdict(docs, labels, id_col, text_col, min_score, buckets, trusted_documents)
    return docs.select(F.col(id_col), verdict.alias("verdict")).select(F.col(id_col), "verdict.*")


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns, without a join."""
    return docs.where(quality_verdict(docs, labels, id_col, text_col, min_score)["kept"])


def quality_verdict(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, min_score: float,
                    buckets: int = BUCKETS, trusted_documents: int = TRUSTED_DOCUMENTS) -> Column:
    """What ``judge_quality`` returns for a row, as one column; learns the ratios from ``docs`` at once."""
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    ratios = _log_ratios(known, trusted_ids(labels, id_col, trusted_documents), buckets)
    toxic = toxic_ngrams(known, labels, id_col)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def count(words: Column, h: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.when(text.rlike(SYMBOLS), F.regexp_count(text, F.lit(SYMBOLS))).otherwise(0).cast("bigint").alias("n_symbols"),
            bind(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                 lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            repeated_words(h).cast("bigint").alias("n_repeat_words"),
            F.aggregate(ngrams(h), F.lit(0.0), lambda total, n: total + F.get(ratios, bucket(n, buckets))).alias("total"),
            has_any(text, toxic).alias("toxic"))

    def judge(c: Column) -> Column:
        failed = (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
        score = F.when(c["n_words"] > 0, c["total"] / c["n_words"])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(*(c[n].alias(n) for n in names), failed.alias("base_failed"), score.alias("score"), c["toxic"].alias("toxic"),
                        (~failed & ~c["toxic"] & (F.coalesce(score, F.lit(0.0)) >= min_score)).alias("kept"))
    return bind(bind(words_of(text), lambda words: bind(hashes(words), lambda h: count(words, h))), judge)


def trusted_ids(labels: DataFrame, id_col: str, limit: int) -> DataFrame:
    """Ids of at most ``limit`` trusted documents."""
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) != 1").select(F.col(id_col).alias("trusted")).where("trusted is not null")
    return trusted.distinct().orderBy(F.xxhash64("trusted"), "trusted").limit(limit)


def hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def ngrams(h: Column) -> Column:
    """Hashes of all words, then of all pairs of neighbours."""
    after = F.slice(h, 2, F.size(h))
    return F.concat(h, F.zip_with(F.slice(h, 1, F.size(after)), after, lambda a, b: F.xxhash64(a, b)))


def bucket(ngram: Column, buckets: int) -> Column:
    """``buckets`` is a power of two."""
    return ngram.bitwiseAND(F.lit(buckets - 1).cast("bigint")).cast("int")


def _log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> Column:
    """Log ratio of each bucket's share in trusted documents to its share in the corpus, as one constant array."""
    marked = docs.join(F.broadcast(trusted), F.col("id") == F.col("trusted"), "left")
    found = marked.select(F.col("trusted").isNotNull().cast("int").alias("target"),
                          F.explode(bind(hashes(words_of(F.col("text"))), ngrams)).alias("ngram"))
    counts = found.groupBy(bucket(F.col("ngram"), buckets).alias("bucket")).agg(F.count("*").alias("raw"), F.sum("target").alias("target"))
    raw, target = [1.0] * buckets, [0.0] * buckets
    for row in counts.collect():
        raw[row["bucket"]] += row["raw"]
        target[row["bucket"]] += row["target"]
    # Trusted counts start from the corpus's own shares, so that few trusted documents say little.
    prior, total, n_raw = PRIOR_PER_BUCKET * buckets, sum(target), sum(raw)
    ratios = [math.log((t + prior * r / n_raw) / (total + prior) / (r / n_raw)) for r, t in zip(raw, target)]
    return _constant(ratios, "double")


def _constant(values: list, kind: str) -> Column:
    """A constant array, as one literal however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>") if values else F.array().cast(f"array<{kind}>")


def plain_words(text: Column) -> Column:
    """Words in lower case, without punctuation and symbols; an empty one where the text begins or ends with these."""
    return F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")


def pairs_of(words: Column) -> Column:
    """Neighbouring words, parted by a space."""
    after = F.slice(words, 2, F.size(words))
    return F.zip_with(F.slice(words, 1, F.size(after)), after, lambda a, b: F.concat(a, F.lit(" "), b))


def has_any(text: Column, ngrams: list[str]) -> Column:
    """Whether the text has one of these words or pairs."""
    single = {n for n in ngrams if " " not in n}
    # A pair with a word of the list says nothing new, and without pairs the test is much faster.
    pairs = [n for n in ngrams if " " in n and single.isdisjoint(n.split(" "))]
    single = _constant(sorted(single), "string")
    if not pairs:
        return F.arrays_overlap(plain_words(text), single)
    return bind(plain_words(text), lambda w: F.arrays_overlap(w, single) | F.arrays_overlap(pairs_of(w), _constant(pairs, "string")))


def toxic_ngrams(docs: DataFrame, labels: DataFrame, id_col: str) -> list[str]:
    """The words and pairs that tell toxic documents from others.

    Two thirds of the labelled documents give each n-gram's toxic share, as a log ratio to that
    of all.  A document is as toxic as its strongest n-gram, and the other third sets from which
    ratio on: where the fewest of them are misjudged.
    """
    known = (labels.where("toxic is not null").groupBy(F.col(id_col).alias("labelled")).agg((F.max("toxic") == 1).cast("int").alias("toxic"))
             .where("labelled is not null").withColumn("tests", F.pmod(F.xxhash64("labelled"), F.lit(3)) == 0))
    first = lambda toxic: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("labelled", F.lit(1)), "labelled").limit(TOXICITY_LABELS)
    known = materialize(first(0).union(first(1)))
    sizes = collections.Counter({(r["tests"], r["toxic"]): r["count"] for r in known.groupBy("tests", "toxic").count().collect()})
    if not all(sizes[tests, toxic] for tests in (False, True) for toxic in (0, 1)):
        return []
    share = sizes[False, 1] / (sizes[False, 0] + sizes[False, 1])
    found = docs.join(F.broadcast(known), F.col("id") == F.col("labelled")).select(
        "id", "toxic", "tests", F.explode(bind(plain_words(F.coalesce("text", F.lit(""))), lambda w: F.array_distinct(
            F.concat(w, pairs_of(w))))).alias("ngram")).where("ngram != ''")
    ratio = F.log((F.sum("toxic") + TOXICITY_PRIOR * share) / (F.count("*") + TOXICITY_PRIOR) / share)
    strong = materialize(found.where("not tests").groupBy("ngram").agg(ratio.alias("ratio"))
                         .where("ratio > 0").orderBy(F.desc("ratio"), "ngram").limit(TOXIC_NGRAMS))
    tested = found.where("tests").join(F.broadcast(strong), "ngram").groupBy("id", "toxic").agg(F.max("ratio").alias("ratio"))
    best, least, gain = 0, math.inf, 0
    for row in tested.groupBy("ratio").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy(F.desc("ratio")).collect():
        gain += 2 * row["toxic"] - row["n"]
        if gain > best:
            best, least = gain, row["ratio"]
    return [row["ngram"] for row in strong.where(F.col("ratio") >= least).collect()]


def repeated_words(h: Column) -> Column:
    """Number of words in three-word windows that occur at least twice.

    A window becomes one number, with the high bits of its hash and its position in the low
    bits.  Sorting makes equal windows neighbours, which are then compared word by word.
    """
    size = F.pow(F.lit(2), F.length(F.bin(F.size(h)))).cast("bigint")

    def covered(n: Column) -> Column:
        """``n`` is a power of two above the number of words."""
        def same(a: Column, b: Column) -> Column:
            i, j = (position(v).cast("int") for v in (a, b))
            return (a.bitwiseXOR(b) < n) & (F.get(h, i) == F.get(h, j)) & (F.get(h, i + 1) == F.get(h, j + 1)) & (
                F.get(h, i + 2) == F.get(h, j + 2))

        def position(v: Column) -> Column:
            return v.bitwiseAND(n - 1)

        high = F.lit((1 << 63) - 1) - (n - 1)
        windows = bind(high, lambda mask: F.sort_array(F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(h, i + 1), F.get(h, i + 2)).bitwiseAND(mask).bitwiseOR(i.cast("bigint")))))
        pairs = bind(windows, lambda w: F.array_compact(F.zip_with(
            F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w), F.lit(1))),
            lambda a, b: F.when(same(a, b), F.array(a, b)))))
        return F.flatten(F.transform(F.flatten(pairs), lambda v: F.array(*(position(v) + k for k in range(3)))))
    return F.size(F.array_distinct(bind(size, covered)))
