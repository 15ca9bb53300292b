"""Operators on documents against brute-force versions, on small rows made up here."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from campaignflow.llm import near_duplicates, repeated_passages
from campaignflow.llm.attention import train
from campaignflow.llm.decontamination import find_contamination, tile_lengths
from campaignflow.llm.language_model import Scorer, Vocabulary, _score_batches, attention_scores, encode_texts, learn, score_documents
from campaignflow.llm.line_chunks import remove_repeated_chunks
from campaignflow.llm.near_duplicates import find_near_duplicates
from campaignflow.llm.packing import pack_documents
from campaignflow.llm.personal_data import find_personal_data
from campaignflow.llm.quality import judge_quality
from campaignflow.llm.repeated_passages import find_repeated_passages
from campaignflow.llm.sampling import in_sample
from campaignflow.llm.tokens import count_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, id string, row string, key string, n int"
# Made-up odd texts: other alphabets, special token strings, rare white space, one long word.
ODD = [None, "", " \n\t ", "one", "one", "a b c", "x y 　 z", "<|endoftext|> A <|startoftext|>", "日本語 テキスト 😀👍🏽",
       "w" * 30_000, "1.1.1.1 " * 300, "de " * 200, "line\nline\nline\nother\nline"]


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(["th", "er", "on", "an", "re", "he", "in", "ed", "Nd", "ha"], k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    out = list(ODD)
    for _ in range(12):
        words = prose(rng, rng.choice([60, 150, 400]))
        lines = lambda w: "\n".join(" ".join(w[i:i + 12]) for i in range(0, len(w), 12))
        out += [lines(words)] * rng.randint(1, 3)
        for _ in range(5):
            near = list(words)
            for _ in range(rng.randint(1, 6)):
                near[rng.randrange(len(near))] = "edit" + str(rng.randrange(1000))
            out.append(lines(near))
    rng.shuffle(out)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names the operators use too, a repeated row and a null id."""
    rows = [(i, t, "x", None, "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[20], "x", None, "k", 1)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def shingles(text: str | None) -> frozenset:
    w = lower(text)
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


@pytest.mark.parametrize("block_docs", [near_duplicates.BLOCK_DOCS, 4])
def test_near_duplicates_equal_brute_force(docs, texts, nothing, monkeypatch, block_docs):
    """Also with blocks so small that every family is cut into several."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block_docs)
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    rows = find_near_duplicates(docs, similarity_pct=85).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), find(r.doc_id), find(r.doc_id) == r.doc_id)
    assert find_near_duplicates(nothing).count() == 0


def test_shared_buckets_are_found_in_one_shuffle(spark):
    firsts = spark.createDataFrame([(4, [7, 1]), (2, [7, 2]), (9, [7, 2]), (5, [8, 7]), (6, [9, 3]), (6, [9, 4])], "id bigint, bands array<bigint>")
    shared = near_duplicates.shared_buckets(firsts)
    assert sorted(tuple(r) for r in shared.collect()) == [(2, 0, 7, 2), (2, 1, 2, 2), (4, 0, 7, 2), (9, 0, 7, 2), (9, 1, 2, 2)]
    assert near_duplicates.shared_buckets(firsts)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert near_duplicates.shared_buckets(firsts.limit(0)).count() == 0


def test_comparison_grows_with_the_family_of_near_copies(spark):
    for n in (8_000, 64_000):
        family = spark.range(n).selectExpr("id", "0L component", "1000L bytes", "binary('') bits")
        blocks = n // near_duplicates.BLOCK_DOCS
        first = near_duplicates.block_tasks(family.withColumn("blocks", F.lit(blocks)))
        assert n <= first.count() < 1.5 * n
        assert first.groupBy("task").count().agg(F.max("count")).first()[0] < 2 * near_duplicates.BLOCK_DOCS
        # Ten documents outside the main component meet each of its members once.
        rest = near_duplicates.remaining_tasks(family.withColumn("main", F.col("id") >= 10))
        assert rest.count() == n - 10 + 10 * (blocks + 1)


def test_token_counts_equal_the_library(docs, texts, nothing):
    from tokenizers import Tokenizer
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        tokenizer = Tokenizer.from_file(path)
        rows = count_tokens(docs, path, limit=100).where("doc_id is not null").collect()
        assert len(rows) == len(texts) + 1
        for r in rows:
            text = texts[r.doc_id] or ""
            n = len(tokenizer.encode(text, add_special_tokens=False).ids)
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 100)
    assert count_tokens(nothing, path).count() == 0


def test_packing_keeps_every_token_in_full_sequences(docs, texts, nothing):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    size = 512
    rows = pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path, size).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == size for r in own[1:])
        assert sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / size + 1
    assert pack_documents(nothing, path).count() == 0


def test_quality_counts_equal_brute_force(spark, docs, texts, nothing):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, len(texts), 2)], "doc_id bigint, quality int, toxic int")
    for r in judge_quality(docs, labels).where("doc_id is not null").collect():
        text = texts[r.doc_id] or ""
        w = WORD.findall(text)
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        often = collections.Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w)) and not (r.base_failed and r.kept)
    assert judge_quality(nothing, labels.limit(0)).count() == 0


def test_quality_rejects_junk_and_keeps_prose(spark):
    rng = random.Random(1)
    vocabulary = prose(rng, 100)
    clean = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(300)]
    junk = [" ".join(w + "%%%" for w in rng.choices(vocabulary, k=120)) for _ in range(30)]  # made-up junk
    docs = spark.createDataFrame(list(enumerate(clean + junk)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(150)], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in judge_quality(docs, labels).where("kept").collect()}
    assert kept == set(range(300))


def test_quality_rejects_toxic_words_in_good_prose(spark):
    rng = random.Random(11)
    vocabulary = prose(rng, 300)
    made = [rng.choices(vocabulary, k=200) for _ in range(400)]
    for words in made[::4]:  # made-up insults
        words[rng.randrange(200)] = rng.choice(["Zurgh,", "zurgh", "blorf!", "BLORF"])
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(made)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, quality int, toxic int")
    rows = judge_quality(docs, labels).collect()
    assert {r.doc_id for r in rows if r.toxic} == set(range(0, 400, 4)) == {r.doc_id for r in rows if not r.kept}


FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def spans_by_form(text: str) -> str:
    def valid(kind, value):
        d = re.sub("[^0-9]", "", value)
        luhn = sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d)))
        return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in value.split(".")),
                "card": 12 <= len(d) <= 19 and luhn % 10 == 0, "phone": 9 <= len(d) <= 15}[kind]
    found = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, form) in enumerate(FORMS.items())
             for m in re.finditer(form, text) if valid(kind, m[0])]
    return ",".join(x[2] for x in sorted(found))


def test_personal_data_by_form_and_context(spark, nothing):
    # Names, numbers and secrets are made up for the test.
    texts = [None, "", "é a.b@c.de_x@y.zz, 1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "4111 1111-1111 1111 +1 (555) 123-4567 +12 3",
             "a@b @c.d x@y a@b.c.", "😀 00000000000000 " + "9" * 5000, "x" * 50_000 + "@a.b", "1.1.1.1 " * 500, "4111111111111111@x.yz"]
    texts += [f"write to user{i}@mail.example now" for i in range(9)] + ["write to agent-77123-xk now", "the year 2024-2025-26 ended"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = spans_by_form(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x.startswith(k) for x in base.split(",")) for k in FORMS]
        assert r.spans == ("identifier:9:23" if r.doc_id == len(texts) - 2 else base)
    assert find_personal_data(nothing).count() == 0


def test_identifiers_are_found_round_by_round(spark):
    # Made-up identifiers: each is known only through the context that the one before it confirms.
    texts = []
    for k in range(7):
        known = [f"user{i}@mail.example" for i in range(5 if k == 0 else 4)] + [f"ident-{k - 1}00-xy"] * (k > 0)
        texts += [f"context{'abcdefgh'[k]} {value}" for value in [*known, f"ident-{k}00-xy"]]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert all(r.spans for r in rows)


def test_contamination_by_a_passage_that_repeats_itself(spark):
    refrain = " ".join(["la", "di", "da"] * 25)
    found = find_contamination(spark.createDataFrame([(1, f"before {refrain} after"), (2, "la di da la di da la")], "doc_id bigint, text string"),
                               spark.createDataFrame([(7, refrain)], "item_id bigint, text string"))
    assert [(r.doc_id, r.item_id, r.coverage) for r in found.collect()] == [(1, 7, 1.0)]


def test_contamination_finds_passages_also_reordered(spark, docs, nothing):
    rng = random.Random(2)
    passages = [prose(rng, 40) for _ in range(6)]
    host = prose(rng, 200)
    joined = lambda *parts: " ".join(w for p in parts for w in p)
    texts = [joined(host, passages[0], host), joined(host[:50], passages[1][20:], host[50:60], passages[1][:20]).upper(),
             joined(host), joined(passages[2][:15], host), None, joined(passages[3])]
    found = find_contamination(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
        spark.createDataFrame([*enumerate(map(joined, passages)), (6, None), (7, "two words")], "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id, r.n_tiles, r.coverage) for r in found.collect()) == [(0, 0, 1, 1.0), (1, 1, 2, 1.0), (5, 3, 1, 1.0)]
    empty = nothing.selectExpr("doc_id as item_id", "text")
    assert find_contamination(docs, empty).count() == 0 and find_contamination(nothing, empty).count() == 0


def test_tiles_equal_plain_greedy_tiling():
    def plain(pattern, text, least):
        free_p, free_t, tiles = [True] * len(pattern), [True] * len(text), []
        while True:
            best = (0, 0, 0)
            for i in range(len(pattern)):
                for j in range(len(text)):
                    n = 0
                    while i + n < len(pattern) and j + n < len(text) and free_p[i + n] and free_t[j + n] and pattern[i + n] == text[j + n]:
                        n += 1
                    best = max(best, (n, -i, -j))
            n, i, j = best[0], -best[1], -best[2]
            if n < least:
                return tiles
            tiles.append(n)
            free_p[i:i + n], free_t[j:j + n] = [False] * n, [False] * n
    rng = random.Random(3)
    for _ in range(60):
        base = [rng.randrange(1, 10**9) for _ in range(30)]
        cuts = sorted(rng.sample(range(30), 3))
        parts = [base[a:b] for a, b in zip([0, *cuts], [*cuts, 30])]
        rng.shuffle(parts)
        text = [w for p in parts for w in [*p, rng.randrange(1, 10**9)]]
        assert tile_lengths(base, text, 3) == plain(base, text, 3)


def test_repeated_chunks_leave_one_copy(spark, docs, texts, nothing):
    rng = random.Random(4)
    line = lambda: " ".join(prose(rng, 6))
    shared = [line() for _ in range(30)]
    made = [[line() for _ in range(8)] + shared + [line() for _ in range(8)] for _ in range(4)]
    made = ["\n".join(x) for x in made]
    rows = remove_repeated_chunks(spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert rows[0].text == made[0]
    for text, r in zip(made[1:], rows[1:]):
        assert r.removed_lines >= 20 and len(text.split("\n")) == r.removed_lines + len(r.text.split("\n"))
        assert {*text.split("\n")} - {*r.text.split("\n")} <= {*shared}
    result = remove_repeated_chunks(docs)
    assert result.columns == [*docs.columns, "removed_lines"] and result.count() == len(texts) + 2
    assert {r.text for r in result.where("doc_id is null").collect()} == {texts[20]}
    assert remove_repeated_chunks(nothing).count() == 0


def test_short_repeated_passages_go_whole(spark):
    rng = random.Random(9)
    line = lambda: " ".join(prose(rng, 6))
    passages = [[line() for _ in range(2 + i % 4)] for i in range(40)]
    made = [[line(), *p, line()] for p in passages] + [[line(), line(), *p, line()] for p in passages] + passages
    made += [["a b", "", "c d", ""], ["x", "a b", "c d", "", "y"], ["z", "z", "z"]]
    rest = remove_repeated_chunks(spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(made)], "doc_id bigint, text string"))
    rest = {r.doc_id: (r.text, r.removed_lines) for r in rest.collect()}
    for i, p in enumerate(passages):
        assert rest[i] == ("\n".join(made[i]), 0)
        assert rest[i + 40] == ("\n".join([*made[i + 40][:2], made[i + 40][-1]]), len(p))
        assert rest[i + 80] == ("", len(p))
    assert [rest[i] for i in (120, 121, 122)] == [("a b\n\nc d\n", 0), ("x\n\ny", 2), ("z\nz\nz", 0)]


@pytest.mark.parametrize("chunk_pairs", [1, 2, 8])
def test_line_removal_equals_brute_force(spark, chunk_pairs):
    rng = random.Random(chunk_pairs)
    pool = [" ".join(prose(rng, 3)) for _ in range(40)]
    passages = [[rng.choice(pool) for _ in range(rng.randint(2, 14))] for _ in range(8)]
    made = [[x for _ in range(rng.randint(1, 5)) for x in rng.choice([*passages, [rng.choice(pool)], [f"own {rng.random()}"], [""]])] for _ in range(60)]
    first, want = {}, []
    for i, lines in enumerate(made):
        for k, pair in enumerate(zip(worded := [x for x in lines if x], worded[1:])):
            first.setdefault(pair, (i, k))
    for i, lines in enumerate(made):
        places = [k for k, x in enumerate(lines) if x]
        gone = set()
        for k, (a, b) in enumerate(zip(places, places[1:])):
            j, at = first[lines[a], lines[b]]
            if i != j or k > at + 1:
                gone |= set(range(a, b + 1))
        left = [x for k, x in enumerate(lines) if k not in gone]
        want.append("\n".join(left) if any(left) or not gone else "")
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(made)], "doc_id bigint, text string").repartition(4)
    got = {r.doc_id: r.text for r in remove_repeated_chunks(docs, chunk_pairs=chunk_pairs).collect()}
    assert [got[i] for i in range(len(made))] == want


def test_repeated_passages_inside_other_text(spark, docs, nothing):
    rng = random.Random(6)
    passage = prose(rng, 80)
    near = [*passage[:40], "changed", *passage[41:]]
    parts = [prose(rng, 100) for _ in range(10)]
    texts = [" ".join(parts[0] + passage + parts[1]), " ".join(parts[2] + passage + parts[3]), " ".join(parts[4] + near + parts[5]),
             " ".join(parts[6]), None, " ".join(passage[:30] + parts[7])]
    rows = find_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in rows} | {r.kept_in for r in rows} == {0, 1, 2} and {r.cluster_id for r in rows} == {0}
    kept = ({0, 1, 2} - {r.doc_id for r in rows}).pop()
    for r in rows:
        cut = texts[r.doc_id][r.start:r.end].split()
        assert r.kept_in == kept and " ".join(passage[10:35]) in " ".join(cut) and len(cut) == r.n_words <= 100
    assert find_repeated_passages(docs).where("doc_id = kept_in").count() == 0
    assert find_repeated_passages(nothing).count() == 0


def test_samples_of_huge_tables_are_not_empty(spark):
    hashed = spark.range(1 << 16).selectExpr("(id << 48) as h")  # evenly over the range of a 64-bit hash
    for rows, total in ((2000, 4_000_000_000_000), (5, 10), (10, 5)):
        want = max(1, min(1 << 16, rows * (1 << 16) // total))
        assert abs(hashed.where(in_sample(F.col("h"), rows, total)).count() - want) <= 1


def test_word_probabilities_sum_to_one_over_the_vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = Vocabulary.load(path)
    texts = encode_texts(pa.array(["a man in the town in a hat", "the man", "in the town"] * 20), vocabulary)
    first = texts.first_id[texts.first_word]
    model = train(texts.ids, first, vocabulary.size, vocabulary.end_id, vocabulary.starts_word)
    # All single subwords that can follow a word, with the chance that they end there, stay below one together.
    words = [pa.array([f"the {w}"]) for w in ("a", "man", "in", "the", "town", "hat", "mans", "ma", "m")]
    total = sum(10 ** attention_scores(model, encode_texts(w, vocabulary))[1] for w in words)
    end = 10 ** attention_scores(model, encode_texts(pa.array(["the"]), vocabulary))[1]
    assert 0.5 < total + end < 1.0001


def test_scoring_needs_memory_for_a_part_of_its_texts_only():
    """Made-up texts of several MB in one batch; how much of them is worked on at once does not change a score."""
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(17)
    made = pa.array([" ".join(prose(rng, 300)) for _ in range(2400)])
    texts = encode_texts(made.slice(0, 100), vocabulary)
    words, counts = np.unique(texts.words, return_counts=True)
    scorer = Scorer(vocabulary, words, counts, int(counts.sum()))
    scorer.model = train(texts.ids, texts.first_id[texts.first_word], vocabulary.size, vocabulary.end_id, vocabulary.starts_word)
    ids = pa.array(range(len(made)))
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array([False] * len(made)), made], names=["key", "id", "held_out", "text"])

    def scores(part):
        found = _score_batches(iter([part]), SimpleNamespace(value=scorer))
        return [sum(p["score"] for p in row) for out in found for row in out.column("phrases").to_pylist()]

    few = scores(batch.slice(1000, 5))
    tracemalloc.start()
    found = scores(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[1000:1005] == pytest.approx(few, rel=1e-4)
    assert len(found) == len(made) and peak < 45e6


def test_the_language_model_learns_from_every_text(spark):
    """Made-up texts, more than 2,000 of them, each with a word of its own."""
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(31)
    made = [" ".join([*prose(rng, 12), f"own{i}"]) for i in range(2600)]
    frame = spark.createDataFrame([(t,) for t in made], "text string").withColumn("key", F.xxhash64("text"))
    texts = encode_texts(pa.array(made), vocabulary)
    words, counts = np.unique(texts.words, return_counts=True)
    models = []
    for parts in (2, 5):
        scorer = Scorer(vocabulary, words, counts, int(counts.sum()))
        learn(scorer, frame.repartition(parts), shard_bytes=50_000)
        models.append(scorer)
    previous = np.insert(texts.ids[:-1], 0, vocabulary.end_id)
    want = collections.Counter(zip(previous.tolist(), texts.ids.tolist()))
    model = models[0].model
    held = {(int(k) >> 32, int(k) & 0xFFFFFFFF): int(n) for k, n in zip(model.pair_keys, model.pair_counts) if n}
    assert len(held) > 0.9 * len(want) and all(want[pair] == n for pair, n in held.items())
    # How the texts are partitioned does not matter.
    assert models[1].weights == pytest.approx(models[0].weights)
    for name, weights in model.weights.items():
        assert np.allclose(weights, models[1].model.weights[name], atol=1e-3)


def test_no_exact_paragraph_is_left_in_two_documents(spark):
    rng = random.Random(12)
    phrases = [prose(rng, 24) for _ in range(4)]  # common phrases, shorter than a paragraph
    passages = [[*prose(rng, 18), *rng.choice(phrases), *prose(rng, 8 + i % 5)] for i in range(25)]
    made = []
    for i in range(150):
        parts = [prose(rng, rng.randint(3, 40)), *(rng.choice([*phrases, *phrases, *passages]) for _ in range(4)), prose(rng, 5)]
        rng.shuffle(parts)
        made.append(" ".join(w for p in parts for w in p))
    cuts = collections.defaultdict(list)
    rows = find_repeated_passages(spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string").repartition(5)).collect()
    for r in rows:
        cuts[r.doc_id].append((r.start, r.end))
    before, left = collections.defaultdict(set), collections.defaultdict(set)
    for i, text in enumerate(made):
        end, pieces = 0, []
        for a, b in sorted(cuts[i]):
            pieces.append(text[end:a])
            end = max(end, b)
        for where, part in [(before, text), *((left, p) for p in [*pieces, text[end:]])]:
            w = lower(part)
            for k in range(len(w) - 49):
                where[tuple(w[k:k + 50])].add(i)
    assert sum(len(x) > 1 for x in before.values()) > 50 and not [x for x in left.values() if len(x) > 1]
    # What goes from a text stands in the one that keeps it, but for a fifth of each paragraph at most;
    # where paragraphs overlap, such words add up.
    for r in rows:
        stretch = shingles(made[r.doc_id][r.start:r.end])
        assert len(stretch & shingles(made[r.kept_in])) >= 0.6 * len(stretch)


def test_no_like_paragraph_is_left_out_when_its_keeper_differs(spark):
    """Made-up texts: both halves of a paragraph stand in other texts too, which share more and so keep them."""
    rng = random.Random(21)
    popular, made = prose(rng, 120), []
    for i in range(9):
        left, right = prose(rng, 25), prose(rng, 25)
        made += [" ".join([*prose(rng, 20), *part, *prose(rng, 20)]) for part in (left + right, [*left[:24], f"edit{i}", *right])]
        made += [" ".join([*prose(rng, 20), *half, *prose(rng, 20), *popular]) for half in (left, right)]
    rows = find_repeated_passages(spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string").repartition(5)).collect()
    paragraphs = [[frozenset(tuple(w[k + j:k + j + 5]) for j in range(46)) for k in range(len(w) - 49)] for w in map(lower, made)]
    alike = lambda a, b: any(100 * len(p & q) >= 80 * len(p | q) for p in paragraphs[a] for q in paragraphs[b])
    links = {(a, b) for a, b in itertools.combinations(range(len(made)), 2) if alike(a, b)}
    cluster = {r.doc_id: r.cluster_id for r in rows} | {r.kept_in: r.cluster_id for r in rows}
    listed = {r.doc_id for r in rows}
    assert len(links) == 9 + 18 * 17 // 2
    for a, b in links:
        assert cluster[a] == cluster[b] and {a, b} & listed
    for r in rows:
        assert (min(r.doc_id, r.kept_in), max(r.doc_id, r.kept_in)) in links


def test_documents_with_only_a_phrase_in_common_are_not_compared_whole(spark, monkeypatch):
    """Made-up texts: all have a phrase of 24 words, and two of them a whole paragraph around it."""
    rng = random.Random(41)
    phrase, around, compared, whole = prose(rng, 24), prose(rng, 40), [], repeated_passages._compared
    made = [" ".join([*prose(rng, 60), *phrase, *prose(rng, 60)]) for _ in range(20)]
    made += [" ".join([*prose(rng, 40), *around[:20], *phrase, *around[20:], *prose(rng, 40)]) for _ in range(2)]

    def counting(docs, pairs, *rest):
        compared.append(pairs.count())
        return whole(docs, pairs, *rest)

    monkeypatch.setattr(repeated_passages, "_compared", counting)
    rows = find_repeated_passages(spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.kept_in) for r in rows} == {(21, 20)}
    assert compared[0] >= 21 and compared[1] <= 1


def test_likelihood_baseline_is_exact_and_the_model_beats_it(spark, docs, texts, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(8)
    # Each text keeps to one of three vocabularies, which only its context tells.
    vocabularies = [prose(rng, 300) for _ in range(3)]
    made = [*texts, *(" ".join(rng.choices(vocabularies[i % 3], k=150)) for i in range(300))]
    frame = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")
    tokens = [[*lower(t), None] for t in made]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(made))]
    counts = collections.Counter(w for t, h in zip(tokens, held) if not h for w in t)
    n, v = sum(counts.values()), len(counts)
    rows = score_documents(frame, path, common_words=50).collect()
    assert len(rows) == len(made)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    rows = score_documents(frame, path).collect()
    unseen = [r for r in rows if r.held_out and r.doc_id >= len(texts)]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    # Phrases of any training document count: more of them in training make a text likelier.
    words = prose(rng, 40)
    held = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 10 == 0][0]
    both = []
    for others in (words, words[::-1]):
        trained = [(5000 + i, " ".join(others)) for i in range(5)]
        few = score_documents(spark.createDataFrame([*enumerate(made), *trained, (held, " ".join(words))], "doc_id bigint, text string"), path)
        both.append({r.doc_id: r.score for r in few.collect()}[held])
    assert both[0] > both[1] + 10
    assert score_documents(docs, path).count() == len(texts) + 2 and score_documents(nothing, path).count() == 0
