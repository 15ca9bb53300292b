"""Vector codes, exact copies and the dataset manifest against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from campaignflow.llm.exact_copies import find_exact_copies
from campaignflow.llm.fingerprints import golomb_decode, golomb_encode
from campaignflow.llm.manifest import build_manifest, folded, verify_documents
from campaignflow.llm.vector_codes import compress_vectors, exact_products

VECTORS = "vec_id bigint, embedding array<double>, label int, code string, id int"
DOCS = "doc_id bigint, source string, lang string, n_chars int, text string, id string, hash string, tree string"


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks in Python integers."""
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = {k: [v[p * width:(p + 1) * width] for p in range(parts)] for k, (_, v, _) in enumerate(kept)}
    first = sorted(range(len(kept)), key=lambda k: kept[k][0])[:entries]
    books = [[cut[k][p] for k in first] for p in range(parts)]

    def assign(p, k):
        return min((sum((a - b) ** 2 for a, b in zip(cut[k][p], entry)), e) for e, entry in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for k in cut:
                members[assign(p, k)[1]].append(cut[k][p])
            books[p] = [[sum(c) // len(members[e]) for c in zip(*members[e])] if e in members else entry for e, entry in enumerate(books[p])]
    found = [[assign(p, k) for p in range(parts)] for k in cut]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    sha = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{e:02x}" for _, e in f), error, by_label[label], sha) for (i, _, label), f, error in zip(kept, found, errors)}


@pytest.mark.parametrize("size", [0.5, 3e6, 1e15])
def test_vector_codes_equal_plain_arithmetic(spark, size):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-size, size) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(120)]
    rows += [(200 + k, list(rows[k][1]), 1) for k in range(10)]
    rows += [(300, None, 1), (301, [1.0] * 7 + [None], 1), (302, [math.nan] * 8, 1), (303, [math.inf] + [0.0] * 7, None)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS).repartition(5)
    got = compress_vectors(frame, entries=20).collect()
    want = plain_codes(rows, 4, 20, 4)
    assert len(got) == len(want)
    for r in got:
        code, error, by_label, sha = want[r.vec_id]
        assert (r.code, r.error, r.codebooks_sha256) == (code, error if error < 1 << 63 else None, sha)
        if size < 1e15:
            assert r.label_error == (by_label if by_label < 1 << 63 else None)


def test_vectors_of_odd_lengths_and_ids(spark):
    rows = [(1, [0.5] * 6, 1), (1, [0.5] * 6, 1), (2, [0.25] * 6, 1), (3, [1.0], None), (None, [0.5] * 6, None), (4, [], 2)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS)
    got = sorted((r.vec_id or 0, r.code, r.error) for r in compress_vectors(frame).collect())
    assert got == [(0, "00000000", 0), (1, "00000000", 0), (1, "00000000", 0), (2, "01010100", 0), (3, None, None), (4, None, None)]
    assert compress_vectors(frame.limit(0)).count() == 0
    assert compress_vectors(frame.where("vec_id is null")).collect()[0].code is None


def test_limb_products_are_exact():
    rng = random.Random(1)
    for bits in (10, 30, 40, 90):
        a, b = ([[rng.randrange(-(1 << bits), 1 << bits) for _ in range(16)] for _ in range(7)] for _ in range(2))
        kind = np.int64 if bits < 60 else object
        want = [[sum(x * y for x, y in zip(r, s)) for s in b] for r in a]
        assert exact_products(np.array(a, kind), np.array(b, kind)).tolist() == want


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(2)
    for n, top in ((1, 1), (1, 1 << 47), (5, 3), (1000, 1 << 20), (3000, 1 << 48)):
        values = np.sort(rng.integers(0, top, n, dtype=np.uint64))
        assert (golomb_decode(golomb_encode(values), n) == values).all()


@pytest.mark.parametrize("sizes", [{}, {"owner_texts": 20, "sender_rows": 7}])
def test_exact_copies_equal_brute_force(spark, sizes):
    rng = random.Random(7)
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a b", "A b", "a b ", "x" * 50_000, "x" * 50_000 + "\n", "é\r\nü", "é ü"]
    texts += [f"text {rng.randrange(60)}" for _ in range(150)] + ["the same words"] * 100
    rng.shuffle(texts)
    groups = defaultdict(list)
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, t in enumerate(normal):
        groups[t].append(i)
    frame = spark.createDataFrame([(i, None, None, 1, t, "x", "y", "z") for i, t in enumerate(texts)], DOCS).repartition(6)
    got = find_exact_copies(frame, **sizes).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        own = groups[normal[r.doc_id]]
        sha = hashlib.sha256(normal[r.doc_id].encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (own[0], len(own), own[0] == r.doc_id, sha)
    assert find_exact_copies(frame.limit(0)).count() == 0


def test_one_row_of_repeated_ids_stays(spark):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b"), (6, "c")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = sorted(((r.text_sha256[:4], r.keep_id, r.group_size, r.kept) for r in find_exact_copies(frame).collect()), key=str)
    a, b, c = (hashlib.sha256(x).hexdigest()[:4] for x in (b"a", b"b", b"c"))
    assert got == sorted([(a, 5, 3, True), (a, 5, 3, False), (a, 5, 3, False), (b, None, 2, True), (b, None, 2, False), (c, 6, 1, True)], key=str)


def h(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and per leaf the joined neighbours before and after it on every level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            run = k // fanout * fanout
            proofs[leaf].append(("".join(nodes[run:k]), "".join(nodes[k + 1:run + fanout])))
        nodes = [h(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)]
        at = [k // fanout for k in at]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_manifest_equals_plain_trees(spark, fanout):
    rng = random.Random(fanout)
    sizes = {None: 3, "": 1, "a": 17, "b": 40, "é": 2, "zz": 1, **{f"s{i}": 1 for i in range(15)}}
    rows = [(source, k) for source, n in sizes.items() for k in range(n)]
    rng.shuffle(rows)
    docs = [(i, source, rng.choice([None, "en"]), rng.choice([None, 7]), rng.choice([None, "", "Text É", "lower", f"T{i}"])) for i, (source, _) in enumerate(rows)]

    def leaf(row):
        return h(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(d) for d in docs if d[1] == s], fanout) for s in order}
    root, top = plain_tree([trees[s][0] for s in order], fanout)
    want = {}
    for s, above in zip(order, top):
        for d, below in zip((d for d in docs if d[1] == s), trees[s][1]):
            text = d[4] and d[4].replace("T", "t") if d[0] % 2 else d[4]
            node = leaf((*d[:4], text))
            for before, after in below + above:
                node = h(before, node, after)
            want[d[0]] = (leaf(d), trees[s][0], root, h(*(x for pair in below + above for x in pair)), node, node == root)
    frame = spark.createDataFrame([(*d, "x", "y", "z") for d in docs], DOCS).repartition(4)
    frame = frame.selectExpr("*", "if(doc_id % 2 = 1, replace(text, 'T', 't'), text) as arrived")
    got = verify_documents(frame, {"text": "arrived"}, fanout=fanout).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(docs)
    assert {r.verified for r in got} == {True, False}


def test_manifest_of_few_odd_rows(spark):
    one = spark.createDataFrame([(1, None, None, None, "t", "x", "y", "z")], DOCS)
    r, = build_manifest(one).collect()
    assert r.leaf == r.subroot == r.root == r.received_leaf and r.proof == []
    twice = build_manifest(one.unionByName(one).unionByName(one.selectExpr("null as doc_id", *one.columns[1:])))
    assert {r.fold == r.root for r in twice.select("root", folded(twice.leaf, twice.proof).alias("fold")).collect()} == {True}
    assert twice.count() == 3 and build_manifest(one.limit(0)).count() == 0
