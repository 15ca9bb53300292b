"""Numbering over ranges equals plain per-group numbering.

One hot group holds most rows and so covers several ranges, order keys include
NULLs, and one group key is NULL.  The expected numbers come from sorting in
Python.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from campaignflow.operators.numbering import number_rows

SCHEMA = T.StructType([T.StructField("pool", T.StringType()), T.StructField("code", T.StringType()),
                       T.StructField("src", T.IntegerType())])


def rows():
    rnd = random.Random(7)
    out = []
    for i in range(3000):
        out.append(("hot", f"c{rnd.randrange(10**6):07d}-{i}", rnd.choice([None, 1, 2])))
    for i in range(40):
        out.append(("hot", None, i))  # NULL codes sort first
    for g in ("a", "b", None):
        for i in range(25):
            out.append((g, f"x{i:03d}", i % 3))
    rnd.shuffle(out)
    return out


def expected(data):
    def key(r):
        return tuple((0,) if v is None else (1, v) for v in (r[1], r[2]))
    out = {}
    groups = {}
    for r in data:
        groups.setdefault(r[0], []).append(r)
    for members in groups.values():
        for n, r in enumerate(sorted(members, key=key), start=1):
            out[r] = n
    return out


@pytest.fixture
def many_ranges(spark):
    """Keep small ranges apart, so that groups are cut."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_numbering_of_cut_groups_matches_sorting(spark, many_ranges):
    data = rows()
    df = spark.createDataFrame(data, SCHEMA).repartition(6)
    got = number_rows(df, ["pool"], ["code", "src"], "n")
    result = {(r["pool"], r["code"], r["src"]): r["n"] for r in got.collect()}
    assert got.count() == len(data)
    assert result == expected(data)


def test_numbering_in_one_range_matches_sorting(spark):
    data = rows()
    got = number_rows(spark.createDataFrame(data, SCHEMA).coalesce(1), ["pool"], ["code", "src"], "n")
    assert {(r["pool"], r["code"], r["src"]): r["n"] for r in got.collect()} == expected(data)


def test_numbers_are_gap_free_per_group(spark, many_ranges):
    df = spark.createDataFrame(rows(), SCHEMA)
    got = number_rows(df, ["pool"], ["code", "src"], "n")
    per = got.groupBy("pool").agg({"n": "max", "*": "count"}).collect()
    for r in per:
        assert r["max(n)"] == r["count(1)"]
