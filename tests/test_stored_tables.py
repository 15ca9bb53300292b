"""Stored tables: appends that were cut off, repeated runs, untouched partitions, and folders left behind."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from campaignflow.jobs import coupons
from campaignflow.operators.prefilter import keep_possible
from campaignflow.sources.stored import append_rows, read_appended


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}


def test_appends_appear_whole_and_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="appended-"), "table")
    frame = lambda *ids: spark.createDataFrame([(i, str(i)) for i in ids], "id int, name string")
    assert read_appended(spark, path, frame(1).schema).count() == 0
    assert append_rows(frame(1, 2), path, "first") and append_rows(frame(3).select("id"), path, "second")
    assert not append_rows(frame(1, 2), path, "first")
    # An append that was killed before its manifest entry leaves files that no reader sees.
    frame(8, 9).write.parquet(os.path.join(path, "data", "cut off"))
    os.makedirs(os.path.join(path, "manifest", "cut off", "_temporary"))
    assert _rows(read_appended(spark, path, frame(1).schema)) == Counter([(1, "1"), (2, "2"), (3, None)])
    fails = frame(4).selectExpr("id", "raise_error('made to fail') as name")
    with pytest.raises(Exception, match="made to fail"):
        append_rows(fails, path, "third")
    assert append_rows(frame(4), path, "third") and read_appended(spark, path, frame(1).schema).count() == 4


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reservations_are_recorded_once(spark, data_dir, tables):
    folder, path = os.path.join(data_dir, tables), os.path.join(tempfile.mkdtemp(prefix="ledger-"), "table")
    first = _rows(coupons.record_reservations(spark, folder, path))
    assert first == _rows(coupons.update_reservations(spark, folder).select(*coupons.record_reservations(spark, folder, path).columns))
    assert first == _rows(coupons.record_reservations(spark, folder, path))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_only_pools_that_gave_codes_are_rewritten(spark, data_dir, tables):
    folder, path = os.path.join(data_dir, tables), os.path.join(tempfile.mkdtemp(prefix="pool-"), "table")
    codes = spark.read.parquet(os.path.join(folder, "coupon_codes.parquet"))
    codes.write.partitionBy("incentive").parquet(path)
    before = _files(path)
    stored = coupons.consume_stored_codes(spark, folder, path)
    assert _rows(stored) == _rows(coupons.consume_coupon_codes(spark, folder))
    drawn = {r["incentive"] for r in coupons.allocate_coupon_codes(spark, folder).select("incentive").distinct().collect()}
    same = {p.split("incentive=")[1].split("/")[0] for p, at in _files(path).items() if "incentive=" in p and before.get(p) == at}
    all_pools = {p.split("incentive=")[1].split("/")[0] for p in before if "incentive=" in p}
    assert same == all_pools - {str(i) for i in drawn} and same and drawn


def test_files_of_a_new_pool_do_not_grow_with_its_incentives(spark, small):
    path = os.path.join(tempfile.mkdtemp(prefix="pool-"), "table")
    first = _rows(coupons.consume_stored_codes(spark, small, path))
    assert first == _rows(coupons.consume_coupon_codes(spark, small))
    incentives = spark.read.parquet(os.path.join(small, "coupon_codes.parquet")).select("incentive").distinct().count()
    assert len([f for f in _files(path) if f.endswith(".parquet")]) < incentives / 2
    assert first == _rows(coupons.consume_stored_codes(spark, small, path))


def test_prefilter_keeps_every_partner(spark):
    rows, keys = spark.range(10_000).selectExpr("id as a", "cast(id % 7 as string) as b"), spark.createDataFrame([(5, "5"), (6, "0"), (None, "1")], "a long, b string")
    kept = keep_possible(rows, keys, ["a", "b"])
    assert kept.columns == ["a", "b"] and kept.join(keys, ["a", "b"]).count() == 1 and kept.count() < 20
    assert keep_possible(rows, keys, ["a", "b"], buckets=1).count() == 10_000
    assert keep_possible(rows, keys.limit(0), ["a", "b"]).count() == 0
