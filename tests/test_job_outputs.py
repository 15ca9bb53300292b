"""The written outputs of the whole jobs: runs replaced on rerun, audit
rows, untouched environments, refused ledger writes and the files each job
must leave behind."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from campaignflow.jobs import coupons, outputs, responses
from campaignflow.jobs import defaults as D
from campaignflow.sources.sinks import read_runs, write_ledger_run


def _out():
    return tempfile.mkdtemp(prefix="job-out-")


def test_ledger_run_is_replaced_on_rerun(spark, small):
    out = _out()
    first = coupons.assignment_records(spark, small, out_path=out).count()
    again = coupons.assignment_records(spark, small, out_path=out).count()
    other = coupons.assignment_records(spark, small, run_id="RN_OTHER", out_path=out).count()
    stored = spark.read.parquet(out)
    assert first == again == other
    assert stored.where(F.col("run_id") == D.RUN_ID).count() == first
    assert stored.count() == 2 * first


def test_ledger_write_is_refused_on_a_repeated_key(spark):
    out = _out()
    rows = spark.createDataFrame([(1, "a", "r"), (1, "a", "r"), (2, None, "r")], "k int, v string, run_id string")
    with pytest.raises(ValueError):
        write_ledger_run(rows, out, "r", ["k"], ["v"])
    assert not os.path.exists(os.path.join(out, "run_id=r"))


def test_first_step_run_leaves_every_output(spark, small):
    out = _out()
    ledger = coupons.first_step_coupon_run(spark, small, out_path=out)
    n = ledger.count()
    for name in ("reservations_held", "ledger", "pool", "history", "failures", "status", "reservations"):
        assert os.path.isdir(os.path.join(out, name)), name
    pool = spark.read.parquet(os.path.join(out, "pool"))
    taken = ledger.select("incentive", "program", "code", "code_source").distinct()
    assert pool.join(taken, ["incentive", "program", "code", "code_source"]).where(F.col("status") != "AS").count() == 0
    assert taken.count() == n
    statuses = {r["status"] for r in spark.read.parquet(os.path.join(out, "status")).collect()}
    assert statuses <= {"served", "blocked", "short", "skipped"}


def test_staging_replaces_the_run_and_stamps_the_audit_row(spark, small):
    out = _out()
    n = responses.stage_responses(spark, small, out_path=out).count()
    assert n > 0
    empty = responses.stage_responses(spark, small, received_from=dt.datetime(2030, 1, 1),
                                      received_to=dt.datetime(2030, 2, 1), out_path=out)
    assert empty.count() == 0
    audit = spark.read.parquet(os.path.join(out, "audit")).collect()
    assert len(audit) == 1 and audit[0]["ended_at"] is not None and audit[0]["source_name"] == "email_responses"


def test_pruning_reports_deleted_keys(spark, small):
    out = _out()
    pruned = outputs.prune_empty_outputs_run(spark, small, out_path=out).count()
    deleted = spark.read.parquet(os.path.join(out, "deleted")).count()
    run = outputs.busiest_run(spark.read.parquet(os.path.join(small, "planned_outputs.parquet")))
    before = spark.read.parquet(os.path.join(small, "planned_outputs.parquet")).count()
    assert pruned <= before and (deleted == 0) == (pruned == before) and run is not None


def test_dedupe_quarantines_unknown_types(spark, odd):
    out = _out()
    clean = responses.dedupe_responses(spark, odd, out_path=out)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    raw_ids = spark.read.parquet(os.path.join(odd, "email_responses.parquet")).select("response_id").distinct().count()
    assert clean.count() + quarantine.count() == raw_ids


def test_read_runs_keeps_declared_types(spark):
    out = _out()
    rows = spark.createDataFrame([(1, "x")], "n smallint, run_id string")
    write_ledger_run(rows, out, "x", ["n"], ["n"])
    assert read_runs(spark, out, rows.schema).schema == rows.schema
