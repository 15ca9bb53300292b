"""Invariants of the coupon runs over the small tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from campaignflow.jobs import coupons
from campaignflow.plans import coupons as C


def test_follow_up_serves_all_or_nothing(spark, small):
    out = coupons.follow_up_outputs(spark, small)
    a = out["assignments"]
    keys = ["incentive", "program", "code", "code_source"]
    assert a.count() == a.select(*keys).distinct().count()          # no code issued twice
    failed = out["failed"].select("run_id", "communication_id")
    assert a.join(failed, ["run_id", "communication_id"]).count() == 0   # failed get nothing
    served = out["demand"].join(failed, ["run_id", "communication_id"], "left_anti")
    got = a.select("lead_key", "communication_id", "incentive", "program", "run_id")
    assert served.select(*got.columns).exceptAll(got).count() == 0    # every served row paired
    free = (spark.read.parquet(f"{small}/coupon_codes.parquet")
            .where(F.upper(F.trim("status")) == "UN").select(*keys).distinct())
    assert a.select(*keys).exceptAll(free).count() == 0               # only free codes


def test_follow_up_run_rolls_back_only_what_failed(spark, small, tmp_path):
    ledger = coupons.follow_up_coupon_run(spark, small, str(tmp_path))
    stored = {name: spark.read.parquet(str(tmp_path / name)) for name in os.listdir(tmp_path)}
    failed = stored["failures"].select("communication_id", F.col("step_at").alias("at")).distinct()
    assert not failed.isEmpty() and not ledger.isEmpty()
    assert ledger.exceptAll(stored["ledger"]).isEmpty()
    for name, time in (("lead_history", "status_at"), ("campaign_runs", "process_at"), ("planned_outputs", "step_at")):
        before = spark.read.parquet(f"{small}/{name}.parquet").withColumn("at", F.col(time))
        rest = before.join(failed, ["communication_id", "at"], "left_anti").select(*stored[name].columns)
        assert rest.exceptAll(stored[name]).isEmpty() and stored[name].exceptAll(rest).isEmpty()
    leads = spark.read.parquet(f"{small}/campaign_leads.parquet")
    others = leads.join(failed.withColumnRenamed("at", "step_at"), ["communication_id", "step_at"], "left_anti")
    kept = stored["leads"].where("next_action_at is null").select(*leads.columns)
    assert kept.exceptAll(others.select(*leads.columns)).isEmpty() and kept.count() == others.count()
    back = stored["leads"].where("next_action_at is not null")
    assert back.where("status != 1").isEmpty() and back.join(failed, "communication_id", "left_anti").isEmpty()


@pytest.mark.parametrize("run", [coupons.first_step_coupon_run, coupons.follow_up_coupon_run])
def test_incentives_are_reserved_before_codes_are_paired(spark, small, tmp_path, monkeypatch, run):
    def pair(*args, **kwargs):
        assert spark.read.parquet(str(tmp_path / "reservations_held")).where("job_history_id = 'mine'").count() > 0
        raise InterruptedError

    monkeypatch.setattr("campaignflow.plans.coupons.allocate_codes", pair)
    with pytest.raises(InterruptedError):
        run(spark, small, str(tmp_path), job_history_id="mine")


def test_codes_past_the_last_slot_are_listed(spark):
    pairs = spark.createDataFrame([("k", 1, i, 1, f"c{i:02d}", 1) for i in range(45)],
                                  "lead_key string, legal_entity int, incentive long, program int, code string, code_source int")
    leads = spark.createDataFrame([], "lead_key string, communication_id string, plan_id string, household_id long, "
                                  "consumer_id long, person_id long, selected_at timestamp_ntz, selection_group int, "
                                  "step_id string, step_at timestamp_ntz, message_id string")
    row = C.coupon_history(pairs, leads).first()
    assert [row[f"code_{k}"] for k in range(1, 41)] + row["more_codes"] == [f"c{i:02d}" for i in range(45)]
