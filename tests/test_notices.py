"""Notices and report contacts on small rows built here."""

from __future__ import annotations

import datetime as dt

from campaignflow.plans import notices as N

T1 = dt.datetime(2024, 3, 1, 2, 0)
T2 = dt.datetime(2024, 3, 2, 2, 0)
RUNS = ("run_id string, communication_id string, process_at timestamp_ntz, job_history_id string, "
        "job_id string, job_type int, update_user string")
FAILURES = ("communication_id string, run_id string, failure_type tinyint, incentive bigint, n_codes bigint, "
            "n_leads bigint, blocking_communication_id string, blocking_run_id string, step_id string, "
            "step_at timestamp_ntz")


def test_failure_notice_goes_to_the_jobs_last_user(spark):
    runs = spark.createDataFrame([("r1", "c1", T1, "h1", "j1", 2, "ann"),
                                  ("r2", "c9", T2, "h2", "j1", 2, "bob"),     # later row of the same job
                                  ("r3", "c3", T2, "h3", "j1", 2, None)], RUNS)
    failures = spark.createDataFrame([
        ("c1", "r1", 2, 7, 3, 5, None, None, "s2", T1),
        ("c1", "r1", 2, 10, 0, 1, None, None, "s2", T1),
        ("c1", "r1", 1, 8, None, None, "c4", "r0", "s2", T1),
        ("c1", "r1", 1, 8, None, None, "c4", "r0", "s2", T1)], FAILURES)
    users = spark.createDataFrame([("bob", "bob@example.com", "Bob", None)], N.USER_COLUMNS)
    rows = N.failure_notices(failures, runs, users).collect()
    assert len(rows) == 1
    assert rows[0]["to"] == "bob@example.com"
    assert rows[0]["body"].split("\n") == [
        "No coupon codes were assigned for this communication.",
        "Incentive 7 has 3 free codes for 5 leads.",
        "Incentive 8 is reserved by communication c4 in run r0.",
        "Incentive 10 has 0 free codes for 1 leads."]


def test_report_contact_defaults_missing_names(spark):
    runs = spark.createDataFrame([("r1", "c1", T1, "h1", "j1", 2, "ann"),
                                  ("r1", "c2", T2, "h2", "j2", 2, "bob"),
                                  ("r2", "c1", T1, "h3", "j1", 2, None)], RUNS)
    users = spark.createDataFrame([("bob", "bob@example.com", None, "Stone")], N.USER_COLUMNS)
    got = {r["run_id"]: (r["user_id"], r["email"], r["full_name"])
           for r in N.report_contact(runs, users).collect()}
    assert got == {"r1": ("bob", "bob@example.com", "Name Stone")}


def test_exclusion_notice_names_the_step_and_its_reasons(spark):
    runs = spark.createDataFrame([("r1", "c1", T1, "h1", "j1", 2, "ann"), ("r0", "c1", T2, "h2", "j2", 2, "bob"),
                                  ("r1", "c2", T1, "h3", "j3", 2, "eve")], RUNS)
    failures = spark.createDataFrame([("c1", "r1", 2, 7, 3, 5, None, None, "s2", T1), ("c1", "r1", 1, 8, None, None, "c4", "r0", "s2", T1),
                                      ("c2", "r1", 2, 7, 0, 1, None, None, "s9", T1), ("c1", "r7", 2, 7, 0, 1, None, None, "s2", T1)], FAILURES)
    packages = spark.createDataFrame([("c1", "s2", "Reminder"), ("c1", "s2", "Reminder"), ("c1", "s1", "Start")],
                                     "communication_id string, step_id string, step_name string")
    users = spark.createDataFrame([("bob", "bob@example.com", "Bob", None)], N.USER_COLUMNS)
    got = {r["communication_id"]: r for r in N.exclusion_notices(failures, runs, packages, users).collect()}
    assert got.keys() == {"c1", "c2"}     # run r7 has no job row
    assert got["c1"]["to"] == "bob@example.com" and got["c1"]["step_id"] == "s2"
    assert got["c1"]["subject"] == "Communication c1 excluded from step Reminder in run r1"
    assert got["c1"]["body"].split("\n") == ["Step Reminder of this communication was rolled back.",
                                             "Incentive 7 has 3 free codes for 5 leads.", "Incentive 8 is reserved by communication c4 in run r0."]
    assert got["c2"]["subject"] == "Communication c2 excluded from step s9 in run r1"
