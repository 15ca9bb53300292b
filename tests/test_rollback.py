"""Rollback steps on small rows built here, against hand-computed results."""

from __future__ import annotations

import datetime as dt

from campaignflow.plans import rollback as R

BEFORE = dt.datetime(2024, 2, 23, 2, 0)
AT = dt.datetime(2024, 3, 1, 2, 0)
LATER = dt.datetime(2024, 3, 8, 2, 0)
DAY = dt.timedelta(days=1)
LEADS = "lead_key string, communication_id string, step_at timestamp_ntz, message_id string, collateral_id string, status int"
HISTORY = ("lead_key string, person_id long, communication_id string, selected_at timestamp_ntz, step_id string, "
           "step_at timestamp_ntz, message_id string, status_at timestamp_ntz, status int")
SETTINGS = ("communication_id string, message_id string, delay_days int, reminder tinyint, reminder_origin int, "
            "reminder_days int")
QUEUE = "entry_id long, lead_key string, communication_id string, response_at timestamp_ntz, request_type int, status_at timestamp_ntz"


def failed(spark):
    return spark.createDataFrame([("r1", "c1", AT), ("r2", "c1", AT)], "run_id string, communication_id string, process_at timestamp_ntz")


def lead(key, person, communication, *changes):
    """The history of a lead of the step before: itself and its (time, status) changes."""
    named = (person, communication, BEFORE, "s1", BEFORE)
    return [(key, *named, "m1", BEFORE, 0)] + [(None, *named, None, at, status) for at, status in changes]


def test_restore_drops_the_step_and_brings_back_moved_leads(spark):
    current = spark.createDataFrame([
        ("k1", "c1", AT, "m2", "col", 1),      # selected by the failed step: dropped
        ("k2", "c1", LATER, "m2", "col", 3),   # other step time: stays
        ("k3", "c2", AT, "m2", "col", 3),      # other communication: stays
        ("k4", "c1", None, "m2", "col", None)], LEADS)
    history = spark.createDataFrame(
        lead("h1", 1, "c1", (BEFORE, 1), (AT, 3))
        + lead("h2", 2, "c1", (BEFORE, 1), (AT, 4))      # final status: stays moved
        + lead("h3", 3, "c1", (BEFORE, 1), (LATER, 3))   # moved by another step
        + lead("h4", 4, "c2", (AT, 3))                   # communication was served
        + lead("h5", 5, "c1", (AT, 3), (AT, 5)), HISTORY)   # two changes bring it back once
    settings = spark.createDataFrame([("c1", "m1", 3, 1, 1, 2)], SETTINGS)
    got = R.restore_current_leads(current, history, settings, failed(spark))
    assert sorted((r["lead_key"], r["status"], r["step_at"], r["next_action_at"], r["reminder_at"]) for r in got.collect()
                  if r["lead_key"] != "k4") == [
        ("h1", 1, BEFORE, BEFORE + 3 * DAY, BEFORE + 2 * DAY), ("h5", 1, BEFORE, BEFORE + 3 * DAY, BEFORE + 2 * DAY),
        ("k2", 3, LATER, None, None), ("k3", 3, AT, None, None)]
    assert got.where("lead_key = 'k4'").count() == 1


def test_lead_timers(spark):
    leads = spark.createDataFrame([(f"k{i}", "c1", AT, f"m{i}", None, 1) for i in range(1, 6)], LEADS)
    settings = spark.createDataFrame([("c1", "m1", 3, 1, 1, 2), ("c1", "m2", None, 1, 4, 9), ("c1", "m3", 5, 0, 1, 2),
                                      ("c1", "m4", 1, 1, 2, 2), ("c2", "m5", 1, 1, 1, 1)], SETTINGS)
    got = {r["lead_key"]: (r["next_action_at"], r["reminder_at"]) for r in R.lead_timers(leads, settings).collect()}
    assert got == {"k1": (AT + 3 * DAY, AT + 2 * DAY), "k2": (AT, AT), "k3": (AT + 5 * DAY, None),
                   "k4": (AT + DAY, None), "k5": (AT, None)}


def test_answers_and_their_requests_wait_again_once(spark):
    queue = spark.createDataFrame([
        (1, "k1", "c1", AT, 0, AT), (1, "k1", "c1", AT, 0, AT),       # repeated: waits once
        (2, "k2", "c1", AT, 0, LATER),                                # processed later
        (3, "k3", "c2", AT, 0, AT),                                   # communication was served
        (4, "k4", "c1", AT, 0, None),                                 # waited already
        (5, "k1", "c1", AT, 2, AT), (6, "k1", "c1", LATER, 2, AT),    # the second belongs to another answer
        (7, "k4", "c1", AT, 1, LATER), (8, "k9", "c1", AT, 1, None)], QUEUE)
    answers, processed = R.requeue_responses(queue, failed(spark))
    assert sorted((r["entry_id"], r["status_at"]) for r in answers.collect()) == [(1, None), (4, None)]
    assert sorted(r["entry_id"] for r in processed.collect()) == [2, 3]
    requests, rest = R.requeue_requests(queue, answers)
    assert sorted((r["entry_id"], r["status_at"]) for r in requests.collect()) == [(5, None), (7, None), (8, None)]
    assert [r["entry_id"] for r in rest.collect()] == [6]


def test_purge_report_counts(spark):
    rows = spark.createDataFrame([("k1", "c1", AT, "m", None, 1), ("k2", "c1", LATER, "m", None, 1),
                                  ("k3", "c2", AT, "m", None, 1), ("k4", "c1", None, "m", None, 1)], LEADS)
    remaining, report = R.purge_failed_batch({"leads": (rows, "step_at")}, failed(spark))
    assert [tuple(r) for r in report.collect()] == [("leads", 4, 1, 3)]
    assert sorted(r["lead_key"] for r in remaining["leads"].collect()) == ["k2", "k3", "k4"]
