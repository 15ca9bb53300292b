"""Delivered against due leads, missed follow-ups and contact pressure, on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

from campaignflow.jobs import integrity as jobs
from campaignflow.plans import integrity as I

T = dt.datetime(2024, 3, 1)
DAY = dt.timedelta(days=1)


def test_due_and_delivered_leads_in_both_directions(spark):
    runs = spark.createDataFrame([("r1", "a", T), ("r1", "a", T), ("r1", "b", T), ("r2", "a", T + DAY)],
                                 "run_id string, communication_id string, process_at timestamp_ntz")
    leads = spark.createDataFrame([
        ("both", "a", T), ("both", "a", T), ("missing", "a", T), ("elsewhere", "a", T), ("later", "a", T + 2 * DAY)],
        "lead_key string, communication_id string, step_at timestamp_ntz")
    facts = spark.createDataFrame([("f1", "r1", "a"), ("f2", "r9", "a"), ("unnamed", None, None)],
                                  "file_name string, run_id string, communication_id string")
    records = spark.createDataFrame([
        ("f1", {"LEAD_KEY_ID": " both "}), ("f1", {"Lead_Key_Id": "both"}), ("f1", {"Lead_Key_Id": "extra"}),
        ("f1", {"Lead_Key_Id": " "}), ("f1", {"other": "x"}), ("f2", {"Lead_Key_Id": "elsewhere"}),
        ("unnamed", {"Lead_Key_Id": "missing"})], "file_name string, fields map<string,string>")
    compared = I.compare_delivery(runs, leads, records, facts)
    got = sorted(tuple(r) for r in I.delivery_balance(runs, facts, compared).collect())
    assert got == [("r1", "a", 3, 2, 2, 1, 1), ("r1", "b", 0, 0, 0, 0, 0), ("r2", "a", 0, 0, 0, 0, 0), ("r9", "a", 0, 1, 0, 1, 0)]


def test_differences_are_written_and_balance(spark, odd, tmp_path):
    balance = jobs.reconcile_delivery(spark, odd, str(tmp_path)).collect()
    written = spark.read.parquet(str(tmp_path / "differences"))
    assert all(r.n_due - r.n_missing == r.n_delivered - r.n_unexpected for r in balance)
    assert written.where("due").count() == sum(r.n_missing for r in balance)
    assert written.where("delivered").count() == sum(r.n_unexpected for r in balance)


def test_leads_left_behind(spark):
    runs = spark.createDataFrame([("r", "a", T, "m"), ("r", "b", T, None)],
                                 "run_id string, communication_id string, process_at timestamp_ntz, message_id string")

    def rows(person, moved, key="k", step=T - DAY, message="m", comm="a"):
        lead = (person, comm, T - 2 * DAY, "s", step)
        yield (*lead, step, 0, key, message)
        yield (*lead, step, 1, None, None)
        for at in moved:
            yield (*lead, at, 2, None, None)

    history = [*rows(1, [T]), *rows(2, [T + DAY, T + 2 * DAY]), *rows(3, []), *rows(4, [], step=T), *rows(5, [], message="n"),
               *rows(6, [], message=None, comm="b"), *rows(3, [], key="j"), *rows(7, [], key=None)]
    history = spark.createDataFrame(history, "person_id long, communication_id string, selected_at timestamp_ntz, step_id string, "
                                    "step_at timestamp_ntz, status_at timestamp_ntz, status int, lead_key string, message_id string")
    got = sorted((r.person_id, r.moved_at, r.lead_key) for r in I.missed_follow_ups(runs, history).collect())
    assert got == [(2, T + DAY, "k"), (3, None, "j"), (7, None, None)]


def test_fullest_period_of_each_person(spark):
    draw = random.Random(5)
    rows = [(draw.randrange(6), f"k{draw.randrange(60)}", f"c{draw.randrange(5)}", T + draw.randrange(160) * DAY / 4)
            for _ in range(300)]
    rows += [(9, "start", "c1", T), (9, "end", "c2", T + 2 * DAY), (9, "last", "c3", T + 2 * DAY - dt.timedelta(microseconds=1))]
    leads = spark.createDataFrame(rows, "person_id long, lead_key string, communication_id string, step_at timestamp_ntz")
    want = []
    for person in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == person]
        first = {key: min(r[3] for r in own if r[1] == key) for key in {r[1] for r in own}}
        period = {at: {k for k, t in first.items() if at <= t < at + 2 * DAY} for at in first.values()}
        peak = max(map(len, period.values()))
        start = min(at for at, keys in period.items() if len(keys) == peak)
        want.append((person, len(first), peak, start, len({r[2] for r in own if r[1] in period[start]}), peak > 2))
    assert sorted(tuple(r) for r in I.contact_pressure(leads, days=2, limit=2).collect()) == sorted(want)
