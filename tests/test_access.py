"""Access groups and grant replacement on small rows built here, against
brute-force results."""

from __future__ import annotations

from campaignflow.plans import access as G

LEADS = "communication_id string, plan_id string, step_id string, message_id string, person_id long"
STEPS = "plan_id string, step_id string, message_id string, segment_id string"
EVENTS = "communication_id string, segment_id string"
GRANTS = "group_id string, user_id string, display_order int"


def _inputs(spark):
    leads = spark.createDataFrame([
        ("c1", "p1", "s1", "m1", 1),   # waits on a segment-based step response
        ("c1", "p1", "s2", "m1", 2),   # step response has no segment
        ("c2", "p2", "s1", "m2", 3),   # its communication has an event with a segment
        ("c3", "p3", "s1", "m3", 4),   # nothing
        ("c1", "p1", "s1", "m1", 1),   # repeated row
    ], LEADS)
    steps = spark.createDataFrame([("p1", "s1", "m1", "g1"), ("p1", "s2", "m1", None)], STEPS)
    events = spark.createDataFrame([("c2", "g2"), ("c3", None)], EVENTS)
    person_programs = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (3, 40), (4, 50)],
                                            "person_id long, program_id int")
    program_groups = spark.createDataFrame([(10, "A"), (20, "B"), (30, "C"), (40, "A"), (50, "A")],
                                           "program_id int, group_id string")
    grants = spark.createDataFrame([("A", "u1", 1), ("C", "u2", 2), ("A", "batch", 3)], GRANTS)
    return leads, steps, events, person_programs, program_groups, grants


def test_active_program_groups(spark):
    got = sorted(tuple(r) for r in G.active_program_groups(*_inputs(spark), "batch").collect())
    # Group B has no member; programs 10 (person 1) and 30, 40 (person 3) qualify.
    assert got == [("A", 10, "batch"), ("A", 40, "batch"), ("C", 30, "batch")]


def test_active_program_groups_brute_force(spark):
    leads, steps, events, pp, pg, grants = (x.collect() for x in _inputs(spark))
    waiting = set()
    for lead in leads:
        if any(s["segment_id"] is not None and (s["plan_id"], s["step_id"], s["message_id"]) ==
               (lead["plan_id"], lead["step_id"], lead["message_id"]) for s in steps):
            waiting.add(lead["person_id"])
        if any(e["segment_id"] is not None and e["communication_id"] == lead["communication_id"] for e in events):
            waiting.add(lead["person_id"])
    programs = {r["program_id"] for r in pp if r["person_id"] in waiting}
    staffed = {g["group_id"] for g in grants}
    want = {(r["group_id"], r["program_id"], "batch") for r in pg
            if r["program_id"] in programs and r["group_id"] in staffed}
    assert {tuple(r) for r in G.active_program_groups(*_inputs(spark), "batch").collect()} == want


def test_replace_grants(spark):
    grants = spark.createDataFrame([("A", "u1", 1), ("B", "u1", 2), ("A", "u2", 5)], GRANTS)
    wanted = spark.createDataFrame([("C", 1, "u1"), ("C", 2, "u1"), ("D", 3, "u1")],
                                   "group_id string, program_id int, user_id string")
    got = sorted(tuple(r) for r in G.replace_grants(grants, wanted).collect())
    assert got == [("A", "u2", 5), ("C", "u1", 1), ("D", "u1", 1)]


def test_empty_wanted_set_changes_nothing(spark):
    grants = spark.createDataFrame([("A", "u1", 1), ("A", "u2", 5)], GRANTS)
    wanted = spark.createDataFrame([], "group_id string, program_id int, user_id string")
    assert sorted(tuple(r) for r in G.replace_grants(grants, wanted).collect()) == [("A", "u1", 1), ("A", "u2", 5)]
